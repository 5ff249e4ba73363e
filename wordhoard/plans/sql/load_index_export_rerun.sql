-- Union view of the dictionary records plus every loaded legacy record.
WITH parsed AS (
    SELECT export_file, line_no, value, f,
           CASE WHEN len(f) < 3 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS INTEGER) IS NULL THEN 'bad_count'
           END AS reason
    FROM (
        SELECT export_file, line_no, value,
               string_split_regex(regexp_replace(value, '(,[ \t\n\x0B\f\r]+)+$', ''), ',[ \t\n\x0B\f\r]+') AS f
        FROM index_exports
    )
),
loaded AS (
    SELECT export_file, line_no, f[1] AS word, CAST(f[2] AS INTEGER) AS count, f[3:] AS documents
    FROM parsed
    WHERE reason IS NULL
),
all_records AS (
    SELECT word, documents FROM dictionary_records
    UNION ALL
    SELECT word, documents FROM loaded
),
rec AS (SELECT word, documents FROM all_records WHERE word IS NOT NULL),
pairs AS (
    SELECT DISTINCT word, doc FROM (SELECT word, unnest(documents) AS doc FROM rec) WHERE doc IS NOT NULL
),
rec_words AS (SELECT DISTINCT word FROM rec),
view AS (
    SELECT w.word, CAST(count(p.doc) AS BIGINT) AS count,
           coalesce(list_sort(list(p.doc) FILTER (WHERE p.doc IS NOT NULL)), []::VARCHAR[]) AS documents
    FROM rec_words w LEFT JOIN pairs p USING (word)
    GROUP BY w.word
)
SELECT word, count, documents FROM view
