-- Count and document-name checks of every loadable legacy index line.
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
lines AS (SELECT DISTINCT ON (export_file, line_no) * FROM loaded),
corpus_docs AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS doc FROM newsfiles),
unknown AS (
    SELECT export_file, line_no, count(*) AS n_unknown
    FROM (SELECT export_file, line_no, unnest(list_distinct(documents)) AS doc FROM lines)
    WHERE doc NOT IN (SELECT doc FROM corpus_docs)
    GROUP BY export_file, line_no
)
SELECT l.export_file, l.line_no, l.word, l.count,
       CAST(len(list_distinct(l.documents)) AS BIGINT) AS n_documents,
       CAST(l.count AS BIGINT) = len(list_distinct(l.documents)) AS count_matches,
       CAST(coalesce(u.n_unknown, 0) AS BIGINT) AS n_unknown_documents
FROM lines l LEFT JOIN unknown u USING (export_file, line_no)
