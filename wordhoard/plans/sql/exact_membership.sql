-- Whether each logged query term is a word of the corpus index.
WITH latest AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS doc, content AS text, landed_at
    FROM (
        SELECT path, content, landed_at,
               row_number() OVER (PARTITION BY path ORDER BY landed_at DESC) AS rn
        FROM newsfiles
    )
    WHERE rn = 1
),
cleaned AS (
    SELECT path, doc,
           coalesce(trim(regexp_replace(lower(regexp_replace(text, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')),
                                        '[ \t\n\x0B\f\r]+', ' ', 'g')), '') AS cleaned
    FROM latest
),
postings AS (
    SELECT DISTINCT word, doc
    FROM (SELECT doc, unnest(string_split(cleaned, ' ')) AS word FROM cleaned WHERE cleaned <> '')
),
terms AS (
    SELECT DISTINCT query_id, term
    FROM (
        SELECT query_id,
               unnest(list_filter(regexp_split_to_array(lower(query_text), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS term
        FROM search_queries
        WHERE query_text IS NOT NULL
    )
)
SELECT t.query_id, t.term, v.word IS NOT NULL AS present
FROM terms t LEFT JOIN (SELECT DISTINCT word FROM postings) v ON t.term = v.word
