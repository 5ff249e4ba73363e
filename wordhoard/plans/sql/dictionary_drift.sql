-- Postings only the store or only the corpus has.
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
store AS (
    SELECT DISTINCT word, doc
    FROM (SELECT word, unnest(documents) AS doc FROM dictionary_records WHERE word IS NOT NULL)
    WHERE doc IS NOT NULL
)
SELECT coalesce(s.word, p.word) AS word, coalesce(s.doc, p.doc) AS doc,
       CASE WHEN p.word IS NULL THEN 'store_only' ELSE 'corpus_only' END AS side
FROM store s FULL OUTER JOIN postings p ON s.word = p.word AND s.doc = p.doc
WHERE s.word IS NULL OR p.word IS NULL
