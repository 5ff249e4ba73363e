-- The example query play soccer answered against the corpus index.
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
q_terms AS (
    SELECT DISTINCT unnest(list_filter(regexp_split_to_array(lower('play soccer'), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS term
)
SELECT doc
FROM postings JOIN q_terms ON postings.word = q_terms.term
GROUP BY doc
HAVING count(*) = (SELECT count(*) FROM q_terms)
