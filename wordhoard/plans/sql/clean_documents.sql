-- Every corpus file cleaned for indexing.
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
)
SELECT path, doc, cleaned FROM cleaned
