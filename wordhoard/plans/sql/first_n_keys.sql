-- The first 1,000 probe keys of comp.lang.quill in path and line order.
WITH latest AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS doc, content AS text, landed_at
    FROM (
        SELECT path, content, landed_at,
               row_number() OVER (PARTITION BY path ORDER BY landed_at DESC) AS rn
        FROM newsfiles
    )
    WHERE rn = 1
),
lines AS (
    SELECT path, i AS line_no, arr[i + 1] AS line
    FROM (
        SELECT path, arr, unnest(range(len(arr))) AS i
        FROM (
            SELECT path,
                   regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS arr
            FROM latest
            WHERE text IS NOT NULL AND text <> ''
        )
    )
),
line_keys AS (
    SELECT path, line_no, line_key
    FROM (SELECT path, line_no, regexp_replace(line, '[^A-Za-z]', '', 'g') AS line_key FROM lines WHERE path LIKE '%.txt')
    WHERE line_key <> ''
),
probe_keys AS (
    SELECT CAST(row_number() OVER (ORDER BY path, line_no) AS BIGINT) AS rank, path, line_no, line_key
    FROM line_keys
    WHERE path LIKE '%/comp.lang.quill/%'
)
SELECT rank, path, line_no, line_key FROM probe_keys WHERE rank <= 1000
