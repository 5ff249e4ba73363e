-- Cleaned lines of the corpus text files.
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
clean_lines AS (
    SELECT path, line_no, regexp_replace(line, '[^A-Za-z ]', '', 'g') AS cleaned
    FROM lines
    WHERE path LIKE '%.txt'
)
SELECT path, line_no, cleaned FROM clean_lines
