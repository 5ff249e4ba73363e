-- Word occurrences split 70/30 with seed 42.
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
),
words AS (
    SELECT path, line_no, i AS word_no, arr[i + 1] AS word
    FROM (
        SELECT path, line_no, arr, unnest(range(len(arr))) AS i
        FROM (
            SELECT path, line_no, list_filter(string_split_regex(cleaned, ' +'), lambda x: x <> '') AS arr
            FROM clean_lines
        )
    )
),
split AS (
    SELECT path, line_no, word_no, word,
           CASE WHEN CAST(('0x' || substr(md5(concat_ws(':', '42', path, line_no, word_no)), 1, 8))::BIGINT AS DOUBLE)
                     / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS part
    FROM words
)
SELECT path, line_no, word_no, word, part FROM split
