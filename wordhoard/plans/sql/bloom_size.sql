-- Filter sizes for the corpus vocabulary at the default rates.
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
vocab AS (SELECT DISTINCT word FROM words)
, n AS (SELECT CAST(count(*) AS BIGINT) AS n FROM vocab),
rates AS (SELECT unnest([0.001, 0.005]) AS p),
sized AS (SELECT p, n, CAST(ceil(-CAST(greatest(n, 1) AS DOUBLE) * ln(p) / (ln(2) * ln(2))) AS BIGINT) AS num_bits FROM rates CROSS JOIN n)
SELECT CAST(p AS DOUBLE) AS p, n, num_bits,
       greatest(1, CAST(round(CAST(num_bits AS DOUBLE) / CAST(greatest(n, 1) AS DOUBLE) * ln(2)) AS BIGINT)) AS num_hashes
FROM sized
