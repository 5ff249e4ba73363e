-- Bit table of a filter over the corpus vocabulary at rate 0.001.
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
vocab AS (SELECT DISTINCT word FROM words),
params AS (
    SELECT n, m, greatest(1, CAST(round(CAST(m AS DOUBLE) / CAST(greatest(n, 1) AS DOUBLE) * ln(2)) AS BIGINT)) AS k
    FROM (SELECT n, CAST(ceil(-CAST(greatest(n, 1) AS DOUBLE) * ln(0.001) / (ln(2) * ln(2))) AS BIGINT) AS m FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM vocab))
),
member_pos AS (
    SELECT DISTINCT key, ((a % m) + i * (b % m)) % m AS x
    FROM (
        SELECT word AS key,
               ('0x' || substr(md5(word), 1, 15))::BIGINT AS a,
               ('0x' || substr(md5(word), 16, 15))::BIGINT AS b
        FROM vocab
    ) CROSS JOIN params CROSS JOIN LATERAL (SELECT unnest(range(params.k)) AS i)
)
SELECT x // 32 AS slot, bit_or(CAST(1 AS BIGINT) << CAST(x % 32 AS INTEGER)) AS bits,
       any_value(m) AS num_bits, any_value(k) AS num_hashes
FROM member_pos CROSS JOIN params
GROUP BY x // 32
