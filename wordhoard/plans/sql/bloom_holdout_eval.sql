-- Holdout evaluation of a filter at rate 0.001 with seed 42.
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
),
stats AS (
    SELECT word, count(*) FILTER (WHERE part = 'train') AS n_train, count(*) FILTER (WHERE part = 'test') AS n_test
    FROM split GROUP BY word
),
totals AS (
    SELECT CAST(count(*) FILTER (WHERE part = 'train') AS BIGINT) AS train_occurrences,
           CAST(count(*) FILTER (WHERE part = 'test') AS BIGINT) AS test_occurrences
    FROM split
),
params AS (
    SELECT n, m, greatest(1, CAST(round(CAST(m AS DOUBLE) / CAST(greatest(n, 1) AS DOUBLE) * ln(2)) AS BIGINT)) AS k
    FROM (SELECT n, CAST(ceil(-CAST(greatest(n, 1) AS DOUBLE) * ln(0.001) / (ln(2) * ln(2))) AS BIGINT) AS m FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM stats))
),
train_words AS (SELECT word FROM stats WHERE n_train > 0),
member_pos AS (
    SELECT DISTINCT key, ((a % m) + i * (b % m)) % m AS x
    FROM (
        SELECT word AS key,
               ('0x' || substr(md5(word), 1, 15))::BIGINT AS a,
               ('0x' || substr(md5(word), 16, 15))::BIGINT AS b
        FROM train_words
    ) CROSS JOIN params CROSS JOIN LATERAL (SELECT unnest(range(params.k)) AS i)
),
test_words AS (SELECT word, n_train > 0 AS present FROM stats WHERE n_test > 0),
probe_pos AS (
    SELECT DISTINCT key, ((a % m) + i * (b % m)) % m AS x
    FROM (
        SELECT word AS key,
               ('0x' || substr(md5(word), 1, 15))::BIGINT AS a,
               ('0x' || substr(md5(word), 16, 15))::BIGINT AS b
        FROM test_words
    ) CROSS JOIN params CROSS JOIN LATERAL (SELECT unnest(range(params.k)) AS i)
),
member_bits AS (SELECT DISTINCT x FROM member_pos),
flags AS (
    SELECT q.key, bool_and(mb.x IS NOT NULL) AS in_filter
    FROM probe_pos q LEFT JOIN member_bits mb ON q.x = mb.x
    GROUP BY q.key
),
probes AS (SELECT t.word, t.present, f.in_filter FROM test_words t JOIN flags f ON t.word = f.key)
, outcomes AS (
    SELECT CAST(count(*) FILTER (WHERE in_filter AND present) AS BIGINT) AS tp,
           CAST(count(*) FILTER (WHERE in_filter AND NOT present) AS BIGINT) AS fp,
           CAST(count(*) FILTER (WHERE NOT in_filter AND NOT present) AS BIGINT) AS tn,
           CAST(count(*) FILTER (WHERE NOT in_filter AND present) AS BIGINT) AS fn
    FROM probes
)
SELECT n AS n_vocabulary, m AS num_bits, k AS num_hashes, (SELECT train_occurrences FROM totals) AS train_occurrences, (SELECT test_occurrences FROM totals) AS test_occurrences,
       tp AS true_positives, fp AS false_positives, tn AS true_negatives, fn AS false_negatives,
       tp + fp + tn + fn AS total,
       CASE WHEN tp + fp + tn + fn > 0 THEN fp / (tp + fp + tn + fn) ELSE 0.0 END AS fp_rate,
       CASE WHEN tp + fp + tn + fn > 0 THEN fn / (tp + fp + tn + fn) ELSE 0.0 END AS fn_rate,
       CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0.0 END AS fp_rate_negatives
FROM outcomes CROSS JOIN params
