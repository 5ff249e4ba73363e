-- Filter over legacy index words probed with the first n comp.lang.quill line keys.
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
member_lines AS (SELECT value FROM index_exports),
members AS (
    SELECT DISTINCT word
    FROM (SELECT unnest(list_filter(string_split_regex(regexp_replace(value, '[^A-Za-z ]', '', 'g'), ' +'), lambda x: x <> '')) AS word
          FROM member_lines)
),
params AS (
    SELECT n, m, greatest(1, CAST(round(CAST(m AS DOUBLE) / CAST(greatest(n, 1) AS DOUBLE) * ln(2)) AS BIGINT)) AS k
    FROM (SELECT n, CAST(ceil(-CAST(greatest(n, 1) AS DOUBLE) * ln(0.005) / (ln(2) * ln(2))) AS BIGINT) AS m FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM members))
),
member_pos AS (
    SELECT DISTINCT key, ((a % m) + i * (b % m)) % m AS x
    FROM (
        SELECT word AS key,
               ('0x' || substr(md5(word), 1, 15))::BIGINT AS a,
               ('0x' || substr(md5(word), 16, 15))::BIGINT AS b
        FROM members
    ) CROSS JOIN params CROSS JOIN LATERAL (SELECT unnest(range(params.k)) AS i)
),
probe_keys AS (
    SELECT CAST(row_number() OVER (ORDER BY path, line_no) AS BIGINT) AS rank, path, line_no, line_key
    FROM line_keys
    WHERE path LIKE '%/comp.lang.quill/%'
),
probes0 AS (
    SELECT k.rank, k.line_key, mm.word IS NOT NULL AS present
    FROM probe_keys k LEFT JOIN members mm ON k.line_key = mm.word
    WHERE k.rank <= (SELECT n FROM params)
),
probe_distinct AS (SELECT DISTINCT line_key FROM probes0),
probe_pos AS (
    SELECT DISTINCT key, ((a % m) + i * (b % m)) % m AS x
    FROM (
        SELECT line_key AS key,
               ('0x' || substr(md5(line_key), 1, 15))::BIGINT AS a,
               ('0x' || substr(md5(line_key), 16, 15))::BIGINT AS b
        FROM probe_distinct
    ) CROSS JOIN params CROSS JOIN LATERAL (SELECT unnest(range(params.k)) AS i)
),
member_bits AS (SELECT DISTINCT x FROM member_pos),
flags AS (
    SELECT q.key, bool_and(mb.x IS NOT NULL) AS in_filter
    FROM probe_pos q LEFT JOIN member_bits mb ON q.x = mb.x
    GROUP BY q.key
),
probes AS (SELECT p.line_key, p.present, f.in_filter FROM probes0 p JOIN flags f ON p.line_key = f.key)
, outcomes AS (
    SELECT CAST(count(*) FILTER (WHERE in_filter AND present) AS BIGINT) AS tp,
           CAST(count(*) FILTER (WHERE in_filter AND NOT present) AS BIGINT) AS fp,
           CAST(count(*) FILTER (WHERE NOT in_filter AND NOT present) AS BIGINT) AS tn,
           CAST(count(*) FILTER (WHERE NOT in_filter AND present) AS BIGINT) AS fn
    FROM probes
)
SELECT n AS n_vocabulary, m AS num_bits, k AS num_hashes,
       tp AS true_positives, fp AS false_positives, tn AS true_negatives, fn AS false_negatives,
       tp + fp + tn + fn AS total,
       CASE WHEN tp + fp + tn + fn > 0 THEN fp / (tp + fp + tn + fn) ELSE 0.0 END AS fp_rate,
       CASE WHEN tp + fp + tn + fn > 0 THEN fn / (tp + fp + tn + fn) ELSE 0.0 END AS fn_rate,
       CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0.0 END AS fp_rate_negatives
FROM outcomes CROSS JOIN params
