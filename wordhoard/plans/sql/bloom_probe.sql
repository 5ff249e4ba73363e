-- Logged query terms probed against a filter over the dictionary words.
WITH terms AS (
    SELECT DISTINCT query_id, term
    FROM (
        SELECT query_id,
               unnest(list_filter(regexp_split_to_array(lower(query_text), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS term
        FROM search_queries
        WHERE query_text IS NOT NULL
    )
),
members AS (SELECT DISTINCT word FROM dictionary_records WHERE word IS NOT NULL),
params AS (
    SELECT n, m, greatest(1, CAST(round(CAST(m AS DOUBLE) / CAST(greatest(n, 1) AS DOUBLE) * ln(2)) AS BIGINT)) AS k
    FROM (SELECT n, CAST(ceil(-CAST(greatest(n, 1) AS DOUBLE) * ln(0.001) / (ln(2) * ln(2))) AS BIGINT) AS m FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM members))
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
probe_terms AS (SELECT DISTINCT term FROM terms),
probe_pos AS (
    SELECT DISTINCT key, ((a % m) + i * (b % m)) % m AS x
    FROM (
        SELECT term AS key,
               ('0x' || substr(md5(term), 1, 15))::BIGINT AS a,
               ('0x' || substr(md5(term), 16, 15))::BIGINT AS b
        FROM probe_terms
    ) CROSS JOIN params CROSS JOIN LATERAL (SELECT unnest(range(params.k)) AS i)
),
member_bits AS (SELECT DISTINCT x FROM member_pos),
flags AS (
    SELECT q.key, bool_and(mb.x IS NOT NULL) AS in_filter
    FROM probe_pos q LEFT JOIN member_bits mb ON q.x = mb.x
    GROUP BY q.key
)
SELECT t.query_id, t.term, f.in_filter FROM terms t JOIN flags f ON t.term = f.key
