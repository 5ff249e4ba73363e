-- Number of distinct terms and of matching documents per logged query.
WITH terms AS (
    SELECT DISTINCT query_id, term
    FROM (
        SELECT query_id,
               unnest(list_filter(regexp_split_to_array(lower(query_text), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS term
        FROM search_queries
        WHERE query_text IS NOT NULL
    )
),
store AS (
    SELECT DISTINCT word, doc
    FROM (SELECT word, unnest(documents) AS doc FROM dictionary_records WHERE word IS NOT NULL)
    WHERE doc IS NOT NULL
),
n_terms AS (SELECT query_id, count(*) AS n FROM terms GROUP BY query_id),
hits AS (
    SELECT t.query_id, p.doc, count(*) AS k
    FROM terms t JOIN store p ON t.term = p.word
    GROUP BY t.query_id, p.doc
),
matches AS (
    SELECT h.query_id, h.doc FROM hits h JOIN n_terms n USING (query_id) WHERE h.k = n.n
)
SELECT q.query_id, CAST(coalesce(n.n, 0) AS BIGINT) AS n_terms, CAST(coalesce(c.k, 0) AS BIGINT) AS n_matches
FROM search_queries q
LEFT JOIN n_terms n USING (query_id)
LEFT JOIN (SELECT query_id, count(DISTINCT doc) AS k FROM matches GROUP BY query_id) c USING (query_id)
