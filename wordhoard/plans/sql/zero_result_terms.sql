-- Terms of zero-result queries, how many such queries hold them, and whether the store knows them.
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
),
zero AS (SELECT t.query_id, t.term FROM terms t WHERE t.query_id NOT IN (SELECT query_id FROM matches)),
store_words AS (SELECT DISTINCT word FROM dictionary_records WHERE word IS NOT NULL)
SELECT z.term, CAST(count(*) AS BIGINT) AS n_queries, any_value(s.word IS NOT NULL) AS in_store
FROM zero z LEFT JOIN store_words s ON z.term = s.word
GROUP BY z.term
