-- Distinct lowercase terms of every logged query.
WITH terms AS (
    SELECT DISTINCT query_id, term
    FROM (
        SELECT query_id,
               unnest(list_filter(regexp_split_to_array(lower(query_text), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS term
        FROM search_queries
        WHERE query_text IS NOT NULL
    )
)
SELECT query_id, term FROM terms
