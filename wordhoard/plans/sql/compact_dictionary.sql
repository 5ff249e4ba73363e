-- One record per word: the union of all its records.
WITH rec AS (SELECT word, documents FROM dictionary_records WHERE word IS NOT NULL),
pairs AS (
    SELECT DISTINCT word, doc FROM (SELECT word, unnest(documents) AS doc FROM rec) WHERE doc IS NOT NULL
),
rec_words AS (SELECT DISTINCT word FROM rec),
view AS (
    SELECT w.word, CAST(count(p.doc) AS BIGINT) AS count,
           coalesce(list_sort(list(p.doc) FILTER (WHERE p.doc IS NOT NULL)), []::VARCHAR[]) AS documents
    FROM rec_words w LEFT JOIN pairs p USING (word)
    GROUP BY w.word
)
SELECT word, count, documents FROM view
