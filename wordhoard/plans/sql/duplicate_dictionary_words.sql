-- Words held by two or more dictionary records.
SELECT word, CAST(count(*) AS BIGINT) AS n_records
FROM dictionary_records
WHERE word IS NOT NULL
GROUP BY word
HAVING count(*) >= 2
