-- Each non-empty sample as one document spanning its whole text.
SELECT sample_id, CAST(0 AS INTEGER) AS "begin", CAST(length(text) - 1 AS INTEGER) AS "end"
FROM nlp_samples
WHERE text IS NOT NULL AND text <> ''
