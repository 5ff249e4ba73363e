-- The text table as stored.
SELECT sample_id, text, source, timezone('UTC', collected_at) AS collected_at FROM nlp_samples
