-- Per-token POS-by-NER pair counts.
SELECT pos, ner, CAST(count(*) AS BIGINT) AS count
FROM (
    SELECT unnest(pos_tags) AS pos, unnest(ner_tags) AS ner
    FROM tagged_docs
    WHERE pos_tags IS NOT NULL AND ner_tags IS NOT NULL AND len(pos_tags) = len(ner_tags)
)
GROUP BY pos, ner
