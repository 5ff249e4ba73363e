-- Problems of externally tagged documents.
SELECT doc_id, tagger, timezone('UTC', tagged_at) AS tagged_at, problem
FROM (
    SELECT doc_id, tagger, tagged_at,
           unnest(list_filter([
               CASE WHEN pos_tags IS NULL THEN 'missing_pos' END,
               CASE WHEN ner_tags IS NULL THEN 'missing_ner' END,
               CASE WHEN (pos_tags IS NOT NULL AND len(tokens) <> len(pos_tags))
                      OR (ner_tags IS NOT NULL AND len(tokens) <> len(ner_tags))
                      OR (pos_tags IS NOT NULL AND ner_tags IS NOT NULL AND len(pos_tags) <> len(ner_tags))
                    THEN 'length_mismatch' END,
               CASE WHEN coalesce(len(list_filter(pos_tags, lambda x: x IS NULL)), 0)
                       + coalesce(len(list_filter(ner_tags, lambda x: x IS NULL)), 0) > 0
                    THEN 'null_tag' END
           ], lambda x: x IS NOT NULL)) AS problem
    FROM tagged_docs
)
