-- Agreement of tagger versions on the documents both tagged (latest tagging per document and tagger).
WITH latest AS (
    SELECT doc_id, tagger, tokens, pos_tags, ner_tags
    FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, tagger ORDER BY tagged_at DESC) AS rn
        FROM tagged_docs
    )
    WHERE rn = 1
),
pairs AS (
    SELECT a.tagger AS tagger_a, b.tagger AS tagger_b,
           a.tokens AS tok_a, b.tokens AS tok_b,
           a.pos_tags AS pa, b.pos_tags AS pb, a.ner_tags AS na, b.ner_tags AS nb
    FROM latest a JOIN latest b ON a.doc_id = b.doc_id AND a.tagger < b.tagger
),
per_doc AS (
    SELECT tagger_a, tagger_b,
           coalesce(tok_a = tok_b AND len(pa) = len(tok_a) AND len(pb) = len(tok_a)
                    AND len(na) = len(tok_a) AND len(nb) = len(tok_a), false) AS ok,
           len(tok_a) AS n, pa, pb, na, nb
    FROM pairs
)
SELECT tagger_a, tagger_b,
       CAST(count(*) AS BIGINT) AS n_docs,
       CAST(coalesce(sum(CASE WHEN ok THEN n ELSE 0 END), 0) AS BIGINT) AS n_tokens,
       coalesce(sum(CASE WHEN ok THEN len(list_filter(range(n), lambda i: pa[i + 1] IS NOT DISTINCT FROM pb[i + 1])) ELSE 0 END)
                / nullif(sum(CASE WHEN ok THEN n ELSE 0 END), 0), 0.0) AS pos_agreement,
       coalesce(sum(CASE WHEN ok THEN len(list_filter(range(n), lambda i: na[i + 1] IS NOT DISTINCT FROM nb[i + 1])) ELSE 0 END)
                / nullif(sum(CASE WHEN ok THEN n ELSE 0 END), 0), 0.0) AS ner_agreement
FROM per_doc
GROUP BY tagger_a, tagger_b
