-- The full token table: spans, vectors, POS and entity tags.
WITH RECURSIVE pieces AS (
    SELECT sample_id, i, arr[i + 1] AS piece
    FROM (
        SELECT sample_id, arr, unnest(range(len(arr))) AS i
        FROM (
            SELECT sample_id, regexp_extract_all(text, '[\p{L}\p{N}]+(?:[''-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\n\x0B\f\r]|[ \t\n\x0B\f\r]+') AS arr
            FROM nlp_samples
            WHERE text IS NOT NULL AND text <> ''
        )
    )
),
laid AS (
    SELECT sample_id, i, piece,
           NOT regexp_matches(piece, '^[ \t\n\x0B\f\r]') AS is_token,
           coalesce(sum(length(piece)) OVER (PARTITION BY sample_id ORDER BY i
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b
    FROM pieces
),
tokens AS (
    SELECT sample_id,
           CAST(row_number() OVER (PARTITION BY sample_id ORDER BY i) - 1 AS BIGINT) AS idx,
           piece AS token,
           CAST(b AS INTEGER) AS "begin",
           CAST(b + length(piece) - 1 AS INTEGER) AS "end"
    FROM laid
    WHERE is_token
),
phrases AS (
    SELECT array_to_string(toks, ' ') AS gram, len(toks) AS glen, min(ner) AS ner
    FROM (
        SELECT regexp_extract_all(phrase, '[\p{L}\p{N}]+(?:[''-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\n\x0B\f\r]') AS toks, ner
        FROM gazetteer
        WHERE phrase IS NOT NULL AND ner IS NOT NULL
    )
    WHERE len(toks) > 0
    GROUP BY 1, 2
),
-- n-grams of up to 8 tokens; the phrase list has no longer phrase
windowed AS (
    SELECT sample_id, idx,
           list(token) OVER (PARTITION BY sample_id ORDER BY idx ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS ahead
    FROM tokens
),
cands AS (
    SELECT sample_id, idx, l AS glen, array_to_string(ahead[1:l], ' ') AS gram
    FROM (SELECT sample_id, idx, ahead, unnest(range(1, len(ahead) + 1)) AS l FROM windowed)
),
best AS (
    SELECT c.sample_id, c.idx, max(c.glen) AS glen, arg_max(p.ner, c.glen) AS ner
    FROM cands c JOIN phrases p ON c.gram = p.gram AND c.glen = p.glen
    GROUP BY c.sample_id, c.idx
),
ntok AS (SELECT sample_id, count(*) AS n FROM tokens GROUP BY sample_id),
scan AS (
    SELECT sample_id, CAST(0 AS BIGINT) AS pos, n FROM ntok
    UNION ALL
    SELECT s.sample_id, s.pos + coalesce(b.glen, 1), s.n
    FROM scan s LEFT JOIN best b ON b.sample_id = s.sample_id AND b.idx = s.pos
    WHERE s.pos < s.n
),
taken AS (
    SELECT b.sample_id, b.idx, b.glen, b.ner
    FROM scan s JOIN best b ON b.sample_id = s.sample_id AND b.idx = s.pos
),
covered AS (
    SELECT sample_id, idx + i AS idx, ner
    FROM (SELECT sample_id, idx, ner, unnest(range(glen)) AS i FROM taken)
),
ner_tags AS (
    SELECT t.sample_id, t.idx, t.token, coalesce(c.ner, 'O') AS ner
    FROM tokens t LEFT JOIN covered c ON c.sample_id = t.sample_id AND c.idx = t.idx
),
lex AS (SELECT word, min(pos) AS pos FROM lexicon WHERE word IS NOT NULL AND pos IS NOT NULL GROUP BY word),
pos_tags AS (
SELECT t.sample_id, t.idx, t.token,
       coalesce(l.pos, CASE
           WHEN regexp_full_match(t.token, '[0-9]+') THEN 'CD'
           WHEN NOT regexp_matches(t.token, '[\p{L}\p{N}]') THEN 'SYM'
           WHEN lower(t.token) LIKE '%ble' THEN 'JJ'
           WHEN regexp_matches(t.token, '^\p{Lu}') THEN 'NNP'
           WHEN t.token LIKE '%ly' THEN 'RB'
           WHEN t.token LIKE '%ing' THEN 'VBG'
           WHEN t.token LIKE '%ed' THEN 'VBD'
           ELSE 'NN'
       END) AS pos
FROM tokens t LEFT JOIN lex l ON lower(t.token) = l.word
),
annotated AS (
    SELECT t.sample_id, t.idx, t.token, t."begin", t."end",
           coalesce(v.vector, list_transform(range(100), lambda i: CAST(0 AS FLOAT))) AS vector,
           p.pos, n.ner
    FROM tokens t
    JOIN pos_tags p ON p.sample_id = t.sample_id AND p.idx = t.idx
    JOIN ner_tags n ON n.sample_id = t.sample_id AND n.idx = t.idx
    LEFT JOIN word_vectors v ON lower(t.token) = v.word
)
SELECT sample_id, idx, token, "begin", "end", vector, pos, ner FROM annotated
