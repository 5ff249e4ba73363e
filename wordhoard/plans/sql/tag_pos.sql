-- Part-of-speech tag of every token from the lexicon and spelling rules.
WITH pieces AS (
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
lex AS (SELECT word, min(pos) AS pos FROM lexicon WHERE word IS NOT NULL AND pos IS NOT NULL GROUP BY word)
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
