-- Word vectors of every token, zeros when unknown.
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
)
SELECT t.sample_id, t.idx, t.token,
       coalesce(v.vector, list_transform(range(100), lambda i: CAST(0 AS FLOAT))) AS vector
FROM tokens t LEFT JOIN word_vectors v ON lower(t.token) = v.word
