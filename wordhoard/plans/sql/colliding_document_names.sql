-- Base names standing for two or more paths.
WITH latest AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS doc, content AS text, landed_at
    FROM (
        SELECT path, content, landed_at,
               row_number() OVER (PARTITION BY path ORDER BY landed_at DESC) AS rn
        FROM newsfiles
    )
    WHERE rn = 1
)
SELECT doc, CAST(count(*) AS BIGINT) AS n_paths, list_sort(list(path)) AS paths,
       CAST(count(DISTINCT text) AS BIGINT) AS n_contents
FROM latest
GROUP BY doc
HAVING count(*) >= 2
