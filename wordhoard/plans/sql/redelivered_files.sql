-- Paths landed at two or more distinct times, with their number of distinct contents.
SELECT path,
       CAST(count(DISTINCT landed_at) AS BIGINT) AS n_deliveries,
       CAST(count(DISTINCT content) AS BIGINT) AS n_contents,
       timezone('UTC', min(landed_at)) AS first_landed_at,
       timezone('UTC', max(landed_at)) AS last_landed_at
FROM newsfiles
GROUP BY path
HAVING count(DISTINCT landed_at) >= 2
