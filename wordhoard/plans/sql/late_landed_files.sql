-- Deliveries landed at least one week after the file's modification time.
SELECT DISTINCT path, newsgroup, timezone('UTC', modified_at) AS modified_at, timezone('UTC', landed_at) AS landed_at,
       CAST((epoch_us(landed_at) - epoch_us(modified_at)) / 3600000000.0 AS DOUBLE) AS delay_hours
FROM newsfiles
WHERE (epoch_us(landed_at) - epoch_us(modified_at)) / 3600000000.0 >= 168.0
