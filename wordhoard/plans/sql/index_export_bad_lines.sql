-- Legacy index lines that cannot be loaded, with the reason.
WITH parsed AS (
    SELECT export_file, line_no, value, f,
           CASE WHEN len(f) < 3 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS INTEGER) IS NULL THEN 'bad_count'
           END AS reason
    FROM (
        SELECT export_file, line_no, value,
               string_split_regex(regexp_replace(value, '(,[ \t\n\x0B\f\r]+)+$', ''), ',[ \t\n\x0B\f\r]+') AS f
        FROM index_exports
    )
),
loaded AS (
    SELECT export_file, line_no, f[1] AS word, CAST(f[2] AS INTEGER) AS count, f[3:] AS documents
    FROM parsed
    WHERE reason IS NULL
)
SELECT export_file, line_no, value, reason FROM parsed WHERE reason IS NOT NULL
