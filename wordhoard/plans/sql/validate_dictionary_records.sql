-- Problems of stored dictionary records.
SELECT record_id, problem
FROM (
    SELECT record_id,
           unnest(list_filter([
               CASE WHEN word IS NULL THEN 'missing_word' END,
               CASE WHEN documents IS NULL THEN 'missing_documents' END,
               CASE WHEN count IS NULL THEN 'missing_count' END,
               CASE WHEN count IS NOT NULL AND count <> coalesce(len(list_distinct(documents)), 0) THEN 'count_mismatch' END,
               CASE WHEN documents IS NOT NULL AND documents <> list_sort(list_distinct(documents)) THEN 'unsorted_documents' END
           ], lambda x: x IS NOT NULL)) AS problem
    FROM dictionary_records
)
