-- Every stored record of the default lookup words.
SELECT record_id, word, count, documents FROM dictionary_records WHERE word IN ('play', 'soccer', 'the')
