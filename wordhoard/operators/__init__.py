"""DataFrame -> DataFrame operators: index, search, Bloom filters, words, tags,
annotation, validation, ordering and upserts."""
