"""wordhoard: search and analyse newsgroup text collections with Spark DataFrames.

The package builds and queries an inverted index over landed corpus files, keeps an
append-only dictionary store of index records, sizes, builds and probes Bloom filters
as bit tables, annotates text with tokens, word vectors, part-of-speech and entity
tags from caller-supplied model tables, and counts and cross-tabulates those tags.

Layout:
    functions/  column expressions (cleaning, line splitting, query terms, base names)
    sources/    fixed-schema readers, corpus scans, dictionary store, text export
    operators/  DataFrame -> DataFrame building blocks (index, search, bloom, tags, ...)
    plans/      end-to-end jobs taking (spark, table_folder) and returning a DataFrame
    streaming/  Structured Streaming versions of the incremental jobs

``python -m wordhoard list`` lists the jobs; ``python -m wordhoard <job> <tables>
<out>`` runs one and writes its result as Parquet.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
