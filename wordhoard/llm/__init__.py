"""Operators for preparing language-model training corpora: deduplication, quality
filtering, archives, packing, sharding and subword encoding, each over DataFrames."""
