"""Structured Streaming jobs that keep the index, the dictionary store, query
results, tag counts and the vocabulary current while input keeps landing."""
