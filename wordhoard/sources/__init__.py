"""Readers and writers: fixed-schema tables, corpus scans, the dictionary store,
index text files and the shared work folder."""
