"""Readers and writers: typed text files, NumPy shards and JDBC tables."""
