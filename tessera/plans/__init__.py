"""Whole jobs over a folder of Parquet tables: each function takes ``(spark, base)``.

``base`` is the folder holding one ``<table>.parquet`` per input table.
"""
