"""Preparing text corpora for language-model training.

Each module holds one operation on tables of documents, pages, conversations or vectors;
``tessera.llm.jobs`` applies them to a folder of tables. Intermediate tables are written
below ``spark.checkpoint.dir``, so that a lost executor costs only its own tasks.
"""
