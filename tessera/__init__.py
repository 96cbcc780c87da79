"""tessera: matching, recommending and classifying over large tables with Spark.

The library is organised in layers:

* ``tessera.functions`` - column expressions (parsing, scores, distances, densities)
  that stay inside Spark's generated code.
* ``tessera.sources`` - readers and writers: typed CSV and text files, NumPy shards,
  JDBC tables.
* ``tessera.operators`` - DataFrame-to-DataFrame building blocks (profiles, thresholds,
  nearest-neighbour joins, Gaussian models, evaluation, re-indexing, message parsing).
* ``tessera.plans`` - whole jobs over a folder of tables, one function per result.
* ``tessera.streaming`` - Structured Streaming ingestion jobs.
"""

__version__ = "0.1.0"
