"""NumPy ``.npy`` array shards read into rows of (file, pos, features).

Files are listed and loaded by Spark's binary-file source, one file per row, and
decoded on the executors in Arrow batches. Only plain numeric two-dimensional arrays
are accepted (never pickled objects); anything else fails the job naming the file.
"""

from __future__ import annotations

import io
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "file string, pos bigint, features array<double>"


class BadShardError(ValueError):
    """Raised for a file that is not a plain numeric 2-d array of the expected width."""


def decode_npy(name: str, data: bytes, width: int | None) -> np.ndarray:
    """The float64 matrix stored in ``data``; raises :class:`BadShardError` otherwise."""
    try:
        arr = np.load(io.BytesIO(data), allow_pickle=False)
    except Exception as ex:
        raise BadShardError(f"{name}: not a readable .npy array ({ex})") from None
    if not isinstance(arr, np.ndarray) or arr.dtype.kind not in "iuf" or arr.ndim != 2:
        raise BadShardError(f"{name}: expected a 2-d numeric array, got {getattr(arr, 'dtype', type(arr))} "
                            f"with shape {getattr(arr, 'shape', None)}")
    if width is not None and arr.shape[1] != width:
        raise BadShardError(f"{name}: expected width {width}, got {arr.shape[1]}")
    return arr.astype(np.float64, copy=False)


def _decoder(width: int | None):
    def decode(batches):
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, data in zip(paths, contents):
                arr = decode_npy(os.path.basename(path), data, width)
                n = arr.shape[0]
                flat = pa.array(arr.reshape(-1), type=pa.float64())
                offsets = pa.array(np.arange(0, (n + 1) * arr.shape[1], arr.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([os.path.basename(path)] * n, type=pa.string()),
                     pa.array(np.arange(n, dtype=np.int64)),
                     pa.ListArray.from_arrays(offsets, flat)],
                    names=["file", "pos", "features"])
    return decode


def read_npy(spark: SparkSession, path: str, width: int | None = None, glob: str = "*.npy") -> DataFrame:
    """Rows ``(file, pos, features)`` of every ``.npy`` shard under ``path``.

    Each shard must stay below 2 GB (it is one binary value). ``width``, when given, is
    the required number of columns.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInArrow(_decoder(width), SCHEMA)
