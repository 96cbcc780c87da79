"""Near-duplicate vectors found through binary codes of randomly rotated vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.operators.components import connected_components
from tessera.llm.tables import whole_runs
from tessera.session import written

# Vectors meet in buckets named by BITS code bits, in so many tables that a pair at the least
# cosine meets in none of them with a probability of at most MISSED.
BITS = 10
MISSED = 5e-7
# A bucket with more vectors than this is compared in pairs of blocks.
BLOCK_ROWS = 1500
_SEED = 17
# More tables than this cost more than they find; pairs that far apart are no near-duplicates.
MOST_TABLES = 500


def tables_for(min_cosine: float) -> int:
    """Tables needed to find pairs at ``min_cosine``: two bits agree as often as the angle is small."""
    meet = (1 - math.acos(max(-1.0, min(1.0, min_cosine))) / math.pi) ** BITS
    return 1 if meet >= 1 else math.ceil(math.log(MISSED) / math.log(1 - meet)) if meet > 0 else MOST_TABLES + 1


def rotations(width: int, tables: int) -> np.ndarray:
    """Random rotations stacked until their rows give bits for all tables."""
    random = np.random.default_rng(_SEED)
    turns = [np.linalg.qr(random.standard_normal((width, width)))[0] for _ in range(-(-BITS * tables // width))]
    return np.concatenate(turns)


def encode(vectors: np.ndarray, turns: np.ndarray, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket names of unit vectors in each table, and their correction factors.

    The code of a vector is the signs of its first rotation. The factor is the inner product
    of the rotated vector with its code, scaled to length 1.
    """
    rotated = vectors @ turns.T
    width = vectors.shape[1]
    bits = (rotated[:, :BITS * tables] > 0).reshape(len(vectors), tables, BITS)
    return bits @ (1 << np.arange(BITS)), np.abs(rotated[:, :width]).sum(axis=1) / np.sqrt(width)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1).astype("float64")


def _codes(tables: int):
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            widths = batch.column("vector").value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                if width not in turns:
                    turns[width] = rotations(width, tables)
                vectors = _matrix(part.column("vector"))
                unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                names, factors = encode(unit, turns[width], tables)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), part.column("copies"), part.column("vector"),
                     pa.array(list(names.astype("int16")), pa.list_(pa.int16())), pa.array(factors)],
                    ["id", "label", "copies", "vector", "names", "factor"])

    return codes


def _compare(min_cosine: float):
    """Compare vectors in the same bucket, given sorted by it.

    For a pair of unit vectors o and q, <code(o), q> / factor(o) estimates <o, q> without
    bias. Its error is at most sqrt(1 - <o, q>^2) * sqrt(1 - factor^2) / factor, so an
    estimate lower than the threshold by more than that bound settles the pair; the others
    are computed exactly, in double precision. A pair that also meets in an earlier table
    is left to that one. Gives for each linked vector its links here (counting copies) and
    one vector to which it is connected.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for run in whole_runs(batches, "bucket"):
            bucket, ids, copies, block, table = (run.column(c).to_numpy() for c in ("bucket", "id", "copies", "block", "table"))
            if not (bucket[1:] == bucket[:-1]).any():
                continue
            widths = run.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                mine = np.flatnonzero(widths == width)
                part = run.take(pa.array(mine))
                vectors, names = _matrix(part.column("vector")), _matrix(part.column("names")).astype("int16")
                if width not in turns:
                    turns[width] = rotations(width, 1)[:width]
                unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                rotated = (unit @ turns[width].T).astype("float32")
                codes = np.where(rotated > 0, np.float32(1), np.float32(-1)) / np.float32(np.sqrt(width))
                factor = part.column("factor").to_numpy()
                lowest = min_cosine - np.sqrt(1 - min_cosine ** 2) * np.sqrt(np.maximum(0, 1 - factor ** 2)) / factor - 1e-5
                b, k, t = bucket[mine], block[mine], table[mine]
                left, right = [np.empty(0, "int64")], [np.empty(0, "int64")]
                for apart in range(1, len(mine)):
                    i = np.flatnonzero(b[apart:] == b[:-apart])
                    if not len(i):
                        break
                    j = i + apart
                    i, j = (x[(k[i] != k[j]) | (k[i] < 0)] for x in (i, j))
                    likely = np.einsum("ij,ij->i", codes[i], rotated[j]) >= lowest[i] * factor[i]
                    i, j = i[likely], j[likely]
                    exact = np.einsum("ij,ij->i", unit[i], unit[j]) >= min_cosine
                    i, j = i[exact], j[exact]
                    first = (names[i] == names[j]).argmax(axis=1) == t[i]
                    left.append(i[first])
                    right.append(j[first])
                i, j = np.concatenate(left), np.concatenate(right)
                if not len(i):
                    continue
                links = np.bincount(i, copies[mine][j], len(mine)) + np.bincount(j, copies[mine][i], len(mine))
                root, before = np.arange(len(mine)), None
                while before is None or (root != before).any():
                    before = root.copy()
                    np.minimum.at(root, i, root[j])
                    np.minimum.at(root, j, root[i])
                    root = root[root]
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[mine][linked]), pa.array(links[linked].astype("int64")), pa.array(ids[mine][root[linked]])],
                    ["a", "links", "b"])

    return compare


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 min_cosine: float = 0.98) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least ``min_cosine``.

    Returns for every row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable by links, itself included) and ``kept``
    (whether that is its own). Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do those with a null label or of different lengths. A
    row with a null id counts for others' links, and as a component of its own is null.

    Equal vectors are compared as one. The lower ``min_cosine``, the more tables are needed to find
    all pairs; below about 0.6 it is refused.
    """
    tables = tables_for(min_cosine)
    if tables > MOST_TABLES:
        raise ValueError("min_cosine is too low for a search of near-duplicates")
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    sound = F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("key", F.when(F.coalesce(sound, F.lit(False)), F.struct("label", "vector")))
    classes = written(rows.where("key is not null").groupBy("key").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first")).select(
        F.monotonically_increasing_id().alias("id"), "key", "copies", "first"), "vector-classes")
    codes = classes.select("id", F.xxhash64("key.label").alias("label"), "copies", F.col("key.vector").cast("array<double>").alias("vector")).mapInArrow(
        _codes(tables), "id long, label long, copies long, vector array<double>, names array<short>, factor double")
    kind = vectors.schema[vector].dataType  # the vectors go on as they came, so floats stay small
    codes = written(codes.withColumn("vector", F.col("vector").cast(kind)), "vector-codes")
    in_tables = lambda df: df.select("*", F.posexplode("names").alias("table", "name")).withColumn("width", F.size("vector"))
    where = ["label", "width", "table", "name"]
    large = (in_tables(codes.select("label", "vector", "names")).groupBy(*where).count()
             .where(F.col("count") > BLOCK_ROWS).select(*where, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    # A vector of a large bucket goes to the meeting of its block with each block, its own included.
    own = F.pmod("id", F.col("blocks")).cast("int")
    meetings = F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(-1).alias("low"), F.lit(-1).alias("high")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least(own, o).alias("low"), F.greatest(own, o).alias("high"))))
    met = (in_tables(codes).join(large, where, "left").withColumn("own", own)
           .withColumn("meeting", F.explode(meetings))
           .select(F.xxhash64(*where, "meeting").alias("bucket"), "id", "copies", "vector", "names", "factor", "table", "width",
                   F.when(F.col("meeting.low") == F.col("meeting.high"), -1).otherwise(F.col("own")).alias("block")))
    links = written(met.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _compare(min_cosine), "a long, links long, b long"), "vector-links")
    roots = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    rooted = classes.join(roots, classes["id"] == roots["node"], "left").select(
        "id", "key", "copies", "first", F.coalesce("root", "id").alias("root"))
    named = [F.xxhash64("key").alias("h0"), F.xxhash64("key", F.lit(1)).alias("h1")]  # rows find their class by 128 bits
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rooted.join(smallest, "root").join(counts, "id", "left").select(
        *named, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return rows.select("vec_id", *[F.when(F.col("key").isNotNull(), name).alias(f"h{i}") for i, name in enumerate(named)]).join(
        found, ["h0", "h1"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
