"""Exact nearest-neighbour search in a saved table of cells.

Candidates are dealt once into cells of nearby vectors, whose number grows with the table, and
written with a summary of each cell. Any later search first looks into the cell around each
query; what it finds there bounds the distance, and only cells that can hold something as
near are searched as well. The answer equals that of a search through all candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, functions as F

from tessera.functions.packing import pack, packed, unpack
from tessera.operators.neighbors import METRICS, block_rows, lengths, nearest_rows, own_places, search_tasks
from tessera.session import scratch_path, written

# Bytes of vectors that a cell holds on average, and of the sample from which cells are made.
CELL_BYTES = 256 * 1024
SAMPLE_BYTES = 64 * 1024 * 1024
SAMPLE_PER_CELL, MAX_CELLS = 20, 50_000
# Balls grow with the square root of the table's bytes: one of this size holds a table of this size.
BALL_BYTES = 4 * 1024 * 1024
# Vectors of a cell, and queries to it, that meet in one task at most; fewer if they are wide.
BLOCK_VECTORS = 20_000
# Numbers of a matrix of distances held at once, and bytes of queries sent at once.
MATRIX_SIZE = 1_000_000
SENT_BYTES = 16 * 1024 * 1024

Locate = Callable[[np.ndarray], np.ndarray]


def median_boxes(sample: np.ndarray, cells: int) -> Locate:
    """Cut a sample at medians, the widest dimension first, into ``cells`` boxes; tell a vector's box."""
    dims, cuts, below = [], [], []
    waiting, boxes = [(np.arange(len(sample)), cells, -1, 0)], 0
    while waiting:
        rows, n, parent, side = waiting.pop()
        name = len(dims)
        spread = np.ptp(sample[rows], axis=0) if len(rows) > 1 else np.zeros(sample.shape[1])
        dim = int(spread.argmax())
        cut = np.quantile(sample[rows, dim], (n // 2) / n, method="higher") if n > 1 and spread[dim] > 0 else None
        low = sample[rows, dim] < cut if cut is not None else None
        if cut is not None and not low.any():  # the lowest value fills more than half: cut above it
            cut = sample[rows, dim][sample[rows, dim] > cut].min()
            low = sample[rows, dim] < cut
        if parent >= 0:
            below[parent][side] = name if cut is not None else ~boxes
        elif cut is None:
            return lambda x: np.zeros(len(x), "int32")
        if cut is None:
            boxes += 1
            continue
        dims.append(dim)
        cuts.append(cut)
        below.append([0, 0])
        waiting += [(rows[low], n // 2, name, 0), (rows[~low], n - n // 2, name, 1)]
    dims, cuts, below = np.array(dims), np.array(cuts), np.array(below)

    def locate(x: np.ndarray) -> np.ndarray:
        at = np.zeros(len(x), "int64")
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            at[inner] = below[node, (x[inner, dims[node]] >= cuts[node]).astype(int)]
        return (~at).astype("int32")

    return locate


def pivot_balls(sample: np.ndarray, cells: int) -> tuple[Locate, np.ndarray]:
    """Choose ``cells`` pivots in the middle of groups of a sample; a vector belongs to the nearest."""
    pivots = np.unique(sample, axis=0)
    pivots = pivots[np.random.default_rng(0).permutation(len(pivots))[:cells]]

    def locate(x: np.ndarray) -> np.ndarray:
        step = max(1, MATRIX_SIZE // len(pivots))
        half = np.einsum("ij,ij->i", pivots, pivots) / 2
        parts = [(half - x[i:i + step] @ pivots.T).argmin(axis=1) for i in range(0, len(x), step)]
        return np.concatenate([np.empty(0, "int32"), *parts]).astype("int32")

    for _ in range(4):
        near = locate(sample)
        for i in np.unique(near):
            pivots[i] = sample[near == i].mean(axis=0)
    return locate, pivots


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def save_cells(candidates: DataFrame, path: str, id_col: str = "id", vec_col: str = "features", label: str | None = None,
               shape: str = "boxes", cell_bytes: int | None = None) -> None:
    """Write candidates by cell to ``<path>/rows`` and the cells to ``<path>/cells``.

    ``shape`` is ``boxes`` (median cuts, for narrow vectors) or ``balls`` (around pivots, for wide ones). Vectors
    must have one width and neither null nor NaN. Beyond MAX_CELLS, cells grow instead. Few balls
    can be ruled out for a wide vector, which is sent to all others: so they grow with the table.
    """
    if shape not in ("boxes", "balls"):
        raise ValueError("shape must be boxes or balls")
    rows = candidates.select(F.col(id_col).cast("long").alias("cid"), F.col(vec_col).cast("array<double>").alias("cv"),
                             (F.col(label) if label else F.lit(None)).cast("int").alias("cl"))
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("cv")), F.lit(1))).first()
    if cell_bytes is None:
        cell_bytes = CELL_BYTES if shape == "boxes" else int(max(BALL_BYTES, (BALL_BYTES * n * 8 * width) ** 0.5))
    cells = int(min(MAX_CELLS, SAMPLE_BYTES // (8 * width * SAMPLE_PER_CELL), -(-n * 8 * width // cell_bytes)))
    pivots = None
    locate = lambda x: np.zeros(len(x), "int32")
    if cells > 1:
        some = rows.select("cv").sample(min(1.0, cells * SAMPLE_PER_CELL / n), seed=0).toPandas()["cv"]
        if len(some):
            locate, pivots = (median_boxes(_matrix(some), cells), None) if shape == "boxes" else pivot_balls(_matrix(some), cells)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch["cv"])
                yield batch.assign(cv=pack(vectors), cell=locate(vectors))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = unpack(batch["cv"]).astype(float) if len(batch) else np.empty((0, width))
            found = []
            for cell in batch["cell"].unique():
                own = vectors[batch["cell"].to_numpy() == cell]
                centre = np.empty(0) if pivots is None else pivots[cell]
                far = [0.0, 0.0] if pivots is None else [np.sqrt(lengths(own - centre, "l2").max()), lengths(own - centre, "l1").max()]
                box = (own.min(axis=0), own.max(axis=0)) if pivots is None else (centre, centre)
                found.append((cell, len(own), *box, *far))
            yield pd.DataFrame(found, columns=["cell", "n", "low", "high", "far_l2", "far_l1"])

    def merge(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(key[0], parts["n"].sum(), _matrix(parts["low"]).min(axis=0), _matrix(parts["high"]).max(axis=0),
                              parts["far_l2"].max(), parts["far_l1"].max())], columns=parts.columns)

    rows.mapInPandas(place, "cid long, cv binary, cl int, cell int").write.parquet(f"{path}/rows")
    summary = "cell int, n long, low array<double>, high array<double>, far_l2 double, far_l1 double"
    saved = candidates.sparkSession.read.parquet(f"{path}/rows")
    saved.select("cv", "cell").mapInPandas(measure, summary).groupBy("cell").applyInPandas(merge, summary).write.parquet(f"{path}/cells")


@dataclass(frozen=True)
class Found:
    """Neighbours found, pairs of a query and a candidate in all, and how many of them were compared."""

    neighbours: DataFrame
    pairs: int
    compared: int


def _search(queries: DataFrame, rows: DataFrame, cells: DataFrame, k: int, metrics: tuple[str, ...], skip_own: bool,
            width: int, compared: int) -> DataFrame:
    """The ``k`` nearest rows of a cell to each query sent there: ``m, qid, cid, d, cl``; d is squared for l2."""

    def best(key: tuple, asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(there):
            there = there.sort_values("cid", kind="stable")
            ids, labels, vectors, queries = there["cid"].to_numpy(), there["cl"].to_numpy(), unpack(there["cv"]), unpack(asked["qv"])
            names = asked["qid"].to_numpy()
            own = own_places(names, ids) if skip_own else None
            for metric in metrics:
                limit = asked[metric].to_numpy(float)
                query, at, d = nearest_rows(queries, vectors, k, metric, own, np.where(np.isnan(limit), np.inf, limit))
                found.append(pd.DataFrame({"m": METRICS.index(metric), "qid": names[query], "cid": ids[at], "d": d, "cl": labels[at]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["m", "qid", "cid", "d", "cl"])

    most = min(BLOCK_VECTORS, block_rows(width))
    blocks = lambda n: F.greatest(F.lit(1), F.ceil(n / most)).cast("int")
    sizes = F.broadcast(queries.groupBy("cell").agg(blocks(F.count("*")).alias("nq")).join(
        F.broadcast(cells.select("cell", blocks(F.col("n")).alias("nc"))), "cell"))  # MAX_CELLS rows at most
    own_block = lambda name, n: F.pmod(F.xxhash64(name), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(sizes, "cell").select("cell", own_block("qid", "nq").alias("qb"), each("nc").alias("cb"), "qid", "qv", *METRICS)
    right = rows.join(sizes, "cell").select("cell", each("nq").alias("qb"), own_block("cid", "nc").alias("cb"), "cid", "cv", "cl")
    tasks = search_tasks(queries.sparkSession, compared, width * len(metrics))
    left, right = (side.repartition(tasks, "cell", "qb", "cb").groupBy("cell", "qb", "cb") for side in (left, right))
    return left.cogroup(right).applyInPandas(best, "m int, qid long, cid long, d double, cl int")


def search_cells(queries: DataFrame, path: str, k: int = 1, metrics: tuple[str, ...] = ("l2",), id_col: str = "id",
                 vec_col: str = "features", skip_own: bool = False) -> Found:
    """The ``k`` nearest saved candidates of each query: ``metric, id, place, nn_id, distance, nn_label``.

    ``place`` counts from 1; ties go to the lower candidate id. With ``skip_own`` a candidate with
    the query's id is no neighbour. Queries without any candidate have no row.
    """
    spark = queries.sparkSession
    rows, cells = spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/cells")
    known: list[Row] = cells.orderBy("cell").collect()  # MAX_CELLS rows at most
    asked = queries.select(F.col(id_col).cast("long").alias("qid"), packed(vec_col).alias("qv"))
    names, n = np.array([r["cell"] for r in known]), np.array([r["n"] for r in known])
    low, high = (np.array([r[side] for r in known], dtype=float) for side in ("low", "high"))
    far = {m: np.array([r[f"far_{m}"] for r in known]) for m in METRICS}

    def reach(vectors: np.ndarray, metric: str) -> np.ndarray:
        """Distance to the box or to the pivot of each cell."""
        total = np.zeros((len(vectors), len(names)))
        for i in range(vectors.shape[1]):
            x = vectors[:, i, None]
            apart = np.maximum(np.maximum(low[:, i] - x, x - high[:, i]), 0)
            total += apart ** 2 if metric == "l2" else apart
        return np.sqrt(total) if metric == "l2" else total

    def send(first: bool):
        """To the nearest cell, or to all others that may hold something as near as the limits."""
        def cells_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                step = max(1, MATRIX_SIZE // len(names))
                for start in range(0, len(batch), step):
                    some = batch.iloc[start:start + step]
                    vectors = unpack(some["qv"]).astype(float)
                    at = np.zeros((len(some), len(names)), bool)
                    if first:
                        at[np.arange(len(some)), reach(vectors, metrics[0]).argmin(axis=1)] = True
                    else:
                        for m in metrics:
                            limit = some[m].to_numpy(float)[:, None]
                            # Some slack keeps rounding from excluding a tie; an unknown limit excludes nothing.
                            at |= ~(reach(vectors, m) - far[m] > (np.sqrt(limit) if m == "l2" else limit) * (1 + 1e-9) + 1e-9)
                        at &= names != some["cell"].to_numpy()[:, None]
                    query, cell = np.nonzero(at)
                    size = max(1, SENT_BYTES // (len(some["qv"].iloc[0]) + 100))
                    for i in range(0, len(query), size):
                        sent = some.iloc[query[i:i + size]]
                        yield sent[["qid", "qv"]].assign(cell=names[cell[i:i + size]], n=n[cell[i:i + size]], **{
                            m: None if first or m not in metrics else sent[m] for m in METRICS})
        return cells_of

    # With the distance within which a neighbour is still of use, where it is known.
    sent, width = "qid long, qv binary, cell int, n long, l2 double, l1 double", low.shape[-1]
    if not known:
        asked, found = asked.limit(0), spark.createDataFrame([], "m int, qid long, cid long, d double, cl int")
        compared = 0
    else:
        near = written(asked.mapInPandas(send(True), sent), "near-cells")
        compared = near.agg(F.sum("n")).first()[0] or 0
        found = _search(near, rows, cells, k, metrics, skip_own, width, compared)
        if len(known) > 1:
            found = written(found, "near-found")
            limits = found.groupBy("qid").agg(*[F.get(F.array_sort(F.collect_list(
                F.when(F.col("m") == METRICS.index(m), F.col("d")))), k - 1).alias(m) for m in metrics])
            others = written(near.drop(*METRICS).join(limits, "qid", "left").mapInPandas(send(False), sent), "other-cells")
            more = others.agg(F.sum("n")).first()[0] or 0
            compared += more
            found = found.union(_search(others, rows, cells, k, metrics, skip_own, width, more))
    best = found.groupBy("m", "qid").agg(F.slice(F.array_sort(F.collect_list(F.struct("d", "cid", "cl"))), 1, k).alias("best"))
    metric = F.array(*map(F.lit, METRICS))[F.col("m")]
    neighbours = best.select(metric.alias("metric"), F.col("qid").alias(id_col), F.posexplode("best").alias("at", "b")).select(
        "metric", id_col, (F.col("at") + 1).alias("place"), F.col("b.cid").alias("nn_id"),
        F.when(F.col("metric") == "l2", F.sqrt("b.d")).otherwise(F.col("b.d")).alias("distance"), F.col("b.cl").alias("nn_label"))
    return Found(neighbours, asked.count() * int(n.sum()), compared)


def nearest_by_cells(queries: DataFrame, candidates: DataFrame, metrics: tuple[str, ...] = METRICS, k: int = 1, id_col: str = "id",
                     vec_col: str = "features", label: str | None = None, skip_own: bool = False) -> DataFrame:
    """Deal the candidates into boxes and search them at once; see :func:`search_cells`."""
    path = scratch_path(queries.sparkSession, "cells")
    save_cells(candidates, path, id_col, vec_col, label)
    return search_cells(queries, path, k, tuple(metrics), id_col, vec_col, skip_own).neighbours
