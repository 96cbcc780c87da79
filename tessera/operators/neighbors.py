"""Exact nearest-neighbour search between two tables of vectors.

Both sides are cut into blocks by a hash of their id. Every (query block, candidate
block) pair meets in one task of a cogrouped Pandas function, which keeps only the best
candidate per query for that block pair; a final aggregate keeps the best over all
candidate blocks. No pair of rows is ever materialised as a row, and a block holds a
bounded number of vectors however large the tables are. Distances are bounded for all
pairs and the shortlist is measured exactly, so answers are exact and ties are
decided on the true values: ties go to the lowest candidate id. :mod:`tessera.operators.cells` skips candidates
that are too far away, which pays for narrow vectors and for repeated searches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.packing import packed, unpack
from tessera.functions.vectors import l1, squared_l2

METRICS = ("l2", "l1")

# Bytes of vectors, in double precision, per block on each side. The shuffle volume is queries x
# candidate blocks + candidates x query blocks; small inputs are still cut so that every core
# gets a block pair.
BLOCK_BYTES = 24 * 1024 * 1024
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 256, 100_000
# Numbers of a matrix held at once, and of one that should stay in a core's cache.
MATRIX_SIZE, CACHED_SIZE = 2_000_000, 150_000
# Ranges into which values are cut to bound city-block distances, and squared lengths beyond single precision.
LEVELS, HUGE = 4, 1e30
# Shares of the values, without the lowest, that lie below each inner edge of these ranges.
LEVEL_SHARES = (0.3, 0.6, 0.85)
# Partitions of a search at most.
MAX_TASKS = 10_000


def block_rows(width: int) -> int:
    """Vectors per block for vectors of ``width`` values."""
    return int(min(MAX_BLOCK_ROWS, max(MIN_BLOCK_ROWS, BLOCK_BYTES // (8 * max(width, 1)))))


def lengths(diff: np.ndarray, metric: str) -> np.ndarray:
    """Lengths of differences along the last axis, squared for l2."""
    return np.einsum("...i,...i->...", diff, diff) if metric == "l2" else np.abs(diff).sum(axis=-1)


def _level_edges(some: np.ndarray) -> np.ndarray:
    """Edges of LEVELS ranges for each dimension, narrower where the values of some vectors are dense."""
    low = some.min(axis=0)
    height = some.max(axis=0) - low
    place = ((some - low) / np.where(height > 0, height, 1)).reshape(-1)
    inner = np.quantile(place[place > 0], LEVEL_SHARES) if (place > 0).any() else np.zeros(LEVELS - 1)
    return low + np.array([0, *inner, 1])[:, None] * height


def _levels(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Values cut into ranges between edges: squared distances of these never exceed city-block distances."""
    parts = []
    for low, width in zip(edges, np.diff(edges, axis=0)):
        parts.append((np.clip(x - low, 0, width) / np.sqrt(np.where(width > 0, width, 1))).astype("float32"))
    return np.hstack(parts)


def _true_bits(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the few true flags of a matrix whose rows hold a multiple of 8."""
    flat = flags.reshape(-1)
    at = (np.flatnonzero(flat.view("uint64"))[:, None] * 8 + np.arange(8)).reshape(-1)
    return np.divmod(at[flat[at]], flags.shape[1])


def _measured(queries: np.ndarray, vectors: np.ndarray, query: np.ndarray, at: np.ndarray, metric: str) -> np.ndarray:
    """Lengths between pairs of rows, in double precision unless they hold bytes."""
    found, width = np.empty(len(at)), vectors.shape[1]
    ones, part = np.ones(width, "float32"), max(1, CACHED_SIZE // max(1, width))
    for i in range(0, len(at), part):
        one, other = vectors[at[i:i + part]], queries[query[i:i + part]]
        if vectors.dtype == np.uint8:
            apart = np.maximum(one, other)
            apart -= np.minimum(one, other, out=one)
            found[i:i + part] = apart.astype("float32") @ ones
        else:
            found[i:i + part] = lengths(one.astype(float, copy=False) - other, metric)
    found[np.isnan(found)] = np.inf  # infinite values apart from each other
    return found


def nearest_rows(queries: np.ndarray, vectors: np.ndarray, k: int, metric: str, own: np.ndarray | None = None,
                 within: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, vector, distance)`` of the ``k`` nearest vectors to each query, squared for l2.

    ``own`` has the place of a vector that is no neighbour of the query, or -1; vectors farther away than
    ``within`` may be left out. A matrix product in single precision first gives a lower bound of
    all distances. The ``k`` vectors of lowest bound are measured, and then all whose bound, given the
    rounding error, is not above what was found. Equal distances keep the order of the vectors.
    """
    if not len(queries) or not len(vectors):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    # Single precision only holds bytes here, see unpack(); sums of fewer than 2 ** 16 of them are exact in it.
    if metric == "l1" and vectors.dtype == queries.dtype == np.float32 and vectors.shape[1] < 2 ** 16:
        queries, vectors = queries.astype("uint8"), vectors.astype("uint8")
    # Any middle and any range give right bounds; those of some vectors give close ones.
    some = np.nan_to_num(vectors[::max(1, len(vectors) // 100)].astype(float), posinf=0, neginf=0)
    if metric == "l2":
        middle = np.median(some, axis=0)
        turn = lambda x: (x - middle).astype("float32")
    else:
        edges = _level_edges(some)
        turn = lambda x: _levels(x, edges)
    with np.errstate(over="ignore", invalid="ignore"):
        moved = turn(vectors)
        sizes = np.einsum("ij,ij->i", moved, moved)
        odd = np.flatnonzero(~(sizes < HUGE))  # too large for single precision: always measured
        moved[odd], sizes[odd] = 0, np.inf
        rounding = 4 * (moved.shape[1] + 4) * np.finfo("float32").eps
        turned = np.zeros((len(vectors) + -len(vectors) % 8, moved.shape[1] + 1), "float32")
        turned[:len(vectors), :-1], turned[:, -1] = moved, np.inf
        turned[:len(vectors), -1] = sizes * np.float32(1 - rounding)
        del moved
        n, found = min(k, len(vectors)), []
        step = max(1, MATRIX_SIZE // len(turned))
        for start in range(0, len(queries), step):
            asked = queries[start:start + step]
            mine = turn(asked)
            size = np.einsum("ij,ij->i", mine, mine).astype(float)
            far = ~(size < HUGE)
            mine[far] = 0
            # Less the size of the query, which is the same for all vectors.
            rough = np.column_stack([-2 * mine, np.ones(len(mine), "float32")]) @ turned.T
            skipped = np.full(len(asked), -1) if own is None else own[start:start + step]
            has_own = np.flatnonzero(skipped >= 0)
            rough[has_own, skipped[has_own]] = np.inf
            first = rough.argmin(axis=1)[:, None] if n == 1 else np.argpartition(rough, n - 1, axis=1)[:, :n]
            row = np.repeat(np.arange(len(asked)), n)
            known = np.isfinite(rough[row, first.reshape(-1)])
            limit = np.full(len(row), np.inf)
            limit[known] = _measured(asked, vectors, row[known], first.reshape(-1)[known], metric)
            worst = limit = limit.reshape(-1, n).max(axis=1)
            if within is not None:
                limit = np.minimum(limit, within[start:start + step])
            limit = np.where(far, np.inf, limit * (1 + rounding) - size * (1 - rounding) + 1e-12)
            rough[:, odd] = -np.inf
            # Rounded up, so that single precision leaves nothing out.
            query, at = _true_bits(rough <= np.nextafter(limit.astype("float32"), np.float32(np.inf))[:, None])
            other = (at != skipped[query]) & (at < len(vectors))
            query, at = query[other], at[other]
            exact = _measured(asked, vectors, query, at, metric)
            near = exact <= worst[query]  # all others are behind the first ones measured
            query, at, exact = query[near], at[near], exact[near]
            order = np.lexsort((at, exact, query))
            query, at, exact = query[order], at[order], exact[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append((query[best] + start, at[best], exact[best]))
    return tuple(map(np.concatenate, zip(*found)))


def own_places(names: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Place of each name among sorted ids, or -1."""
    at = np.searchsorted(ids, names).clip(max=len(ids) - 1)
    return np.where(ids[at] == names, at, -1)


def search_tasks(spark: SparkSession, pairs: int, width: int) -> int:
    """Partitions over which to deal a search that compares so many pairs of vectors."""
    return int(min(MAX_TASKS, max(int(spark.conf.get("spark.sql.shuffle.partitions")), pairs * (width + 50) // 20_000_000_000)))


def _block_winners(metrics: tuple[str, ...], skip_own: bool):
    def best(key, qs: pd.DataFrame, cs: pd.DataFrame) -> pd.DataFrame:
        if qs.empty or cs.empty:
            return pd.DataFrame({name: [] for name in ("m", "qid", "cid", "d", "cl")})
        cs = cs.sort_values("cid", kind="stable")
        queries, cand = unpack(qs["qv"]), unpack(cs["cv"])
        own = own_places(qs["qid"].to_numpy(), cs["cid"].to_numpy()) if skip_own else None
        found = []
        for metric in metrics:
            query, at, d = nearest_rows(queries, cand, 1, metric, own)
            found.append(pd.DataFrame({"m": METRICS.index(metric), "qid": qs["qid"].to_numpy()[query], "cid": cs["cid"].to_numpy()[at],
                                       "d": d, "cl": cs["cl"].to_numpy()[at]}))
        return pd.concat(found)
    return best


def _block_search(q: DataFrame, c: DataFrame, metrics: tuple[str, ...], skip_own: bool, n_qb: int, n_cb: int, tasks: int) -> DataFrame:
    """Best candidate per query, metric and block pair: ``(m, qid, cid, d, cl)``.

    ``m`` is the metric's place in METRICS; ``d`` is squared for l2.

    ``q`` has ``qid, qv`` and ``c`` has ``cid, cv, cl``, vectors packed. Queries are hashed into ``n_qb``
    blocks and candidates into ``n_cb`` blocks, and every block pair meets in one task. The
    number of tasks is given, as Spark would join those with few bytes whatever their work.
    """
    own = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    q_rep = q.select(own("qid", n_qb).alias("qb"), each(n_cb).alias("cb"), "qid", "qv")
    c_rep = c.select(each(n_qb).alias("qb"), own("cid", n_cb).alias("cb"), "cid", "cv", "cl")
    group = ["qb", "cb"]
    label_type = c.schema["cl"].dataType.simpleString()
    dealt = [side.repartition(tasks, *group).groupBy(*group) for side in (q_rep, c_rep)]
    return (dealt[0].cogroup(dealt[1]).applyInPandas(
        _block_winners(metrics, skip_own), f"m int, qid bigint, cid bigint, d double, cl {label_type}"))


def _finish(winners: DataFrame, id_col: str) -> DataFrame:
    best = winners.groupBy("m", "qid").agg(F.min(F.struct("d", "cid", "cl")).alias("b"))
    metric = F.array(*map(F.lit, METRICS))[F.col("m")]
    dist = F.when(metric == "l2", F.sqrt("b.d")).otherwise(F.col("b.d"))
    return best.select(metric.alias("metric"), F.col("qid").alias(id_col), F.col("b.cid").alias("nn_id"), dist.alias("distance"),
                       F.col("b.cl").alias("nn_label"))


def nearest_by_metrics(queries: DataFrame, candidates: DataFrame, metrics: tuple[str, ...] = METRICS,
                       id_col: str = "id", vec_col: str = "features", label: str | None = None,
                       query_block_rows: int | None = None, candidate_block_rows: int | None = None,
                       skip_own: bool = False) -> DataFrame:
    """``(metric, id, nn_id, distance, nn_label)``: the closest candidate of every query, per metric.

    ``metrics`` holds ``l2`` (Euclidean; ranked on the squared distance) and ``l1``
    (city-block); vectors are shuffled once for all of them. ``label`` names a column of the
    candidates that the winner brings along (null without it). Vectors must be valid (same
    width, no null or NaN). Queries with no candidate get no row. With ``skip_own`` a candidate with
    the query's id is no neighbour. Block sizes default to
    :func:`block_rows` of the vector width.
    """
    if not set(metrics) <= set(METRICS):
        raise ValueError(f"metrics must be among {METRICS}")
    q = queries.select(F.col(id_col).cast("bigint").alias("qid"), packed(vec_col).alias("qv"))
    c = candidates.select(F.col(id_col).cast("bigint").alias("cid"), packed(vec_col).alias("cv"),
                          (F.col(label) if label else F.lit(None).cast("int")).alias("cl"))
    metrics = tuple(metrics)
    nc, width = candidates.agg(F.count("*"), F.max(F.size(vec_col))).first()
    rows = block_rows(width or 1)
    query_rows, candidate_rows = query_block_rows or rows, candidate_block_rows or rows
    nq = queries.count()
    n_qb, n_cb = max(1, math.ceil(nq / query_rows)), max(1, math.ceil(nc / candidate_rows))
    # Spread small inputs over the cluster too: at least one block pair per core.
    cores = queries.sparkSession.sparkContext.defaultParallelism
    if n_qb * n_cb < cores:
        n_qb = max(n_qb, min(nq, math.ceil(cores / n_cb)))
    tasks = search_tasks(queries.sparkSession, nq * nc, (width or 1) * len(metrics))
    return _finish(_block_search(q, c, metrics, skip_own, n_qb, n_cb, max(tasks, min(MAX_TASKS, n_qb * n_cb))), id_col)


def nearest_neighbors(queries: DataFrame, candidates: DataFrame, metric: str = "l2", id_col: str = "id",
                      vec_col: str = "features", **options) -> DataFrame:
    """``(id, nn_id, distance)`` under one metric; see :func:`nearest_by_metrics`."""
    return nearest_by_metrics(queries, candidates, (metric,), id_col, vec_col, **options).select(
        id_col, "nn_id", "distance")


def pair_distances(pairs: DataFrame, vectors: DataFrame, left: str = "id_1", right: str = "id_2",
                   id_col: str = "id", vec_col: str = "features") -> DataFrame:
    """Squared Euclidean, Euclidean and city-block distance for a table of id pairs."""
    a = vectors.select(F.col(id_col).alias("_a"), F.col(vec_col).alias("_va"))
    b = vectors.select(F.col(id_col).alias("_b"), F.col(vec_col).alias("_vb"))
    joined = pairs.join(a, F.col(left) == F.col("_a")).join(b, F.col(right) == F.col("_b"))
    sq = squared_l2("_va", "_vb")
    return joined.select(left, right, sq.alias("sq_l2"), F.sqrt(sq).alias("l2"), l1("_va", "_vb").alias("l1"))
