"""Dealing documents into shards of nearly equal size by a histogram sort."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.session import written

# Bits by which a round of probes narrows the range around a boundary, and bytes of documents
# that one task numbers on average.
ROUND_BITS = 10
PART_BYTES = 32_000_000
_LOWEST = -(1 << 63)


def _narrow(keys: DataFrame, column: str, base: int, targets: list[float],
            tolerance: float) -> list[tuple[int, int, bool]]:
    """For each target the boundary value of ``column`` with about so many bytes below it.

    Each round counts the exact bytes between evenly spaced probes in the ranges that still
    hold a target, 2**ROUND_BITS probes for each. ``base``: bytes below the whole table.
    Gives (boundary, bytes below it, whether the boundary is a value that several rows share
    and that no cut comes near the target without dividing them).
    """
    found: dict[int, tuple[int, int, bool]] = {}
    bits, below = 0, {0: base}  # ranges are named by their first bits; bytes before each
    pending = dict.fromkeys(range(len(targets)), 0)
    while pending:
        finer = min(64, bits + ROUND_BITS)
        rows = keys.where(F.shiftright(column, 64 - bits).isin(sorted(set(pending.values())))) if bits else keys
        bins: dict[int, list[tuple[int, int, int]]] = {}
        for start, size, n in rows.groupBy(F.shiftright(column, 64 - finer).alias("bin")).agg(
                F.sum("size"), F.count("*")).collect():
            bins.setdefault(start >> (finer - bits) if bits else 0, []).append((start, size, n))
        pending_next, below_next = {}, {}
        for i, outer in pending.items():
            inside = sorted(bins[outer])
            ends = list(accumulate((size for _, size, _ in inside), initial=below[outer]))
            k = min(bisect_left(ends, targets[i], 1), len(inside))
            (start, size, n), before, after = inside[k - 1], ends[k - 1], ends[k]
            if size > tolerance and n > 1 and finer < 64:
                pending_next[i], below_next[start] = start, before
                continue
            off = min(targets[i] - before, after - targets[i])
            shared = n > 1 and off > tolerance
            lower = shared or targets[i] - before <= after - targets[i]
            found[i] = ((start if lower else start + 1) << (64 - finer), before if lower else after, shared)
        pending, below, bits = pending_next, below_next, finer
    return [found[i] for i in range(len(targets))]


def splitters(keys: DataFrame, total: int, shards: int, tolerance: float = 0.02) -> list[tuple[int, int]]:
    """The ``shards - 1`` boundaries (text key, id key) that cut ``keys`` into equal bytes.

    ``total``: the bytes of all keys. A boundary lies between different texts, unless the
    copies of one text would put it off by more than ``tolerance`` of a shard; then it
    divides these copies by their ids.
    """
    if not total or shards < 2:
        return []
    slack = tolerance * total / shards
    targets = [total * i / shards for i in range(1, shards)]
    cuts = []
    for target, (value, before, shared) in zip(targets, _narrow(keys, "_text_key", 0, targets, slack)):
        if shared:
            copies = keys.where(F.col("_text_key") == value)
            cuts.append((value, _narrow(copies, "_id_key", before, [target], slack)[0][0]))
        else:
            cuts.append((value, _LOWEST))
    return sorted(cuts)


def _at_least(cut: tuple[int, int]) -> Column:
    """Whether a row's keys are at or above a boundary; beyond the last value none is."""
    text_key, id_key = cut
    if text_key >= 1 << 63:
        return F.lit(False)
    if id_key >= 1 << 63:
        return F.col("_text_key") > text_key
    return (F.col("_text_key") > text_key) | ((F.col("_text_key") == text_key) & (F.col("_id_key") >= id_key))


def shard_by_bytes(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text",
                   tolerance: float = 0.02) -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Documents are ordered by a hash of their text, then of their id, which mixes sources
    and keeps equal texts together. The size of a document is its bytes in UTF-8 plus one;
    a null text has none. Existing columns of the three names are replaced, others stay. Shards differ
    from equal bytes by about ``tolerance``, or by one document where that is larger. With
    fewer documents than shards some shards stay empty.

    Boundaries are found on a table of keys and sizes; the documents themselves are
    exchanged once. Slots are counted in parts of a shard and shifted by the rows of the
    parts before, so no task handles a whole shard.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(
        F.struct(*[c for c in docs.columns if c not in ("size", "shard", "slot")]).alias("kept"),
        (F.octet_length(content) + 1).cast("long").alias("size"), F.xxhash64(content).alias("_text_key"),
        F.xxhash64(F.col(doc_id), F.lit(1)).alias("_id_key"))
    keys = written(keyed.select("size", "_text_key", "_id_key"), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    cuts = splitters(keys, total, shards, tolerance)
    parts = max(1, -(-total // (shards * PART_BYTES)))
    place = {"shard": sum((_at_least(cut).cast("int") for cut in cuts), F.lit(0)),
             "_part": F.pmod(F.xxhash64("_id_key", "_text_key"), F.lit(parts))}  # rows without an id differ by text
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = keys.withColumns(place).groupBy("shard", "_part").agg(F.count("*").alias("n")).select(
        "shard", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_part").orderBy("_text_key", "_id_key")
    return (keyed.withColumns(place).withColumn("_place", F.row_number().over(within))
            .join(starts, ["shard", "_part"])
            .withColumn("slot", (F.col("_start") + F.col("_place") - 1).cast("long"))
            .select("kept.*", "size", "shard", "slot"))
