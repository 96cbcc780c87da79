"""Near-duplicate texts by SimHash fingerprints and ball hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tessera.operators.components import connected_components
from tessera.session import written

SEED = 42
MAX_BITS = 3
# The bits of each third of a fingerprint.
_HOLES = [(1 << 21) - 1, ((1 << 21) - 1) << 21, ((1 << 22) - 1) << 42]
# In a bucket, fingerprints up to this many places apart are compared at once.
NEAR_PLACES = 32


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a text in UTF-8, as an unsigned number.

    A-Z are lower-cased and words are what white space separates. Every run of ``shingle``
    words, repeats included, is hashed with XXH64; a text with fewer words is one run. A bit
    is set if it is set in over half the hashes. A text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype=">u8")
    counts = np.zeros(64, dtype="int64")
    for i in range(0, len(hashes), 65_536):
        counts += np.unpackbits(hashes[i:i + 65_536].view("uint8").reshape(-1, 8), axis=1).sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, name: str = "fingerprint") -> DataFrame:
    """The rows of ``docs`` without ``text``, with its fingerprint as a signed 64-bit number."""
    others = [c for c in docs.columns if c not in (text, name)]
    rows = docs.select(*others, F.col(text).cast("binary").alias(name))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(name)], dtype="uint64")
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view("int64"))], batch.schema.names)

    schema = rows.select(*others, F.lit(0).cast("long").alias(name)).schema
    return rows.mapInArrow(hashed, schema)


def _signed(value: int) -> Column:
    return F.lit((value + (1 << 63)) % (1 << 64) - (1 << 63))


def _variants(value: Column) -> Column:
    """Buckets (``third``, ``key``) in which fingerprints at most 3 bits apart are sure to meet.

    Half the distance is one flipped bit, which alone brings together what differs in two.
    The third bit is absorbed by leaving out a third of the fingerprint: whatever the three
    differing bits are, some third holds one of them, and outside it both fingerprints are
    one flip away from a common variant.
    """
    masks = []
    for third, hole in enumerate(_HOLES):
        flips = [0, *(1 << bit for bit in range(64) if not hole >> bit & 1)]
        masks += [F.struct(F.lit(third).cast("byte").alias("third"), _signed(~hole).alias("keep"), _signed(flip).alias("flip"))
                  for flip in flips]
    return F.transform(F.array(*masks), lambda m: F.struct(
        m["third"].alias("third"), value.bitwiseAND(m["keep"]).bitwiseXOR(m["flip"]).alias("key")))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints in the same bucket, given sorted by ``third``, ``key`` and ``fp``.

    Gives links (a, b). A pair further apart in its bucket than NEAR_PLACES is not compared;
    both its fingerprints are given with an empty b, to be linked another way.
    """
    holes = np.array(_HOLES, dtype="uint64")
    third, key, fp = np.empty(0, "int8"), np.empty(0, "uint64"), np.empty(0, "uint64")
    for batch in batches:
        old = len(key)
        third = np.concatenate([third, batch.column("third").to_numpy()])
        key = np.concatenate([key, batch.column("key").to_numpy().view("uint64")])
        fp = np.concatenate([fp, batch.column("fp").to_numpy().view("uint64")])
        links = [np.empty((2, 0), "uint64")]
        for apart in range(1, NEAR_PLACES + 2):
            second = np.flatnonzero((key[apart:] == key[:-apart]) & (third[apart:] == third[:-apart])) + apart
            if not len(second) or apart > NEAR_PLACES:
                break
            second = second[second >= old]
            a, b = fp[second - apart], fp[second]
            near = np.bitwise_count(a ^ b) <= MAX_BITS
            a, b, k, kept = a[near], b[near], key[second[near]], ~holes[third[second[near]]]
            # A pair can meet under several keys of a third; one of them speaks for all.
            differs = (a ^ b) & kept
            own = np.where(differs == 0, k == a & kept, k <= k ^ differs)
            links.append(np.stack([a[own], b[own]]))
        a, b = np.concatenate(links, axis=1)
        far = second[second >= old] if apart > NEAR_PLACES else np.empty(0, "int64")
        crowded = np.unique(fp[np.concatenate([far, far - apart])])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([a, crowded]).view("int64")),
            pa.array(np.concatenate([b, crowded]).view("int64"), mask=np.arange(len(b) + len(crowded)) >= len(b))], ["a", "b"])
        third, key, fp = (x[-NEAR_PLACES - 1:] for x in (third, key, fp))


def _link_crowded(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect whatever is at most 3 bits apart among crowded fingerprints.

    Each emits all its variants within one bit. Two that differ in three bits also differ in
    parity, and two of the three bits lie in the same half: the odd one further emits its
    variants with two flips in one half. All that meet under a variant are linked to one
    that is within a bit of it, and are so within three of that. A variant meets at most
    about 560 fingerprints, however many there are.
    """
    one = [0, *(1 << i for i in range(64))]
    two = [1 << i | 1 << j for half in (0, 32) for i in range(half, half + 32) for j in range(half, i)]
    emit = lambda rows, flips, near: rows.select(
        "a", F.explode(F.array(*map(_signed, flips))).alias("flip")).select(
        "a", F.col("a").bitwiseXOR(F.col("flip")).alias("variant"), F.lit(near).alias("near"))
    emitted = emit(prints, one, True).union(emit(prints.where(F.bit_count("a") % 2 == 1), two, False))
    met = emitted.groupBy("variant").agg(F.min(F.when(F.col("near"), F.col("a"))).alias("b"), F.collect_set("a").alias("all"))
    return met.where((F.size("all") > 1) & F.col("b").isNotNull()).select(F.explode("all").alias("a"), "b").where("a <> b").distinct()


def near_duplicates(prints: DataFrame, doc_id: str = "doc_id", name: str = "fingerprint") -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most 3 differing bits.

    ``prints`` has an id and a fingerprint for each row. Returns them with ``component_id``,
    the smallest id in the group. Rows with a null id belong to groups but name none; a
    group of such rows alone has a null ``component_id``. Empty texts (fingerprint 0) group
    like others. Equal fingerprints are one before links are sought, so copies cost nothing.
    """
    distinct = written(prints.groupBy(F.col(name).alias("fp")).agg(F.min(doc_id).alias("first")), "prints")
    buckets = distinct.select("fp", F.explode(_variants(F.col("fp"))).alias("bucket")).select("fp", "bucket.*")
    met = written(buckets.repartition("third", "key").sortWithinPartitions("third", "key", "fp")
                  .mapInArrow(_meet, "a long, b long").distinct(), "near-prints")
    links, crowded = met.where("b is not null"), met.where("b is null").select("a")
    if not crowded.isEmpty():
        links = links.union(_link_crowded(crowded))
    roots = connected_components(links)
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = rooted.join(groups, "root").select(F.col("fp").alias(name), "component_id")
    return prints.join(ids, name)
