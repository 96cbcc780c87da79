"""Finding benchmark passages inside documents, also with small changes."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.session import written

# Length of the q-grams, of the stretches into which passages are cut, and the share of a
# stretch's characters that may be edited.
Q = 8
STRETCH = 120
EDITS = 0.08
# Diagonals from one band to the next; two neighbouring bands overlap by half. It is at
# least the largest edit budget, so that an alignment lies within one band.
BAND = 16
# A pass over the documents looks for at most so many characters of benchmark text, and
# reads a text in windows of so many characters.
PASS_CHARS = 4_000_000
WINDOW = 50_000
SLOTS = 8192
_BASE = 0x9E3779B97F4A7C15


def normalised(text: str | None) -> np.ndarray:
    """Code points of a text, lower-cased, with single spaces between words."""
    return np.frombuffer(" ".join((text or "").lower().split()).encode("utf-32-le", "surrogatepass"), dtype="uint32")


def gram_hashes(chars: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q characters from each place on."""
    h, width = chars.astype("uint64") + np.uint64(1), 1
    while width < Q and len(h) > width:
        h = h[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + h[width:]
        width *= 2
    return h ^ (h >> np.uint64(31)) if width == Q else np.empty(0, "uint64")


def short_hashes(chars: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` characters from each place on."""
    h = np.zeros(max(0, len(chars) - width + 1), "uint64")
    for i in range(width):
        h = h * np.uint64(_BASE) + chars[i:i + len(h)]
    return h


def _in_word(char: int) -> bool:
    """Whether a character is part of a word that spaces or marks set off from others.

    Chinese, Japanese, Thai, Lao, Burmese and Khmer are written without spaces between words.
    """
    if 0x0E00 <= char < 0x0F00 or 0x1000 <= char < 0x10A0 or 0x1780 <= char < 0x1800 or 0x2E80 <= char < 0x3130 \
            or 0x31F0 <= char < 0xA000 or 0xF900 <= char < 0xFB00 or 0xFF66 <= char < 0xFFA0 or 0x20000 <= char < 0x40000:
        return False
    return unicodedata.category(chr(char))[0] in "LMN"


def at_borders(chars: np.ndarray, start: int, end: int) -> bool:
    """Whether no word runs across the start or the end of a part of ``chars``."""
    return not any(0 < i < len(chars) and _in_word(int(chars[i - 1])) and _in_word(int(chars[i])) for i in (start, end))


def banded_distance(stretch: np.ndarray, chars: np.ndarray, start: int, width: int) -> int:
    """Fewest edits that turn ``stretch`` into a part of ``chars`` near one diagonal.

    The alignment may begin at ``start`` or up to ``width`` places later and stays within
    these ``width + 1`` diagonals.
    """
    places = np.arange(width + 1)
    cost = np.zeros(width + 1, dtype="int64")
    padded = np.full(len(stretch) + width, 0xFFFFFFFF, dtype="uint32")
    low, high = max(0, start), min(len(chars), start + len(padded))
    padded[low - start:max(low, high) - start] = chars[low:high]
    for i, char in enumerate(stretch):
        step = cost + (padded[i:i + width + 1] != char)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)  # a character of the stretch is missing
        cost = np.minimum.accumulate(step - places) + places  # further characters stand between
    return int(cost.min())


@dataclass(frozen=True)
class PassageIndex:
    """Q-grams of all stretches of a set of passages, sorted by hash; ``first_of`` tells where each begins.

    Passages too short for that are in ``short``: by length, their hashes and their places in ``items``.
    """

    items: list[int | None]
    stretches: list[np.ndarray]
    item_of: np.ndarray
    grams: np.ndarray
    first_of: np.ndarray
    stretch_of: np.ndarray
    place_of: np.ndarray
    budgets: np.ndarray
    needed: np.ndarray
    short: dict[int, tuple[np.ndarray, dict[bytes, list[int]]]]

    @staticmethod
    def build(passages: list[tuple[int | None, str | None]]) -> PassageIndex:
        stretches, item_of = [], []
        short: dict[int, dict[bytes, list[int]]] = {}
        for i, (_, text) in enumerate(passages):
            chars = normalised(text)
            if 0 < len(chars) < 2 * Q:
                short.setdefault(len(chars), {}).setdefault(chars.tobytes(), []).append(i)
            starts = range(0, max(1, len(chars) - STRETCH // 2), STRETCH // 2)
            for start in starts if len(chars) >= 2 * Q else ():
                start = max(0, min(start, len(chars) - STRETCH))
                stretches.append(chars[start:start + STRETCH])
                item_of.append(i)
        grams = [gram_hashes(s) for s in stretches]
        sizes = np.array([len(s) for s in stretches], dtype="int64")
        hashes = np.concatenate([*grams, np.empty(0, "uint64")])
        order = np.argsort(hashes, kind="stable")
        distinct, first = np.unique(hashes[order], return_index=True)
        budgets = (EDITS * sizes).astype("int64")
        return PassageIndex(
            [item for item, _ in passages], stretches, np.array(item_of, "int64"), distinct,
            np.append(first, len(hashes)),
            np.repeat(np.arange(len(stretches)), [len(g) for g in grams])[order],
            np.concatenate([*(np.arange(len(g)) for g in grams), np.empty(0, "int64")])[order].astype("int64"),
            budgets, np.maximum(1, sizes - Q + 1 - Q * budgets),
            {width: (np.unique([short_hashes(np.frombuffer(key, "uint32"), width)[0] for key in keys]), keys)
             for width, keys in short.items()})

    def known(self) -> np.ndarray:
        """A table by the first 22 bits of a hash: whether some q-gram begins so."""
        table = np.zeros(1 << 22, dtype=bool)
        table[self.grams >> np.uint64(42)] = True
        return table

    def search(self, text: str | None, known: np.ndarray) -> dict[int, tuple[int, int]]:
        """Passages found in a text: place in ``items`` to (edits, place in the text).

        An alignment with k edits leaves at least n - Q + 1 - k * Q of the q-grams of n
        characters whole, all within k diagonals. Bands of diagonals with fewer common
        q-grams are dropped; the others are aligned. Short passages are looked up as they are.
        """
        chars = normalised(text)
        found: dict[int, tuple[int, int]] = {}
        for start in range(0, max(1, len(chars) - STRETCH), WINDOW):
            part = chars[start:start + WINDOW + 2 * STRETCH]
            for width, (hashes, keys) in self.short.items():
                for i in np.flatnonzero(np.isin(short_hashes(part, width), hashes)).tolist():
                    items = keys.get(part[i:i + width].tobytes(), ())
                    if items and items[0] not in found and at_borders(chars, start + i, start + i + width):
                        found.update((item, (0, start + i)) for item in items)
            hashes = gram_hashes(part)
            at = np.flatnonzero(known[hashes >> np.uint64(42)])
            if len(at) < self.needed.min(initial=1 << 40):
                continue
            gram = np.searchsorted(self.grams, hashes[at]).clip(max=len(self.grams) - 1)
            at, gram = (x[self.grams[gram] == hashes[at]] for x in (at, gram))
            first, n = self.first_of[gram], self.first_of[gram + 1] - self.first_of[gram]
            hit = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            stretch = self.stretch_of[hit]
            band = (np.repeat(at, n) - self.place_of[hit] + STRETCH) // BAND
            # Few bands can have enough: first count in a small table that several bands share.
            slot = (stretch * 977 + band) % SLOTS
            counts = np.bincount(slot, minlength=SLOTS)
            enough = counts + np.roll(counts, -1) >= self.needed.min()
            likely = enough[slot] | enough[slot - 1]
            keys = stretch[likely] * (1 << 20) + band[likely]
            # A place of the stretch counts once, however often its q-gram repeats in a band.
            places = np.unique(np.concatenate([keys, keys - 1]) * 128 + np.tile(self.place_of[hit][likely], 2))
            keys, counts = np.unique(places >> 7, return_counts=True)
            # The stretch with most in common first; one that is found speaks for its passage.
            fit = np.flatnonzero(counts >= self.needed[keys >> 20])
            for key in keys[fit[np.argsort(-counts[fit], kind="stable")]].tolist():
                stretch, low = key >> 20, (key & (1 << 20) - 1) * BAND - STRETCH
                item = int(self.item_of[stretch])
                if item in found:
                    continue
                edits = banded_distance(self.stretches[stretch], part, low, 2 * BAND)
                if edits <= self.budgets[stretch]:
                    found[item] = edits, max(0, start + low)
        return found


def _passes(benchmark: DataFrame, item_id: str, text: str) -> list[DataFrame]:
    """Parts of bounded size that together hold the whole benchmark."""
    rows = benchmark.select(F.col(item_id).alias("item"), F.col(text).alias("text")).where("text is not null").distinct()
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // PASS_CHARS)
    return [rows.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i) for i in range(passes)]


def _index(part: DataFrame) -> PassageIndex:
    return PassageIndex.build(sorted(map(tuple, part.collect()), key=repr))


def _matches(index: PassageIndex) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.known()
        types = {"doc_id": pa.int64(), "item_id": pa.int64(), "edits": pa.int32(), "place": pa.int64()}
        for batch in batches:
            found = [(doc, index.items[item], edits, place)
                     for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                     for item, (edits, place) in index.search(text.as_py(), known).items()]
            yield pa.RecordBatch.from_pylist([dict(zip(types, row)) for row in found], pa.schema(types))

    return search


def _without(index: PassageIndex) -> Callable:
    @F.pandas_udf("boolean")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = index.known()
        for batch in texts:
            yield pd.Series([not index.search(text, known) for text in batch], dtype=bool)

    return clean


def find_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Which benchmark passages each document holds: ``doc_id``, ``item_id``, ``edits``, ``place``.

    Case and white space do not matter. A passage is found if a stretch of up to 120 of its
    characters is in the text with at most 8 % of them inserted, deleted or replaced;
    ``edits`` is their number for the stretch with most in common and ``place`` about where that
    begins in the normalised text. A passage under 16 characters is found where the text has it
    unchanged and between word borders, so a single common word is found in many texts. Null
    and empty passages are left out. A null or empty text holds none. Repeated documents give
    repeated rows.

    The documents are read once for each 4 million characters of benchmark; nothing of them
    is shuffled. If there are several such passes, the result of each is written before the next
    begins, so that one index at a time is in memory.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    search = lambda part: rows.mapInArrow(_matches(_index(part)), "doc_id long, item_id long, edits int, place long")
    passes = _passes(benchmark, item_id, item_text)
    if not passes:
        return rows.select(
            "doc_id", *(F.lit(None).cast(t).alias(c) for c, t in (("item_id", "long"), ("edits", "int"), ("place", "long")))).limit(0)
    if len(passes) == 1:
        return search(passes[0])
    return reduce(DataFrame.union, [written(search(part), "passages") for part in passes])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which ``find_passages`` would find nothing, unchanged."""
    passes = _passes(benchmark, item_id, item_text)
    if len(passes) < 2:
        return docs.where(_without(_index(passes[0]))(F.col(text))) if passes else docs
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    search = lambda part: rows.where(~_without(_index(part))(F.col("doc")[text])).select("row")
    found = reduce(DataFrame.union, [written(search(part), "contaminated") for part in passes])
    return rows.join(found, "row", "left_anti").select("doc.*")
