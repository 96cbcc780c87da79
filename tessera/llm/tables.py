"""Word counts and runs of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, functions as F

# What separates words and lines' outer white space: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words (stretches without white space) in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with equal ``key`` are never in two tables.

    Only the last, unfinished run is held back, so memory is bounded by a batch plus the
    longest run.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[batch.num_rows - 1]
        if keys[0] == last:
            if held and held[-1].column(key)[held[-1].num_rows - 1] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch)
            continue
        cut = keys.index(last).as_py()
        yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)
