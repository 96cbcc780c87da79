"""Typed readers for delimited text with a fixed schema and a quarantine of bad lines.

Lines are read as text so that a rejected line keeps its exact text; fields are split
on the separator and cast with ``try_cast``, so a bad value never fails the job and a
line either becomes a typed row or a quarantined line with its reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F


@dataclass
class Parsed:
    """Result of a typed read: accepted rows and set-aside lines with their reason."""

    rows: DataFrame
    rejected: DataFrame


_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^(?i)(nan|[+-]?inf(inity)?)$"


def _typed(token: Column, dtype: str) -> Column:
    if dtype in ("int", "bigint"):
        from tessera.functions.parsing import parse_int32, parse_int64

        return parse_int32(token) if dtype == "int" else parse_int64(token)
    if dtype == "boolean":
        low = F.lower(F.trim(token))
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    token = F.trim(token)
    # The cast alone would also take suffixes and hexadecimal digits, as in 1.5d or 0x1p3.
    return F.when(token.rlike(_DECIMAL), token.try_cast(dtype)) if dtype in ("double", "float") else token.try_cast(dtype)


def parse_delimited_lines(lines: DataFrame, columns: list[tuple[str, str]], sep: str = ",",
                          null_value: str | None = None, required: tuple[str, ...] = (),
                          text_col: str = "value", keep: tuple[str, ...] = ()) -> Parsed:
    """Split text lines into typed columns.

    ``columns`` lists (name, Spark SQL type). A field equal to ``null_value`` is null.
    A line is rejected when its field count differs, when a required field is null,
    or when a non-null field does not parse as its type. Each line is split once; the
    typed values are computed once and the reason is derived from them.
    """
    tokens = lines.select(*keep, F.col(text_col).alias("_line"),
                          F.split(F.col(text_col), _regex_quote(sep), -1).alias("_tok"))
    n = len(columns)
    typed = []
    for i, (name, dtype) in enumerate(columns):
        tok = F.get(F.col("_tok"), i)
        present = tok.isNotNull() & ((tok != F.lit(null_value)) if null_value is not None else F.lit(True))
        value = F.when(present, tok if dtype == "string" else _typed(tok, dtype))
        typed += [value.alias(name), present.alias(f"_p{i}")]
    # The row id makes this projection non-deterministic, which keeps the optimizer from
    # pushing the filters below into it: each line is then split and parsed once.
    staged = tokens.select(*keep, "_line", F.size("_tok").alias("_n"), *typed,
                           F.monotonically_increasing_id().alias("_rid"))
    bad = []
    for i, (name, _dtype) in enumerate(columns):
        present = F.col(f"_p{i}")
        bad.append(F.when(present & F.col(name).isNull(), F.lit(f"bad_{name}")))
        if name in required:
            bad.append(F.when(~present, F.lit(f"missing_{name}")))
    reason = F.coalesce(F.when(F.col("_n") != n, F.lit("field_count")), *bad)
    staged = staged.withColumn("_reason", reason)
    names = [c for c, _ in columns]
    kept = F.col("_rid") >= F.lit(0)
    rows = staged.where(F.col("_reason").isNull() & kept).select(*keep, *names)
    rejected = staged.where(F.col("_reason").isNotNull() & kept).select(
        *keep, F.col("_line").alias("line"), F.col("_reason").alias("reason"))
    return Parsed(rows, rejected)


def _regex_quote(sep: str) -> str:
    import re

    return re.escape(sep)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of every file under ``path`` with its file name."""
    return spark.read.text(path).withColumn("file", F.input_file_name())


def read_lines_numbered(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with a zero-based line position across all files.

    Files are ordered by name and lines keep their order within a file. Spark splits
    large files into byte-range chunks read by different tasks; each line's place is
    its chunk's offset (lines in earlier chunks of the file, and in earlier files)
    plus its place inside the chunk, taken from the task's row counter. Only the small
    per-chunk table is aggregated; no file is read whole into one task.
    Columns: file, pos, value.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_mid"))
    chunks = lines.groupBy("file", "_start").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.orderBy("file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select("file", "_start", "_first",
                            F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset"))
    # One row per file chunk (file size / split size): small next to the lines.
    joined = lines.join(F.broadcast(offsets), ["file", "_start"])
    pos = (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint")
    return joined.select("file", pos.alias("pos"), "value")


def read_delimited(spark: SparkSession, path: str, names: list[str], sep: str) -> DataFrame:
    """Headerless delimited text read as all-string columns named ``names``.

    Each line is split on ``sep`` (taken literally) into at most ``len(names)`` fields,
    the last field keeping any further separators; a missing or empty field is null.
    No quoting is interpreted, so free text such as names passes through unchanged.
    """
    parts = F.split(F.col("value"), _regex_quote(sep), len(names))
    cols = [F.nullif(F.get(parts, i), F.lit("")).alias(n) for i, n in enumerate(names)]
    return spark.read.text(path).select(*cols)


def write_delimited(df: DataFrame, path: str, sep: str) -> None:
    """Write ``df`` as headerless delimited text, null as an empty field, no quoting."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_csv_inferred(spark: SparkSession, path: str, null_value: str = "?") -> DataFrame:
    """CSV files with a header, ``null_value`` for missing values and inferred column types.

    Inference costs an extra pass over the files; pass a schema to a typed reader
    instead when the layout is known.
    """
    return spark.read.csv(path, header=True, nullValue=null_value, inferSchema=True)


def read_labeled_vectors(spark: SparkSession, path: str, sep: str, dim: int, label_at: str = "first",
                         label_type: str = "int") -> Parsed:
    """Numeric text rows into ``(pos, label, features)``.

    ``label_at`` is ``first``, ``last`` or ``none``; the other ``dim`` fields form the
    feature vector. ``pos`` is the zero-based line number over the files in name order.
    Lines with an empty or unparsable field, or another field count, are set aside.
    """
    feats = [(f"x{i}", "double") for i in range(dim)]
    if label_at == "first":
        cols = [("label", label_type)] + feats
    elif label_at == "last":
        cols = feats + [("label", label_type)]
    elif label_at == "none":
        cols = feats
    else:
        raise ValueError("label_at must be first, last or none")
    lines = read_lines_numbered(spark, path)
    parsed = parse_delimited_lines(lines, cols, sep=sep, null_value="", required=tuple(c for c, _ in cols),
                                   keep=("pos",))
    label = [F.col("label")] if label_at != "none" else []
    rows = parsed.rows.select("pos", *label, F.array(*[F.col(c) for c, _ in feats]).alias("features"))
    return Parsed(rows, parsed.rejected)
