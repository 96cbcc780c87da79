"""Record linkage: profile matches against non-matches, score candidate pairs and
choose a score threshold.

Every job reads the candidate pairs once; profiles and threshold tables are single
aggregates whose output size depends on the number of fields or thresholds, never on
the number of pairs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.functions.parsing import parse_int32
from tessera.functions.scores import SCORE_KINDS, score_expr
from tessera.operators.agreement import fit_agreement, match_probability
from tessera.operators.components import connected_components
from tessera.operators.evaluation import average_precision
from tessera.operators.profile import melt, numeric_fields, profile_by_class, profile_side_by_side, rank_fields
from tessera.operators.thresholds import best_threshold, crosstab, ladder_step, threshold_counts
from tessera.session import read_table, scratch_path, written
from tessera.sources.files import Parsed, parse_delimited_lines, read_csv_inferred

# The typed pair record: (column, Spark SQL type), in file order.
PAIR_COLUMNS = [
    ("id_1", "int"), ("id_2", "int"),
    ("cmp_fname_c1", "double"), ("cmp_fname_c2", "double"),
    ("cmp_lname_c1", "double"), ("cmp_lname_c2", "double"),
    ("cmp_sex", "int"), ("cmp_bd", "int"), ("cmp_bm", "int"), ("cmp_by", "int"), ("cmp_plz", "int"),
    ("is_match", "boolean"),
]
PAIR_REQUIRED = ("id_1", "id_2", "is_match")
COMPARISON_FIELDS = [c for c, _ in PAIR_COLUMNS if c.startswith("cmp_")]
NUMERIC_FIELDS = [c for c, t in PAIR_COLUMNS if t != "boolean"]

# Candidate threshold steps (i / 10) of the three greedy searches: [start, end).
SEARCH_RANGES = {"additive": (38, 50), "sex_penalty": (38, 60), "name_bonus": (47, 60)}
# Threshold steps of the comparison sweep, both ends included.
SWEEP_STEPS = (-10, 60)


def pairs(spark: SparkSession, base: str) -> DataFrame:
    """The candidate pair table."""
    return read_table(spark, base, "linkage_pairs")


def read_pair_files(spark: SparkSession, path: str) -> Parsed:
    """Read a folder of comma-separated pair files with a header line and '?' for null.

    The fixed pair schema is applied (no inference). Lines with a missing or
    unparsable id or label, a bad optional field or a wrong field count are set aside
    with their text; header lines are skipped.
    """
    lines = spark.read.text(path)
    header = ",".join(c for c, _ in PAIR_COLUMNS)
    lines = lines.where(F.trim(F.col("value")) != header)
    return parse_delimited_lines(lines, PAIR_COLUMNS, sep=",", null_value="?", required=PAIR_REQUIRED)


def scored_pairs(df: DataFrame, kind: str) -> DataFrame:
    """Pair ids, label and the score of rule ``kind``."""
    return df.select("id_1", "id_2", "is_match", score_expr(kind).alias("score"))


def class_profile(df: DataFrame) -> DataFrame:
    """Per-class summaries of every numeric pair field."""
    prof = profile_by_class(df, "is_match", NUMERIC_FIELDS)
    return prof.select("is_match", "field", "count", "mean", "stddev", "min", "max")


def linkage_class_profile(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of every numeric pair field for matches and for non-matches."""
    return class_profile(pairs(spark, base))


def linkage_profile_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Match and non-match summaries side by side, one row per pair field."""
    return profile_side_by_side(pairs(spark, base), "is_match", NUMERIC_FIELDS)


def linkage_field_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Comparison fields ranked by how much more their values agree for matches."""
    return rank_fields(pairs(spark, base), "is_match", COMPARISON_FIELDS)


def linkage_score_additive(spark: SparkSession, base: str) -> DataFrame:
    """Every pair scored by the sum of last name, postcode and birth-date comparisons."""
    return scored_pairs(pairs(spark, base), "additive")


def linkage_score_sex_penalty(spark: SparkSession, base: str) -> DataFrame:
    """Additive score, one point off when the recorded sexes disagree."""
    return scored_pairs(pairs(spark, base), "sex_penalty")


def linkage_score_name_bonus(spark: SparkSession, base: str) -> DataFrame:
    """Additive score plus the first-name similarity when last names are very similar."""
    return scored_pairs(pairs(spark, base), "name_bonus")


def linkage_crosstab(spark: SparkSession, base: str, t: float = 4.0) -> DataFrame:
    """Pairs scored at or above ``t`` (additive score) against the true label."""
    return crosstab(scored_pairs(pairs(spark, base), "additive"), "is_match", t)


def threshold_sweep(df: DataFrame, steps: tuple[int, int] = SWEEP_STEPS) -> DataFrame:
    """Crosstab counts of the three scores at every step, reading the pairs once."""
    kinds = F.explode(F.array(*[
        F.struct(F.lit(k).alias("score_kind"), score_expr(k).alias("score")) for k in SCORE_KINDS
    ])).alias("s")
    long = df.select("is_match", kinds).select("is_match", "s.score_kind", "s.score")
    table = threshold_counts(long, "is_match", steps[0], steps[1], kind="score_kind", kinds=tuple(SCORE_KINDS))
    return table.select("score_kind", "threshold", "tp", "fp", "fn", "tn")


def linkage_threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """tp, fp, fn and tn of all three scores at thresholds -1.0 to 6.0 by 0.1."""
    return threshold_sweep(pairs(spark, base))


def entities(df: DataFrame, min_score: float = 4.7) -> DataFrame:
    """One row per record with its person: ``record_id, entity_id, records``.

    A pair whose name-bonus score reaches ``min_score`` joins its two records; a person is
    all that chains of such pairs connect, named by the lowest record id. Records without
    an accepted pair are persons of their own.
    """
    records = df.select(F.explode(F.array("id_1", "id_2")).alias("record_id")).where("record_id is not null").distinct()
    links = df.where(score_expr("name_bonus") >= min_score).select(
        F.col("id_1").cast("bigint").alias("a"), F.col("id_2").cast("bigint").alias("b"))
    rooted = records.join(connected_components(links), F.col("record_id") == F.col("node"), "left").select(
        "record_id", F.coalesce("root", "record_id").alias("root"))
    persons = rooted.groupBy("root").agg(F.min("record_id").alias("entity_id"), F.count("*").alias("records"))
    return rooted.join(persons, "root").select("record_id", "entity_id", "records")


def linkage_entities(spark: SparkSession, base: str) -> DataFrame:
    """All records joined by accepted pairs into one person each."""
    return entities(pairs(spark, base))


def field_agreement(similar: float = 0.8) -> dict[str, Column]:
    """Whether a pair agrees in each field; names agree above a similarity of ``similar``."""
    names = {name: F.col(f"cmp_{name}_c1") > similar for name in ("fname", "lname")}
    return names | {name: F.col(f"cmp_{name}") == 1 for name in ("sex", "bd", "bm", "by", "plz")}


def fit_unlabelled(df: DataFrame, out_path: str) -> DataFrame:
    """Weight of agreement in each field, learnt without labels.

    Writes every pair with its match probability to ``out_path`` and returns ``field, m, u,
    weight, match_share``.
    """
    fields = field_agreement()
    weights, share = fit_agreement(df, fields)
    df.withColumn("match_probability", match_probability(fields, weights, share)).write.parquet(out_path)
    return df.sparkSession.createDataFrame(
        [(name, m, u, math.log2(m / u), share) for name, (m, u) in weights.items()],
        "field string, m double, u double, weight double, match_share double")


def linkage_fit_unlabelled(spark: SparkSession, base: str) -> DataFrame:
    """How strongly agreement in each field speaks for a match, learnt from unlabelled pairs."""
    return fit_unlabelled(pairs(spark, base), scratch_path(spark, "match-probabilities"))


# Comparisons that a learned score weighs.
WEIGHED_FIELDS = ("cmp_fname_c1", "cmp_lname_c1", "cmp_sex", "cmp_bd", "cmp_bm", "cmp_by", "cmp_plz")


def learn_weights(df: DataFrame, out_path: str, held_digits: str = "0123") -> DataFrame:
    """Learn from labelled pairs how much each comparison counts, and judge all scores by other pairs.

    A pair is held out if the MD5 of ``'<id_1>:<id_2>'`` starts with one of ``held_digits``. The learned
    score is a weighted sum, missing comparisons being 0, that minimises the logistic loss of the
    other pairs plus half the squared weights. ``<out_path>/weights`` has the weights and the constant,
    ``<out_path>/pairs`` every pair with its learned score. Returns ``score_kind``, ``matches`` and
    ``average_precision`` of the held-out pairs; null if there was nothing to learn from or to find.
    """
    spark = df.sparkSession
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in WEIGHED_FIELDS]
    key = F.md5(F.concat_ws(":", F.col("id_1").cast("string"), F.col("id_2").cast("string")))
    rows = df.withColumn("held_out", F.substring(key, 1, 1).isin(*held_digits))
    known = written(rows.where("NOT held_out").select(F.col("is_match").cast("double").alias("label"), array_to_vector(F.array(*values)).alias("x")), "labelled")
    n, hits = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    score = F.lit(None).cast("double")
    weights = []
    if 0 < hits < n:
        # The solver divides the loss by the number of rows, so the penalty is divided as well.
        model = LogisticRegression(featuresCol="x", regParam=1 / n, standardization=False, maxIter=500, tol=1e-12).fit(known)
        weights = [("constant", float(model.intercept)), *zip(WEIGHED_FIELDS, map(float, model.coefficients))]
        score = reduce(lambda total, term: total + term, (F.lit(w) * x for (_, w), x in zip(weights[1:], values)), F.lit(weights[0][1]))
    spark.createDataFrame(weights, "field string, weight double").write.parquet(f"{out_path}/weights")
    rows.withColumn("learned", score).drop("held_out").write.parquet(f"{out_path}/pairs")
    kinds = F.array(F.struct(F.lit("learned").alias("score_kind"), score.alias("score")),
                    *[F.struct(F.lit(kind).alias("score_kind"), score_expr(kind).alias("score")) for kind in SCORE_KINDS])
    judged = average_precision(rows.where("held_out").select("is_match", F.inline(kinds)), "score_kind")
    every = spark.createDataFrame([(kind,) for kind in ("learned", *SCORE_KINDS)], "score_kind string")
    precision = F.when((F.col("score_kind") != "learned") | F.lit(bool(weights)), F.col("average_precision"))
    return every.join(F.broadcast(judged), "score_kind", "left").select(
        "score_kind", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), precision.alias("average_precision"))


def linkage_learn_weights(spark: SparkSession, base: str) -> DataFrame:
    """Ranking quality of a learned match score beside the three hand-made ones."""
    return learn_weights(pairs(spark, base), scratch_path(spark, "learned-weights"))


# Beyond any bin of a score.
_FAR = 1_000_000_000


def score_histogram(df: DataFrame, per_unit: int = 10) -> DataFrame:
    """Matches and non-matches per score bin of every scoring rule, in one pass.

    Bin ``k`` holds scores in ``[k / per_unit, (k + 1) / per_unit)``, as thresholds do; ``match_share`` is the
    share of matches in the bin. Shows where each rule separates the classes.
    """
    kinds = F.explode(F.array(*[
        F.struct(F.lit(k).alias("score_kind"), score_expr(k).alias("score")) for k in SCORE_KINDS
    ])).alias("s")
    long = df.select("is_match", kinds).select("is_match", "s.score_kind", "s.score")
    binned = long.groupBy("score_kind", ladder_step(F.col("score"), -_FAR, _FAR, per_unit).cast("int").alias("bin")).agg(
        F.count_if(F.col("is_match")).alias("matches"), F.count_if(~F.col("is_match")).alias("misses"))
    return binned.select("score_kind", "bin", (F.col("bin") / F.lit(float(per_unit))).alias("bin_lo"), "matches", "misses",
                         (F.col("matches") / (F.col("matches") + F.col("misses"))).alias("match_share"))


def linkage_score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Matches and non-matches per 0.1-wide score bin of each scoring rule."""
    return score_histogram(pairs(spark, base))


def choose_threshold(df: DataFrame, kind: str, max_fn: int = 100) -> DataFrame:
    """Greedy threshold for one scoring rule and the crosstab at that threshold."""
    start, end = SEARCH_RANGES[kind]
    return best_threshold(scored_pairs(df, kind), "is_match", start, end, max_fn=max_fn)


def best_threshold_from_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Whole job: read pair files, score them and choose the threshold greedily."""
    return choose_threshold(read_pair_files(spark, path).rows, kind)


def linkage_pairs_ingest_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed pair records read from a folder of pair files (bad lines set aside)."""
    return read_pair_files(spark, path).rows


def pair_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Lines of pair files that break the pair schema: ``id_1``, ``id_2``, ``bad_field``, ``line``.

    Where a line has too few fields, the first missing one is at fault.
    """
    names = F.array(*(F.lit(name) for name, _ in PAIR_COLUMNS))
    fields = F.split("line", ",", -1)
    missing = F.get(names, F.least(F.size(fields), F.lit(len(PAIR_COLUMNS) - 1)))
    at_fault = F.when(F.col("reason") == "field_count", missing).otherwise(F.regexp_replace("reason", "^(bad|missing)_", ""))
    return read_pair_files(spark, path).rejected.select(
        parse_int32(F.get(fields, 0)).alias("id_1"), parse_int32(F.get(fields, 1)).alias("id_2"), at_fault.alias("bad_field"), "line")


def pair_drift(spark: SparkSession, path: str) -> DataFrame:
    """How the columns of pair files differ from the pair schema.

    One row for each column of the header or the schema: ``expected`` type, the type ``found`` in all
    values (null without any), ``n_missing`` values written as ``?``, and ``status``: absent, new,
    changed or same. Dates and times count as text.
    """
    inferred = {f.name: f.dataType.simpleString() for f in read_csv_inferred(spark, path).schema}
    names = {"int": "INT", "bigint": "BIGINT", "double": "DOUBLE", "boolean": "BOOLEAN"}
    text = spark.read.csv(path, header=True)
    counts = text.agg(F.count("*").alias("all lines"), *[F.count_if(F.col(f"`{c}`") == "?").alias(c) for c in inferred]).first()
    expected, rows = dict(PAIR_COLUMNS), []
    for name in [*expected, *(c for c in inferred if c not in expected)]:
        want, found, missing = names.get(expected.get(name)), None, None
        if name in inferred:
            missing = counts[name]
            kind = inferred[name]
            found = names.get(kind, "DOUBLE" if kind.startswith("decimal") else "STRING") if missing < counts["all lines"] else None
        status = "absent" if name not in inferred else "new" if want is None else "changed" if found not in (None, want) else "same"
        rows.append((name, want, found, missing, status))
    return spark.createDataFrame(rows, "column_name string, expected string, found string, n_missing long, status string")


# How much more the values of each comparison field agree for matches, over a view with one
# row for each pair and field.
FIELD_AGREEMENT = """
SELECT field,
       count(value) AS total,
       avg(CASE WHEN is_match THEN value END) - avg(CASE WHEN NOT is_match THEN value END) AS delta
FROM comparisons
GROUP BY field
ORDER BY delta DESC, total DESC, field
"""


def sql_over(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run caller-supplied Spark SQL over DataFrames registered as temporary views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def sql_over_views(spark: SparkSession, base: str) -> DataFrame:
    """Field ranking written as SQL over all field comparisons, in one grouping."""
    table = pairs(spark, base)
    long = melt(table, ["is_match"], numeric_fields(table, ("id_1", "id_2", "is_match")), value="value")
    return sql_over(spark, FIELD_AGREEMENT, comparisons=long)


# Expected-result SQL (DuckDB dialect) over a view ``linkage_pairs``, used by the tests.
ADDITIVE_SCORE_SQL = """
SELECT id_1, id_2, is_match,
  coalesce(cmp_lname_c1, 0) + coalesce(cmp_plz, 0)::DOUBLE + coalesce(cmp_by, 0)::DOUBLE
  + coalesce(cmp_bd, 0)::DOUBLE + coalesce(cmp_bm, 0)::DOUBLE AS score
FROM linkage_pairs
"""

CROSSTAB_SQL = f"""
WITH s AS ({ADDITIVE_SCORE_SQL}), v AS (SELECT true AS above UNION ALL SELECT false)
SELECT v.above,
  (SELECT count(*) FROM s WHERE (s.score >= 4.0) = v.above AND s.is_match)::BIGINT AS matches,
  (SELECT count(*) FROM s WHERE (s.score >= 4.0) = v.above AND NOT s.is_match)::BIGINT AS misses
FROM v
"""

CLASS_PROFILE_SQL = """
SELECT is_match, field, count(x)::BIGINT AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
  min(x) AS min, max(x) AS max
FROM linkage_pairs, LATERAL (VALUES ('id_1', id_1::DOUBLE), ('id_2', id_2::DOUBLE),
  ('cmp_fname_c1', cmp_fname_c1), ('cmp_fname_c2', cmp_fname_c2),
  ('cmp_lname_c1', cmp_lname_c1), ('cmp_lname_c2', cmp_lname_c2),
  ('cmp_sex', cmp_sex::DOUBLE), ('cmp_bd', cmp_bd::DOUBLE), ('cmp_bm', cmp_bm::DOUBLE),
  ('cmp_by', cmp_by::DOUBLE), ('cmp_plz', cmp_plz::DOUBLE)) v(field, x)
GROUP BY is_match, field
"""

THRESHOLD_SWEEP_SQL = f"""
WITH base AS (
  SELECT is_match, coalesce(cmp_lname_c1, 0) + coalesce(cmp_plz, 0)::DOUBLE + coalesce(cmp_by, 0)::DOUBLE
    + coalesce(cmp_bd, 0)::DOUBLE + coalesce(cmp_bm, 0)::DOUBLE AS a, cmp_sex, cmp_lname_c1, cmp_fname_c1
  FROM linkage_pairs),
s AS (
  SELECT is_match, 'additive' AS score_kind, a AS score FROM base
  UNION ALL SELECT is_match, 'sex_penalty', a + CASE WHEN cmp_sex = 0 THEN -1.0 ELSE 0.0 END FROM base
  UNION ALL SELECT is_match, 'name_bonus',
    a + CASE WHEN cmp_lname_c1 > 0.8 THEN coalesce(cmp_fname_c1, 0) ELSE 0.0 END FROM base),
t AS (SELECT k.score_kind, i / 10e0 AS threshold FROM range(-10, 61) r(i),
      (VALUES ('additive'), ('sex_penalty'), ('name_bonus')) k(score_kind))
SELECT t.score_kind, t.threshold,
  count(*) FILTER (WHERE s.is_match AND s.score >= t.threshold)::BIGINT AS tp,
  count(*) FILTER (WHERE NOT s.is_match AND s.score >= t.threshold)::BIGINT AS fp,
  count(*) FILTER (WHERE s.is_match AND s.score < t.threshold)::BIGINT AS fn,
  count(*) FILTER (WHERE NOT s.is_match AND s.score < t.threshold)::BIGINT AS tn
FROM t JOIN s ON s.score_kind = t.score_kind
GROUP BY t.score_kind, t.threshold
"""

_FIELDS = ("cmp_fname_c1", "cmp_fname_c2", "cmp_lname_c1", "cmp_lname_c2", "cmp_sex", "cmp_bd", "cmp_bm", "cmp_by", "cmp_plz")
FIELD_RANKING_SQL = " UNION ALL ".join(
    f"SELECT '{x}' AS field, count({x}) AS total, avg({x}) FILTER (is_match) - avg({x}) FILTER (NOT is_match) AS delta "
    "FROM linkage_pairs" for x in _FIELDS)

_BASE_SCORE = ("coalesce(cmp_lname_c1, 0) + coalesce(cmp_plz, 0)::DOUBLE + coalesce(cmp_by, 0)::DOUBLE"
               " + coalesce(cmp_bd, 0)::DOUBLE + coalesce(cmp_bm, 0)::DOUBLE")
SEX_PENALTY_SQL = f"""
SELECT id_1, id_2, is_match, {_BASE_SCORE} + CASE WHEN cmp_sex = 0 THEN -1.0 ELSE 0.0 END AS score FROM linkage_pairs
"""
NAME_BONUS_SQL = f"""
SELECT id_1, id_2, is_match,
  {_BASE_SCORE} + CASE WHEN cmp_lname_c1 > 0.8 THEN coalesce(cmp_fname_c1, 0) ELSE 0.0 END AS score
FROM linkage_pairs
"""
PROFILE_PIVOT_SQL = f"""
WITH p AS ({CLASS_PROFILE_SQL}), f AS (SELECT DISTINCT field FROM p)
SELECT f.field, coalesce(a.count, 0)::BIGINT AS match_count, a.mean AS match_mean, a.stddev AS match_stddev,
  a.min AS match_min, a.max AS match_max, coalesce(b.count, 0)::BIGINT AS miss_count, b.mean AS miss_mean,
  b.stddev AS miss_stddev, b.min AS miss_min, b.max AS miss_max
FROM f LEFT JOIN p a ON a.field = f.field AND a.is_match LEFT JOIN p b ON b.field = f.field AND NOT b.is_match
"""
FIELD_RANK_SQL = f"""
WITH r AS ({FIELD_RANKING_SQL})
SELECT field, total::BIGINT AS total, delta,
  (row_number() OVER (ORDER BY delta DESC NULLS LAST, total DESC, field))::INTEGER AS rank FROM r
"""


def _best_threshold_sql(score_sql: str, start: int, end: int) -> str:
    return f"""
WITH s AS ({score_sql}),
c AS (SELECT i, i / 10e0 AS t,
        count(*) FILTER (WHERE s.is_match AND s.score >= i / 10e0) AS tp,
        count(*) FILTER (WHERE NOT s.is_match AND s.score >= i / 10e0) AS fp,
        count(*) FILTER (WHERE s.is_match AND s.score < i / 10e0) AS fn,
        count(*) FILTER (WHERE NOT s.is_match AND s.score < i / 10e0) AS tn
      FROM range({start}, {end}) r(i), s GROUP BY i),
o AS (SELECT *, CASE WHEN fn <= 100 AND (lag(fp) OVER (ORDER BY i) IS NULL OR fp < lag(fp) OVER (ORDER BY i))
                     THEN 1 ELSE 0 END AS ok FROM c),
p AS (SELECT *, min(ok) OVER (ORDER BY i ROWS UNBOUNDED PRECEDING) AS pre FROM o),
ch AS (SELECT max(i) FILTER (WHERE pre = 1) AS i FROM p),
z AS (SELECT count(*) FILTER (WHERE is_match AND score >= 0.0) AS tp, count(*) FILTER (WHERE NOT is_match AND score >= 0.0) AS fp,
             count(*) FILTER (WHERE is_match AND score < 0.0) AS fn, count(*) FILTER (WHERE NOT is_match AND score < 0.0) AS tn FROM s)
SELECT coalesce(p.t, 0.0) AS threshold, ch.i IS NOT NULL AS found,
  coalesce(p.tp, z.tp)::BIGINT AS tp, coalesce(p.fp, z.fp)::BIGINT AS fp,
  coalesce(p.fn, z.fn)::BIGINT AS fn, coalesce(p.tn, z.tn)::BIGINT AS tn
FROM ch CROSS JOIN z LEFT JOIN p ON p.i = ch.i
"""


BEST_THRESHOLD_ADDITIVE_SQL = _best_threshold_sql(ADDITIVE_SCORE_SQL, *SEARCH_RANGES["additive"])
BEST_THRESHOLD_SEX_PENALTY_SQL = _best_threshold_sql(SEX_PENALTY_SQL, *SEARCH_RANGES["sex_penalty"])
BEST_THRESHOLD_NAME_BONUS_SQL = _best_threshold_sql(NAME_BONUS_SQL, *SEARCH_RANGES["name_bonus"])

SCORE_HISTOGRAM_SQL = f"""
WITH s AS (SELECT 'additive' AS score_kind, score, is_match FROM ({ADDITIVE_SCORE_SQL})
  UNION ALL SELECT 'sex_penalty', score, is_match FROM ({SEX_PENALTY_SQL})
  UNION ALL SELECT 'name_bonus', score, is_match FROM ({NAME_BONUS_SQL})),
b AS (SELECT score_kind, (SELECT max(i) FROM range(-20, 80) r(i) WHERE i / 10e0 <= score)::INTEGER AS bin, count(*) FILTER (WHERE is_match)::BIGINT AS matches,
        count(*) FILTER (WHERE NOT is_match)::BIGINT AS misses FROM s GROUP BY ALL)
SELECT score_kind, bin, bin / 10e0 AS bin_lo, matches, misses, matches / (matches + misses) AS match_share FROM b
"""

ENTITIES_SQL = """
WITH RECURSIVE s AS (SELECT id_1, id_2,
    coalesce(cmp_lname_c1, 0) + coalesce(cmp_plz, 0) + coalesce(cmp_by, 0) + coalesce(cmp_bd, 0) + coalesce(cmp_bm, 0)
    + CASE WHEN cmp_lname_c1 > 0.8 THEN coalesce(cmp_fname_c1, 0) ELSE 0 END AS score FROM linkage_pairs),
l AS (SELECT id_1 AS a, id_2 AS b FROM s WHERE score >= 4.7 UNION SELECT id_2, id_1 FROM s WHERE score >= 4.7),
r(id, other) AS (SELECT id_1, id_1 FROM s UNION SELECT id_2, id_2 FROM s
                 UNION SELECT r.id, l.b FROM r JOIN l ON r.other = l.a)
SELECT id AS record_id, min(other) AS entity_id, count(DISTINCT other) AS records FROM r GROUP BY id
"""
