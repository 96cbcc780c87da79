"""Recommendation jobs: clean the catalogue, aliases and play log, total plays per
user and artist, fit implicit ALS and recommend artists.

The play log is the large table. It is read once per job, joined to the alias map
without a shuffle (the map is size-checked and broadcast) and aggregated with map-side
combining, so a hot artist or a heavy account never lands whole in one task.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.parsing import parse_int32
from tessera.operators.audiences import similar_audiences
from tessera.operators.held_out import hold_out, mean_auc, popularity_factors
from tessera.operators.ranking import global_rank
from tessera.operators.recommend import (clean_aliases, clean_artists, fit_implicit_als, fold_in_users,
                                         recommend_from_factors, resolve_aliases, resolved_plays, sum_interactions)
from tessera.operators.spellings import best_spellings
from tessera.session import read_table, scratch_path, written

# Size of the distinct-listener sketch (log2 of its buckets). DataSketches HLL keeps exact
# coupon lists for small audiences and has a relative standard error of about 0.8% at
# this size for large ones, far inside a 5% error; a sketch never exceeds 16 KB.
LISTENER_SKETCH_LG_K = 14


def artists_clean(spark: SparkSession, base: str) -> DataFrame:
    """Typed artist ids and names; unparsable ids dropped."""
    return clean_artists(read_table(spark, base, "artists"))


def aliases_clean(spark: SparkSession, base: str) -> DataFrame:
    """One-to-one map from misspelled to canonical artist ids."""
    clean, _conflicts = clean_aliases(read_table(spark, base, "artist_aliases"))
    return clean


def alias_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Alias pairs set aside because their bad id maps to several good ids."""
    _clean, conflicts = clean_aliases(read_table(spark, base, "artist_aliases"))
    return conflicts


def plays_resolve_aliases(spark: SparkSession, base: str) -> DataFrame:
    """Play log with misspelled artist ids replaced by canonical ids (one hop)."""
    return resolved_plays(read_table(spark, base, "plays"), read_table(spark, base, "artist_aliases"))


def training_counts(plays: DataFrame, aliases_raw: DataFrame) -> DataFrame:
    """Total plays per (user, canonical artist) from the raw play log and alias rows."""
    return sum_interactions(resolved_plays(plays, aliases_raw))


def typed_plays(raw: DataFrame) -> DataFrame:
    """Play rows read as text, ids and counts parsed (a bad value becomes null)."""
    return raw.select(parse_int32("user_id").alias("user_id"), parse_int32("artist_id").alias("artist_id"),
                      parse_int32("playcount").alias("playcount"))


def training_counts_from_text(spark: SparkSession, artists_path: str, aliases_path: str,
                              plays_path: str, out_path: str) -> DataFrame:
    """Whole preparation job over raw text files; writes the training table to ``out_path``.

    Catalogue lines are ``id<TAB>name``, alias lines ``badid<TAB>goodid`` and play lines
    ``user artist count`` separated by single spaces; all are read as strings with fixed
    columns and parsed. Writes the cleaned catalogue to ``<out_path>/artists`` and the
    training table to ``<out_path>/training``, and returns the training table read back.
    """
    from tessera.sources.files import read_delimited

    catalogue = clean_artists(read_delimited(spark, artists_path, ["id", "name"], "\t"))
    catalogue.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/artists")
    aliases = read_delimited(spark, aliases_path, ["badid", "goodid"], "\t")
    plays = typed_plays(read_delimited(spark, plays_path, ["user_id", "artist_id", "playcount"], " "))
    training = f"{out_path.rstrip('/')}/training"
    training_counts(plays, aliases).write.mode("overwrite").parquet(training)
    return spark.read.parquet(training)


def als_training_counts(spark: SparkSession, base: str) -> DataFrame:
    """Training rows of the recommender from the tables."""
    return training_counts(read_table(spark, base, "plays"), read_table(spark, base, "artist_aliases"))


def _model(spark: SparkSession, base: str):
    counts = als_training_counts(spark, base)
    return fit_implicit_als(counts)


def read_factors(spark: SparkSession, path: str) -> DataFrame:
    """Saved user and artist factors as one table ``(side, id, features)``."""
    users, artists = (spark.read.parquet(f"{path}/{name}") for name in ("users", "artists"))
    return users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        artists.select(F.lit("artist").alias("side"), "id", "features"))


def write_factors(model, path: str) -> DataFrame:
    """Write the user and artist factor tables under ``path`` and return them as one table."""
    model.userFactors.write.mode("overwrite").parquet(f"{path}/users")
    model.itemFactors.write.mode("overwrite").parquet(f"{path}/artists")
    return read_factors(model.userFactors.sparkSession, path)


def als_implicit_fit(spark: SparkSession, base: str) -> DataFrame:
    """User and artist factor tables of the implicit ALS model, written and read back."""
    return write_factors(_model(spark, base), scratch_path(spark, "als-factors"))


def als_recommend_top_artists(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` artists with the highest predicted preference for every user.

    They are scored from the written factors of :func:`als_implicit_fit`; with factors saved
    earlier, :func:`recommend_from_factors` gives the same without a fit.
    """
    return recommend_from_factors(als_implicit_fit(spark, base), k)


def recommend_unheard(factors_path: str, counts: DataFrame, artists: DataFrame, out_path: str, k: int = 10) -> DataFrame:
    """The ``k`` best artists that a user has not played yet, from factor tables saved earlier.

    Reads what :func:`write_factors` left under ``factors_path``; no model is fitted. ``counts``
    has the pairs of user and artist with plays, ``artists`` the catalogue names. The
    recommendations are written to ``out_path`` and returned from there.
    """
    spark = counts.sparkSession
    best = recommend_from_factors(read_factors(spark, factors_path), k, known=counts.select("user_id", "artist_id"))
    best.join(catalogue_names(artists), "artist_id", "left").select(
        "user_id", "rank", "artist_id", "name", "score").write.parquet(out_path)
    return spark.read.parquet(out_path)


def recommend_recent_listeners(factors_path: str, counts: DataFrame, recent: DataFrame, aliases: DataFrame, out_path: str, k: int = 10) -> DataFrame:
    """Renewed recommendations for everyone in ``recent``, from saved artist factors and updated counts.

    ``recent`` has ``user_id``, ``artist_id`` and ``total`` of late plays, with misspelled ids replaced through
    ``aliases``. They are added to ``counts``; a negative sum counts as 0. Users get the ``k`` artists of
    highest score that they have no row with. No model is fitted; the result is written to ``out_path``.
    """
    spark = counts.sparkSession
    late = resolve_aliases(recent.where("user_id IS NOT NULL AND artist_id IS NOT NULL").select("user_id", "artist_id", "total"), aliases)
    asked = late.select(F.col("user_id").cast("long")).distinct()
    both = counts.select(F.col("user_id").cast("long"), F.col("artist_id").cast("long"), "count").unionByName(
        late.select(F.col("user_id").cast("long"), F.col("artist_id").cast("long"), F.col("total").alias("count")))
    merged = written(both.join(asked, "user_id", "left_semi").groupBy("user_id", "artist_id").agg(
        F.greatest(F.lit(0), F.sum("count")).alias("count")), "recent-counts")
    artists = spark.read.parquet(f"{factors_path}/artists")
    users = written(fold_in_users(merged, artists), "recent-users")
    factors = users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features").unionByName(
        artists.select(F.lit("artist").alias("side"), F.col("id").cast("long"), F.col("features").cast("array<double>")))
    recommend_from_factors(factors, k, known=merged.select("user_id", "artist_id").join(
        artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")).select(
        F.col("user_id").cast("long"), "rank", "artist_id", F.col("score").cast("double")).write.parquet(out_path)
    return spark.read.parquet(out_path)


def catalogue_names(artists: DataFrame) -> DataFrame:
    """One name for each artist id: of several the smallest."""
    return artists.groupBy("artist_id").agg(F.min("name").alias("name"))


def artist_totals(resolved: DataFrame, artists: DataFrame) -> DataFrame:
    """Total plays, distinct listeners and catalogue name per canonical artist, ranked.

    Ranking goes over its table twice, first to find where to cut the order, so the totals are
    written once and not summed up again.
    """
    totals = resolved.groupBy("artist_id").agg(
        F.coalesce(F.sum("playcount"), F.lit(0)).cast("bigint").alias("total_plays"),
        F.count_distinct("user_id").alias("listeners"))
    with_names = written(totals.join(catalogue_names(artists), "artist_id", "left"), "artist-totals")
    ranked = global_rank(with_names, [F.col("total_plays").desc(), F.col("artist_id").asc()])
    return ranked.select("artist_id", "name", "total_plays", "listeners", F.col("rank").cast("int"))


def artist_play_totals(spark: SparkSession, base: str) -> DataFrame:
    """Canonical artists ranked by total plays, with listeners and names."""
    return artist_totals(plays_resolve_aliases(spark, base), artists_clean(spark, base))


def artist_listeners_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct listeners per canonical artist (HyperLogLog sketch).

    Sketches are merged map-side, so a hot artist costs one fixed-size sketch per task
    instead of a shuffle of its distinct listeners.
    """
    sketch = F.hll_sketch_agg("user_id", LISTENER_SKETCH_LG_K)
    return plays_resolve_aliases(spark, base).groupBy("artist_id").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("listeners_est"))


def alias_proposals(artists: DataFrame, plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Artists whose name is a spelling of a more played artist's name.

    ``artists`` has typed ids and names, ``plays`` resolved plays, ``aliases`` the known map.
    Of equally played artists the lower id is the better one.
    """
    totals = plays.groupBy("artist_id").agg(F.sum("playcount").alias("plays"))
    named = catalogue_names(artists.where(F.col("name").isNotNull())).join(totals, "artist_id", "left")
    found = best_spellings(named.select("artist_id", "name", F.coalesce("plays", F.lit(0)).alias("plays")))
    good = named.select(F.col("artist_id").alias("good_id"), F.col("name").alias("good_name"))
    known = aliases.select("bad_id", F.col("good_id").alias("known_good_id"))
    return found.join(good, "good_id").join(known, "bad_id", "left").select(
        "bad_id", "bad_name", "good_id", "good_name", "known_good_id")


def artist_alias_proposals(spark: SparkSession, base: str) -> DataFrame:
    """Proposed aliases: misspelled catalogue artists and the most played artist they stand for."""
    return alias_proposals(artists_clean(spark, base), plays_resolve_aliases(spark, base), aliases_clean(spark, base))


# Settings tried for the recommender: number of factors, regularisation, confidence weight.
TRIED_RANK, TRIED_REG, TRIED_ALPHA = 10, (0.01, 1.0), (1.0, 40.0)


def choose_settings(counts: DataFrame, out_path: str) -> DataFrame:
    """Judge each setting by held-out plays, fit the best one to all of them and save its factors.

    One row for each setting of the factor model and one for scoring artists by popularity, with
    the number of users judged and their mean area under the curve (:func:`mean_auc`). The
    tables written under ``out_path`` are those that :func:`recommend_unheard` reads.
    """
    spark, counts = counts.sparkSession, written(counts, "training")
    fitted, held = (written(part, "held-out") for part in hold_out(counts))
    found = [("popularity", 0, 0.0, 0.0, *mean_auc(written(popularity_factors(fitted), "popularity"), fitted, held))]
    settings = list(product(TRIED_REG, TRIED_ALPHA))
    for reg, alpha in settings:
        model = fit_implicit_als(fitted, rank=TRIED_RANK, regParam=reg, alpha=alpha)
        factors = write_factors(model, scratch_path(spark, "tried-factors"))
        found.append(("als", TRIED_RANK, reg, alpha, *mean_auc(factors, fitted, held)))
    judged = [row for row in found[1:] if row[-1] is not None]
    best = max(judged, key=lambda row: row[-1], default=None)
    _, _, reg, alpha, *_ = best or found[1]
    write_factors(fit_implicit_als(counts, rank=TRIED_RANK, regParam=reg, alpha=alpha), out_path)
    return spark.createDataFrame(
        [(*row, row is best) for row in found],
        "model string, rank int, reg double, alpha double, users bigint, mean_auc double, best boolean")


def als_choose_settings(spark: SparkSession, base: str) -> DataFrame:
    """Ranking quality of each recommender setting on held-out plays; the best is fitted and saved."""
    return choose_settings(als_training_counts(spark, base), scratch_path(spark, "chosen-factors"))


def artist_similar_audience(spark: SparkSession, base: str) -> DataFrame:
    """The ten artists whose listeners overlap most with those of each artist."""
    return similar_audiences(als_training_counts(spark, base))


# Expected-result SQL (DuckDB dialect) for the tests. ``parse_int`` mirrors the id rule:
# optional sign and digits after trimming, inside the 32-bit range.
_PARSE_ID = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"

ARTISTS_CLEAN_SQL = f"""
SELECT {_PARSE_ID.format(c='id')} AS artist_id, name FROM artists
WHERE {_PARSE_ID.format(c='id')} IS NOT NULL
"""

ALIASES_CLEAN_SQL = f"""
WITH p AS (SELECT DISTINCT {_PARSE_ID.format(c='badid')} AS bad_id, {_PARSE_ID.format(c='goodid')} AS good_id
           FROM artist_aliases),
q AS (SELECT * FROM p WHERE bad_id IS NOT NULL AND good_id IS NOT NULL)
SELECT bad_id, min(good_id) AS good_id FROM q GROUP BY bad_id HAVING count(*) = 1
"""

RESOLVE_SQL = f"""
SELECT p.user_id, coalesce(a.good_id, p.artist_id) AS artist_id, p.playcount
FROM plays p LEFT JOIN ({ALIASES_CLEAN_SQL}) a ON a.bad_id = p.artist_id
WHERE p.user_id IS NOT NULL AND p.artist_id IS NOT NULL
"""

TRAINING_COUNTS_SQL = f"""
SELECT user_id, artist_id, sum(playcount)::BIGINT AS count FROM ({RESOLVE_SQL})
WHERE playcount IS NOT NULL GROUP BY user_id, artist_id
"""

ARTIST_TOTALS_SQL = f"""
WITH t AS (SELECT artist_id, coalesce(sum(playcount), 0)::BIGINT AS total_plays,
                  count(DISTINCT user_id)::BIGINT AS listeners
           FROM ({RESOLVE_SQL}) GROUP BY artist_id),
n AS (SELECT artist_id, min(name) AS name FROM ({ARTISTS_CLEAN_SQL}) GROUP BY artist_id)
SELECT t.artist_id, n.name, t.total_plays, t.listeners,
  (row_number() OVER (ORDER BY t.total_plays DESC, t.artist_id))::INTEGER AS rank
FROM t LEFT JOIN n USING (artist_id)
"""
ALIAS_CONFLICTS_SQL = f"""
WITH p AS (SELECT DISTINCT {_PARSE_ID.format(c='badid')} AS bad_id, {_PARSE_ID.format(c='goodid')} AS good_id
           FROM artist_aliases),
q AS (SELECT * FROM p WHERE bad_id IS NOT NULL AND good_id IS NOT NULL)
SELECT bad_id, good_id FROM q WHERE bad_id IN (SELECT bad_id FROM q GROUP BY bad_id HAVING count(*) > 1)
"""

ALIAS_PROPOSALS_SQL = f"""
WITH t AS ({ARTIST_TOTALS_SQL}),
n AS (SELECT artist_id AS id, min(name) AS name FROM ({ARTISTS_CLEAN_SQL}) WHERE name IS NOT NULL GROUP BY artist_id),
c AS (SELECT id, n.name, trim(regexp_replace(lower(nfc_normalize(n.name)), '\\s+', ' ', 'g')) AS k,
        coalesce(t.total_plays, 0) AS plays FROM n LEFT JOIN t ON t.artist_id = id),
p AS (SELECT a.id AS bad_id, a.name AS bad_name, b.id AS good_id, b.name AS good_name
      FROM c a JOIN c b ON a.id <> b.id AND a.k <> '' AND (b.plays > a.plays OR b.plays = a.plays AND b.id < a.id)
        AND (a.k = b.k OR length(a.k) >= 8 AND length(b.k) >= 8 AND abs(length(a.k) - length(b.k)) < 2
             AND damerau_levenshtein(a.k, b.k) = 1)
      QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.plays DESC, b.id) = 1)
SELECT p.*, a.good_id AS known_good_id FROM p LEFT JOIN ({ALIASES_CLEAN_SQL}) a USING (bad_id)
"""

SIMILAR_AUDIENCE_SQL = f"""
WITH l AS (SELECT user_id, artist_id FROM ({TRAINING_COUNTS_SQL})),
s AS (SELECT artist_id, count(*) AS n FROM l GROUP BY artist_id),
c AS (SELECT a.artist_id, b.artist_id AS similar_id, count(*)::BIGINT AS common
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id GROUP BY ALL)
SELECT c.artist_id, (row_number() OVER w)::INTEGER AS rank, similar_id, common, common / (x.n + y.n - common) AS similarity
FROM c JOIN s x ON x.artist_id = c.artist_id JOIN s y ON y.artist_id = similar_id
WINDOW w AS (PARTITION BY c.artist_id ORDER BY common / (x.n + y.n - common) DESC, similar_id)
QUALIFY rank <= 10
"""
