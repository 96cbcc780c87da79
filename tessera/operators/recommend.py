"""Play-log cleaning, alias resolution and implicit-feedback factorisation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, functions as F

from tessera.functions.parsing import parse_int32

# Settings of the implicit-feedback factorisation: rank, regularisation, confidence
# weight, iterations and a fixed seed so that a rerun gives the same factors.
ALS_SETTINGS = dict(rank=10, regParam=0.01, alpha=1.0, maxIter=5, seed=42)


def clean_artists(raw: DataFrame, id_col: str = "id", name_col: str = "name") -> DataFrame:
    """Typed catalogue rows ``(artist_id, name)``; rows whose id does not parse are dropped.

    The name is kept exactly as given (no trimming, null kept); repeats are kept.
    """
    return (raw.select(parse_int32(id_col).alias("artist_id"), F.col(name_col).alias("name"))
            .where(F.col("artist_id").isNotNull()))


def parse_aliases(raw: DataFrame, bad: str = "badid", good: str = "goodid") -> DataFrame:
    """Distinct parsed alias pairs ``(bad_id, good_id)``, unparsable rows dropped."""
    return (raw.select(parse_int32(bad).alias("bad_id"), parse_int32(good).alias("good_id"))
            .where(F.col("bad_id").isNotNull() & F.col("good_id").isNotNull())
            .distinct())


def clean_aliases(raw: DataFrame, bad: str = "badid", good: str = "goodid") -> tuple[DataFrame, DataFrame]:
    """(one-to-one alias map, conflicting pairs set aside).

    A bad id mapping to two or more different good ids is conflicting; all of its pairs
    go to the second table. Chains are left as they are.
    """
    pairs = parse_aliases(raw, bad, good)
    per_bad = pairs.groupBy("bad_id").agg(F.count(F.lit(1)).alias("_n"), F.min("good_id").alias("good_id"))
    clean = per_bad.where(F.col("_n") == 1).select("bad_id", "good_id")
    conflicts = pairs.join(per_bad.where(F.col("_n") > 1).select("bad_id"), "bad_id", "left_semi")
    return clean, conflicts


def resolve_aliases(plays: DataFrame, aliases: DataFrame, key: str = "artist_id") -> DataFrame:
    """Replace ``key`` by its good id when it is a bad id, one hop only.

    Spark broadcasts the alias map while its size in bytes allows; the play log is then not
    shuffled. Beyond that, adaptive execution splits the rows of a hot artist.
    """
    amap = aliases.select(F.col("bad_id").alias("_bad"), F.col("good_id").alias("_good"))
    joined = plays.join(amap, F.col(key) == F.col("_bad"), "left")
    out = [(F.coalesce("_good", key).alias(key) if c == key else F.col(c)) for c in plays.columns]
    return joined.select(*out)


def resolved_plays(plays: DataFrame, aliases_raw: DataFrame) -> DataFrame:
    """Plays with non-null user and artist, artist ids resolved through the cleaned aliases."""
    aliases, _ = clean_aliases(aliases_raw)
    kept = plays.where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull())
    return resolve_aliases(kept.select("user_id", "artist_id", "playcount"), aliases)


def sum_interactions(plays: DataFrame, user: str = "user_id", item: str = "artist_id",
                     value: str = "playcount") -> DataFrame:
    """Total ``value`` per (user, item), null values dropped; map-side combined."""
    return (plays.where(F.col(value).isNotNull())
            .groupBy(user, item).agg(F.sum(value).cast("bigint").alias("count")))


def fit_implicit_als(counts: DataFrame, user: str = "user_id", item: str = "artist_id",
                     rating: str = "count", **overrides) -> ALSModel:
    """Implicit-preference ALS over (user, item, count) rows."""
    blocks = max(10, counts.sparkSession.sparkContext.defaultParallelism)  # tasks that share the work
    settings = {"numUserBlocks": blocks, "numItemBlocks": blocks, **ALS_SETTINGS, **overrides}
    als = ALS(implicitPrefs=True, userCol=user, itemCol=item, ratingCol=rating,
              coldStartStrategy="drop", **settings)
    return als.fit(counts)


def factor_table(model: ALSModel) -> DataFrame:
    """User and item factors in one table ``(side, id, features)``."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("artist").alias("side"), "id", "features")
    return users.unionByName(items)


# Users and items that meet in one task, and those scored at a time.
USER_BLOCK, ITEM_BLOCK = 50_000, 500_000
USERS_AT_ONCE, ITEMS_AT_ONCE = 256, 4_096


def _top(user: np.ndarray, at: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best items of each user by score and id, and which of them are a user's last of ``k``."""
    order = np.lexsort((ids[at], -score, user))
    user, at, score = user[order], at[order], score[order]
    place = np.arange(len(user)) - np.searchsorted(user, user)
    kept = place < k
    return user[kept], at[kept], score[kept], place[kept] == k - 1


def _best_items(k: int):
    def best(key, users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        parts = [(np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0, "float32"))]
        if len(users) and len(items):
            # No score exceeds the product of both lengths: long items first, and a user is done
            # once the rest are too short to reach the best k found.
            items = items.sort_values("id")
            factors = np.stack(items["features"].to_numpy()).astype(float)
            size = np.sqrt(np.einsum("ij,ij->i", factors, factors))
            order = np.argsort(-size, kind="stable")
            by_id, place = items["id"].to_numpy(), np.argsort(order)
            ids, factors, size = by_id[order], factors[order], size[order]
            for start in range(0, len(users), USERS_AT_ONCE):
                some = users.iloc[start:start + USERS_AT_ONCE]
                asked = np.stack(some["features"].to_numpy()).astype(float)
                reach = np.sqrt(np.einsum("ij,ij->i", asked, asked)) * (1 + 1e-6)
                known = [(np.empty(0, int), np.empty(0, int))]
                for i, own in enumerate(some["known"]):
                    if own is not None:
                        at = np.searchsorted(by_id, own).clip(max=len(by_id) - 1)
                        at = place[at[by_id[at] == own]]
                        known.append((np.full(len(at), i), at))
                known_user, known_at = map(np.concatenate, zip(*known))
                by_place = np.argsort(known_at)
                known_user, known_at = known_user[by_place], known_at[by_place]
                least = np.full(len(some), -np.inf, "float32")
                found = (np.empty(0, int), np.empty(0, int), np.empty(0, "float32"))
                for low in range(0, len(ids), ITEMS_AT_ONCE):
                    left = np.flatnonzero(reach * size[low] >= least)
                    if not len(left):
                        break
                    # In single precision equal factors have equal scores, whatever the rounding.
                    scores = (asked[left] @ factors[low:low + ITEMS_AT_ONCE].T).astype("float32")
                    own = slice(*np.searchsorted(known_at, [low, low + ITEMS_AT_ONCE]))
                    row = np.searchsorted(left, known_user[own]).clip(max=len(left) - 1)
                    here = left[row] == known_user[own]
                    scores[row[here], known_at[own][here] - low] = -np.inf
                    limit = least[left]
                    if low == 0 and scores.shape[1] > k:
                        limit = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
                    user, at = np.nonzero((scores >= limit[:, None]) & (scores > -np.inf) if low == 0 or np.isinf(limit).any() else scores >= limit[:, None])
                    if len(user):
                        *found, last = _top(*map(np.concatenate, zip(found, (left[user], at + low, scores[user, at]))), ids, k)
                        least[found[0][last]] = found[2][last]
                user, at, score = found
                parts.append((some["id"].to_numpy()[user], ids[at], score))
        return pd.DataFrame(dict(zip(("user_id", "artist_id", "score"), map(np.concatenate, zip(*parts)))))

    return best


def recommend_from_factors(factors: DataFrame, k: int = 10, known: DataFrame | None = None) -> DataFrame:
    """The ``k`` artists with the highest score for every user, from saved factor tables.

    ``factors`` has ``side`` (user or artist), ``id`` and ``features``; a score is the inner
    product of two of them. Equal scores go to the lower artist id. Pairs in ``known``
    (``user_id``, ``artist_id``, each once) are left out. Blocks of users meet blocks of
    artists, each giving its best ``k``, and the best of these are kept.
    """
    sides = {side: factors.where(F.col("side") == side).select("id", "features") for side in ("user", "artist")}
    blocks = {side: max(1, -(-rows.count() // size)) for (side, rows), size in zip(sides.items(), (USER_BLOCK, ITEM_BLOCK))}
    # Every core gets a pair of blocks, and Spark does not join tasks because they have few bytes.
    cores = factors.sparkSession.sparkContext.defaultParallelism
    blocks["user"] = max(blocks["user"], -(-cores // blocks["artist"]))
    tasks = min(10_000, 2 * blocks["user"] * blocks["artist"])
    own = lambda side, name="id": F.pmod(F.xxhash64(F.col(name).cast("int")), F.lit(blocks[side])).cast("int")
    each = lambda side: F.explode(F.sequence(F.lit(0), F.lit(blocks[side] - 1)))
    users = sides["user"].select(F.col("id").cast("int").alias("id"), F.col("features").alias("features"), own("user").alias("ub"), each("artist").alias("ab"))
    artists = sides["artist"].select("*", own("artist").alias("ab"), each("user").alias("ub"))
    if known is None:
        users = users.withColumn("known", F.lit(None).cast("array<int>"))
    else:  # each block of artists only gets the pairs that concern it
        pairs = known.groupBy(F.col("user_id").cast("int").alias("id"), own("artist", "artist_id").alias("ab")).agg(
            F.collect_list(F.col("artist_id").cast("int")).alias("known"))
        users = users.join(pairs, ["id", "ab"], "left")
    users, artists = (side.repartition(tasks, "ub", "ab").groupBy("ub", "ab") for side in (users, artists))
    best = users.cogroup(artists).applyInPandas(
        _best_items(k), "user_id int, artist_id int, score float")
    ranked = best.groupBy("user_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("low"), "artist_id", "score"))), 1, k).alias("best"))
    return ranked.select("user_id", F.posexplode("best").alias("place", "item")).select(
        "user_id", (F.col("place") + 1).cast("int").alias("rank"), "item.artist_id", "item.score")


def fold_in_users(counts: DataFrame, artists: DataFrame, reg: float = ALS_SETTINGS["regParam"], alpha: float = ALS_SETTINGS["alpha"]) -> DataFrame:
    """User factors that fit given artist factors best: ``user_id`` and ``features``.

    ``counts`` has ``user_id``, ``artist_id`` (each pair once) and ``count``; ``artists`` has ``id`` and ``features``.
    A user's factors minimise the implicit-preference loss over all artists, with a confidence of
    ``1 + alpha * count`` and a penalty of ``reg`` for each artist with plays. Users without plays of a
    known artist have no row.

    What the artists that a user has not played add to the equations is the same for all users. The
    rest are sums over the user's rows, combined before the shuffle, so one heavy user is no burden.
    """
    artists = artists.select(F.col("id").alias("artist_id"), F.col("features").cast("array<double>").alias("y"))
    rank = artists.agg(F.coalesce(F.max(F.size("y")), F.lit(0))).first()[0]
    cells = [(i, j) for i in range(rank) for j in range(i, rank)]
    product = lambda i, j: F.col("y")[i] * F.col("y")[j]
    square = lambda sums: [sums[cells.index((min(i, j), max(i, j)))] for i in range(rank) for j in range(rank)]
    common = np.array(square(list(artists.agg(*[F.coalesce(F.sum(product(*c)), F.lit(0.0)).alias(f"c{c}") for c in cells]).first()))).reshape(rank, rank) \
        if rank else np.empty((0, 0))
    played = counts.where("count > 0").join(artists, "artist_id").withColumn("weight", F.lit(float(alpha)) * F.col("count"))
    sums = played.groupBy("user_id").agg(
        F.count("*").alias("n"), F.array(*square([F.sum(F.col("weight") * product(*c)) for c in cells])).cast("array<double>").alias("more"),
        F.array(*[F.sum((F.col("weight") + 1) * F.col("y")[i]) for i in range(rank)]).cast("array<double>").alias("right"))

    def solve(batches):
        for batch in batches:
            if len(batch):
                left = common + np.stack(batch["more"].to_numpy()).reshape(-1, rank, rank) + reg * batch["n"].to_numpy()[:, None, None] * np.eye(rank)
                found = np.linalg.solve(left, np.stack(batch["right"].to_numpy())[:, :, None])[:, :, 0]
                yield pd.DataFrame({"user_id": batch["user_id"], "features": list(found)})

    return sums.mapInPandas(solve, "user_id long, features array<double>")
