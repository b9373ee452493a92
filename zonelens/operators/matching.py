"""Matching records that have no common key: misspelt zone names, and incidents reported under two ids."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelens.functions.text import name_key, normalize_key
from zonelens.operators.nearby import MINUTE, close_pairs, timed_points
from zonelens.session import stored


def one_to_one(pairs: DataFrame, left: str, right: str, *order: str) -> DataFrame:
    """Take pairs in ``order`` (a total one), skipping those whose left or right side is taken already.

    A pair that comes first on both of its sides is taken whatever happens elsewhere, so all of these are taken at once, and
    the pairs that they leave are looked at again.  Each time the pairs are dealt out by one side, the other and the first again,
    which tells both the pairs to take and those to leave out.
    """
    by_left, by_right, place = Window.partitionBy(left), Window.partitionBy(right), F.struct(*order)
    rest, taken = pairs, []
    while not taken or not rest.isEmpty():
        seen = rest.repartition(right).withColumn("_best", place == F.min(place).over(by_right))
        seen = seen.repartition(left).withColumn("_best", F.col("_best") & (place == F.min(place).over(by_left)))
        seen = seen.withColumn("_gone", F.max("_best").over(by_left)).repartition(right)
        seen = stored(seen.withColumn("_gone", F.col("_gone") | F.max("_best").over(by_right)), "pairs")
        taken.append(seen.where("_best").select(*pairs.columns))
        rest = seen.where("not _gone").select(*pairs.columns)
    return reduce(DataFrame.union, taken)


def _parts(text: Column, length: Column, count: int) -> Column:
    """A text of the given length cut into ``count`` parts: structs of length, part and piece."""
    cuts = [F.floor(length * i / count).cast("int") for i in range(count + 1)]
    return F.array(*(F.struct(length.alias("length"), F.lit(i).alias("part"), F.substring(text, cuts[i] + 1, cuts[i + 1] - cuts[i]).alias("piece")) for i in range(count)))


def similar_texts(a: DataFrame, b: DataFrame, most: int = 2) -> DataFrame:
    """Pairs of texts (a, b) at an edit distance of at most ``most``, from two frames with one column of distinct texts each.

    If b is cut into ``most`` + 1 parts, one of them is in a unchanged, moved by ``most`` places at the farthest.  An index of
    these parts gives the pairs to measure.
    """
    a, b = a.toDF("a").where("a is not null"), b.toDF("b").where("b is not null")
    index = b.select("b", F.explode(_parts(F.col("b"), F.length("b"), most + 1)).alias("key"))
    length = F.explode(F.sequence(F.greatest(F.lit(0), F.length("a") - most), F.length("a") + most))
    places = a.select("a", length.alias("length")).select("a", "length", F.explode(F.sequence(F.lit(0), F.lit(most))).alias("part"))
    begin, end = (F.floor(F.col("length") * (F.col("part") + i) / (most + 1)).cast("int") for i in (0, 1))
    at = F.explode(F.sequence(F.greatest(F.lit(0), begin - most), F.greatest(F.lit(0), begin + most)))
    keys = places.select("*", at.alias("at"), (end - begin).alias("size")).where(F.col("at") + F.col("size") <= F.length("a"))
    asked = keys.select("a", F.struct("length", "part", F.substring("a", F.col("at") + 1, F.col("size")).alias("piece")).alias("key")).distinct()
    return asked.join(index, "key").select("a", "b").distinct().withColumn("distance", F.levenshtein("a", "b", most)).where("distance >= 0")


def name_suggestions(names: DataFrame, features: DataFrame) -> DataFrame:
    """For each name that no zone has, the zone that was probably meant: name, zone_name and distance.

    Names are compared without surrounding white space and in upper case.  Zones whose name occurs are not suggested, and no zone
    is suggested twice: closer pairs come first, then alphabetical order decides.  Without a zone at distance 1 or 2
    the last two columns are null.
    """
    given = names.select(normalize_key("name").alias("name")).where("name is not null").distinct()
    zones = features.select(normalize_key(F.try_element_at("properties", F.lit("CNAME_E"))).alias("zone_name")).where("zone_name != ''").distinct()
    unmatched = stored(given.join(zones, F.col("name") == F.col("zone_name"), "left_anti"), "names")
    free = zones.join(given, F.col("name") == F.col("zone_name"), "left_anti")
    pairs = similar_texts(unmatched, free).where("distance > 0").toDF("name", "zone_name", "distance")
    return unmatched.join(one_to_one(pairs, "name", "zone_name", "distance", "name", "zone_name"), "name", "left")


NEAR = 1 / 1024  # degrees between two reports of one incident at most
APART = 15  # minutes between them at most
RINGS, STEPS = 4, 10  # levels of distance and of time difference


def _chance_levels(reports: DataFrame, column: str) -> float:
    """The chance that two reports agree in a column."""
    counts = reports.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").cast("double").alias("n"))
    squares, total = counts.agg(F.sum(F.col("n") * F.col("n")), F.sum("n")).first()
    return min(0.99, max(1e-6, squares / total**2)) if total else 0.5


def learned_weights(patterns: np.ndarray, times: np.ndarray, chance: list[np.ndarray], rounds: int = 200) -> np.ndarray:
    """Match probability of each agreement pattern, learned by expectation-maximisation without known pairs.

    ``patterns`` has a level per field (-1: missing), ``times`` the number of pairs with that pattern, and ``chance`` each field's
    levels among pairs of different incidents, which are known beforehand.  Learned are the same for true pairs and their share.
    """
    share, true = 0.5, [np.linspace(2, 1, len(c)) / np.linspace(2, 1, len(c)).sum() for c in chance]
    levels = [(patterns[:, f], patterns[:, f] >= 0) for f in range(patterns.shape[1])]
    for _ in range(rounds):
        odds = np.full(len(patterns), np.log(share) - np.log1p(-share))
        for (level, known), m, u in zip(levels, true, chance):
            odds += np.where(known, np.log(m[level]) - np.log(u[level]), 0)
        probability = 1 / (1 + np.exp(-odds))
        weight = probability * times
        share = min(1 - 1e-6, max(1e-6, weight.sum() / times.sum()))
        true = [(np.bincount(level[known], weight[known], len(u)) + 0.01) / (weight[known].sum() + 0.01 * len(u)) for (level, known), u in zip(levels, chance)]
    return probability


def linked_reports(reports: DataFrame, others: DataFrame) -> DataFrame:
    """Reports of two agencies about one incident: acci_id, other_id and match_probability; each id is linked at most once.

    Both frames have the columns of delivered reports with one row per id.  Pairs close in place and time are compared by distance, time
    difference, name and category.  By chance, pairs spread evenly over place and time and agree in name and category as
    often as any two reports; how true pairs look is learned from the pairs.  Reports without a readable time or a
    coordinate are not linked.
    """
    sides = []
    for side in (reports, others):
        sides.append(stored(timed_points(side).select(F.col("acci_id").alias("id"), F.col("acci_y").alias("lon"), F.col("acci_x").alias("lat"), "at",
                                                      name_key("acci_name").alias("name"), "category"), "reports"))
    close = close_pairs(sides[1], sides[0], NEAR, APART * MINUTE, APART * MINUTE)
    step = F.least(F.floor((F.col("other_at") - F.col("at") + APART * MINUTE) * STEPS / (2 * APART * MINUTE)), F.lit(STEPS - 1))
    ring = F.least(F.floor(F.col("distance_deg") * RINGS / NEAR), F.lit(RINGS - 1))
    same = [F.coalesce((F.col(c) != F.col(f"other_{c}")).cast("int"), F.lit(-1)) for c in ("name", "category")]
    fields = ["place", "time", "name", "category"]
    pairs = stored(close.select(F.col("other_id").alias("acci_id"), F.col("id").alias("other_id"), "distance_deg",
                                *(c.cast("int").alias(f) for c, f in zip((ring, step, *same), fields))), "close-reports")
    seen = pairs.groupBy(*fields).agg(F.count("*").alias("n")).collect()  # at most RINGS x STEPS x 9 patterns
    if not seen:
        return pairs.select("acci_id", "other_id", F.lit(None).cast("double").alias("match_probability"))
    patterns = np.array([r[:4] for r in seen])
    chance = [np.arange(1, 2 * RINGS, 2) / RINGS**2, np.full(STEPS, 1 / STEPS)]
    chance += [np.array([agree, 1 - agree]) for agree in (_chance_levels(sides[0], c) for c in ("name", "category"))]
    weights = learned_weights(patterns, np.array([r.n for r in seen], float), chance)
    table = pairs.sparkSession.createDataFrame(
        [(*map(int, p), float(w)) for p, w in zip(patterns, weights)], ", ".join(f"{f} int" for f in fields) + ", match_probability double")
    likely = pairs.join(F.broadcast(table), fields).where("match_probability >= 0.5").select(
        "acci_id", "other_id", "distance_deg", "match_probability", (1 - F.col("match_probability")).alias("_doubt"))
    links = one_to_one(likely, "acci_id", "other_id", "_doubt", "distance_deg", "acci_id", "other_id")
    return links.select("acci_id", "other_id", "match_probability")
