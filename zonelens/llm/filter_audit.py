"""What each of several document filters removes, in every order of applying them.

A filter that runs early removes documents that later ones would have caught as well.  The number of documents that
each coalition of filters removes is tabulated once; every order's steps are differences of it.  Each filter's fair share
(its Shapley value) is the exact solution of the weighted least-squares fit of an additive model to the same table.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.functions.lambdas import let

SPACE = r"[\x20\x09-\x0D]+"


def text_faults(text: Column) -> dict[str, Column]:
    """Failure conditions on one text: short, repetitive, shouting, and with signs of markup or prices."""
    words = F.array_remove(F.split(text, SPACE), "")
    counts = let(words, lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    return {
        "A": counts["all"] < 100,
        "B": 100 * counts["distinct"] < 80 * counts["all"],
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def fair_shares(n: int) -> list[list[int]]:
    """Integer weights of the 2**n coalitions' removals that add up to n! times each filter's Shapley value.

    The shares minimise the squared errors of the additive model over all proper coalitions, weighted by the Shapley
    kernel, under the constraint that they add up to what all filters remove together.  The normal equations with the
    constraint's multiplier are solved in rationals, for each coalition's removal as the only one on the right-hand side.
    """
    everyone = 2**n - 1
    rows = [[Fraction(0)] * (n + 1 + 2**n) for _ in range(n + 1)]
    for s in range(1, everyone):
        members = [i for i in range(n) if s >> i & 1]
        weight = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            rows[i][n + 1 + s] += weight
            for j in members:
                rows[i][j] += weight
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + everyone] = Fraction(1)
    for k in range(n + 1):
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(n + 1):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k])]
    return [[int(x * factorial(n)) for x in row[n + 1:]] for row in rows[:n]]


def failure_counts(docs: DataFrame, labels: DataFrame, part: Column, faults: dict[str, Column]) -> DataFrame:
    """Documents per part and set of failed conditions: part, failed (bit i for condition i), n, good, toxic.

    The last bit marks copies: texts that a smaller doc_id has too.  Equal texts fail the same conditions, so only digests
    and counts are grouped, and one text that fills a third of the table is counted before it is shuffled.
    """
    bits = [F.when(fault, F.lit(2**i)).otherwise(F.lit(0)) for i, fault in enumerate(faults.values())]
    judged = docs.select("doc_id", part.alias("part"), sum(bits, F.lit(0)).alias("failed"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    known = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(c) == 1, F.lit(False))).cast("int").alias(c) for c in ("quality", "toxic")))
    kinds = ["part", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("quality", "toxic"))]
    alike = judged.join(known, "doc_id", "left").groupBy("digest", "failed", *kinds).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    kind = F.struct("first", "part", "quality", "toxic", "n")
    texts = alike.groupBy("digest", "failed").agg(F.min(kind).alias("original"), F.collect_list(kind).alias("kinds"))
    copy = 2 ** len(bits)
    split = F.transform("kinds", lambda k: F.struct(
        k["part"].alias("part"), k["quality"].alias("quality"), k["toxic"].alias("toxic"),
        (k["n"] - (k == F.col("original")).cast("int")).alias("copies"), (k == F.col("original")).cast("int").alias("originals")))
    each = texts.select("failed", F.explode(split).alias("k")).select("failed", "k.*")
    each = each.groupBy("part", "failed", "quality", "toxic").agg(F.sum("copies").alias("copies"), F.sum("originals").alias("originals"))
    sides = F.explode(F.array(F.struct(F.col("failed"), F.col("originals").alias("n")), F.struct((F.col("failed") + copy).alias("failed"), F.col("copies").alias("n"))))
    return each.select("part", "quality", "toxic", sides.alias("side")).groupBy("part", "side.failed").agg(
        F.sum("side.n").alias("n"), F.sum(F.col("side.n") * F.col("quality")).alias("good"), F.sum(F.col("side.n") * F.col("toxic")).alias("toxic"))


def order_effects(counts: DataFrame, names: str) -> DataFrame:
    """Every step of every order of the filters, from counts per part and set of failed filters (see ``failure_counts``).

    ``names`` gives each filter one letter.  The result has parts x n! x n rows.
    """
    n = len(names)
    coalition = F.explode(F.sequence(F.lit(0), F.lit(2**n - 1)))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    removals = counts.select("*", coalition.alias("coalition")).groupBy("part", "coalition").agg(
        *(F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ("n", "good", "toxic")), F.sum("n").alias("total"))
    tables = removals.groupBy("part").agg(F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("coalition", "n", "good", "toxic"))).alias("removed"))
    shares = F.array(*(sum((F.lit(w) * F.col("removed")[s]["n"] for s, w in enumerate(weights) if w), F.lit(0)) for weights in fair_shares(n)))
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(F.struct(F.lit("".join(names[j] for j in order)).alias("filter_order"), F.lit(step).alias("step"), F.lit(i).alias("i"), F.lit(1 << i).alias("own"), F.lit(before).alias("before")))
            before |= 1 << i
    each = tables.select("part", "total", "removed", shares.alias("shares"), F.explode(F.array(*steps)).alias("s")).select("*", "s.*")
    own, removed, everyone = F.col("own"), F.col("removed"), F.lit(2**n - 1)
    after, before = removed[F.col("before") + own], removed[F.col("before")]
    here = after["n"] - before["n"]
    return each.select(
        "part", "filter_order", "step", (F.col("total") - after["n"]).alias("kept"), here.alias("removed"),
        (removed[own]["n"] - here).alias("redundant"), (removed[everyone]["n"] - removed[everyone - own]["n"]).alias("unique_fails"),
        (after["good"] - before["good"]).alias("good_lost"), (after["toxic"] - before["toxic"]).alias("toxic_lost"), F.col("shares")[F.col("i")].alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the text filters A to D of ``text_faults`` and E, which removes copies of smaller doc_ids, per language.

    Returns part (the language; null gives an empty string), filter_order, step, and the long counts kept, removed, redundant,
    unique_fails, good_lost, toxic_lost and shapley (the filter's removals summed over all orders).  Null texts count
    as empty.  Of repeated rows of one document all but one count as copies.  Only doc_id, text and lang are read.
    Repeated labels of a document count once, as good or toxic if any of them says so.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    faults = text_faults(text)
    return order_effects(failure_counts(docs, labels, F.coalesce("lang", F.lit("")), faults), "".join(faults) + "E")
