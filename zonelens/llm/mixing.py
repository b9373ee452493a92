"""Order in which documents of several sources are read so that each source keeps its target weight.

A source's documents form blocks of about ``BLOCK_BYTES`` of text.  Its n-th block is released and due when a
steady flow at its weight would begin and finish that block (Pfair windows), and each place in the order
goes to the released block that is due first.  So at every place each source is less than one block away from
its weight.  Weights are whole numbers, so the order repeats, and only one period has to be worked out.
When a source has no blocks left, a new phase shares its places among the others by their weights.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelens.session import stored

BLOCK_BYTES = 1 << 16
GROUP_BYTES = 16 << 20  # text of a source that is put in order together
PERIOD = 1000  # places that default weights are shares of


def period_order(weights: dict[str, int]) -> dict[str, list[int]]:
    """Places of each source within one period of sum(weights) places, earliest deadline first."""
    total = sum(weights.values())
    places: dict[str, list[int]] = {s: [] for s in weights}
    released: list[tuple[int, int, str]] = []
    waiting = [(0, s) for s in weights]
    heapq.heapify(waiting)
    for place in range(total):
        while waiting and waiting[0][0] <= place:
            _, s = heapq.heappop(waiting)
            due = -(-(len(places[s]) + 1) * total // weights[s])
            heapq.heappush(released, (due, -weights[s], s))
        _, _, s = heapq.heappop(released)
        places[s].append(place)
        if len(places[s]) < weights[s]:
            heapq.heappush(waiting, (len(places[s]) * total // weights[s], s))
    return places


def phases(weights: dict[str, int], blocks: dict[str, int]) -> list[tuple[str, int, int, int, int, list[int]]]:
    """Rows (source, first block, next phase's first block, first place, period, places) until all blocks have a place."""
    left, used, start, rows = {s: n for s, n in blocks.items() if n}, dict.fromkeys(blocks, 0), 0, []
    while left:
        active = {s: weights[s] for s in left}
        period, order = sum(active.values()), period_order(active)
        ends = min((n - 1) // active[s] * period + order[s][(n - 1) % active[s]] + 1 for s, n in left.items())
        for s in list(left):
            taken = ends // period * active[s] + int(np.searchsorted(order[s], ends % period))
            if taken:
                rows.append((s, used[s], used[s] + taken, start, period, order[s]))
            used[s] += taken
            left[s] -= taken
            if not left[s]:
                del left[s]
        start += ends
    return rows


def balanced_weights(sizes: dict[str, int]) -> dict[str, int]:
    """Weights by the square root of each source's size, so that large sources don't drown small ones."""
    roots = {s: max(n, 1) ** 0.5 for s, n in sizes.items()}
    return {s: max(1, round(PERIOD * r / sum(roots.values()))) for s, r in roots.items()}


def with_places(docs: DataFrame, weights: dict[str | None, int] | None = None) -> DataFrame:
    """``docs`` with the columns block (of its source, from 0), place (of the block in the order) and offset (bytes before
    it in its source).

    ``weights`` gives each source a positive whole number; without it they are balanced_weights.  Sources not in
    ``weights`` count as 1.  A null source is a source like any other.  Every row gets a place: null and empty texts
    join the block at hand, and a text longer than a block takes the places of all blocks it fills.  The order
    within a source is that of a hash of doc_id.  Columns with those names are replaced.  Sources are listed on the driver, as
    someone has to weigh them.
    """
    key = lambda s: "" if s is None else f"={s}"
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    mark = F.xxhash64("doc_id")
    total = docs.agg(F.sum(size)).first()[0] or 0
    parts = total // GROUP_BYTES + 1
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    tagged = docs.withColumns({"_source": source, "_mark": mark, "_size": size}).withColumn("_part", F.pmod("_mark", F.lit(parts)))
    groups = stored(tagged.groupBy("_source", "_part").agg(F.sum("_size").alias("bytes")), "source-parts")
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(groups.select("_source", "_part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_start")), "source-starts")

    sizes = {r["_source"]: r["bytes"] for r in groups.groupBy("_source").agg(F.sum("bytes").alias("bytes")).collect()}
    given = balanced_weights(sizes) if weights is None else {key(s): w for s, w in weights.items()}
    plan = phases({s: given.get(s, 1) for s in sizes}, {s: (n - 1) // BLOCK_BYTES + 1 for s, n in sizes.items()})
    plan = docs.sparkSession.createDataFrame(plan, "_source string, _from long, _to long, _first long, _period long, _places array<long>")

    own = Window.partitionBy("_source", "_part").orderBy("_mark", "doc_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (tagged.withColumn("_before", F.coalesce(F.sum("_size").over(own), F.lit(0))).join(starts, ["_source", "_part"])
              .withColumn("offset", F.col("_start") + F.col("_before")).withColumn("block", F.floor(F.col("offset") / BLOCK_BYTES)))
    placed = placed.join(F.broadcast(plan), "_source").where("block >= _from and block < _to")
    turn, many = F.col("block") - F.col("_from"), F.size("_places")
    place = F.col("_first") + F.floor(turn / many) * F.col("_period") + F.get("_places", (turn % many).cast("int"))
    return placed.withColumn("place", place).drop("_source", "_mark", "_size", "_part", "_start", "_before", "_from", "_to", "_first", "_period", "_places")
