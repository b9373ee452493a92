"""Near-duplicate documents through an inverted join on the coordinates of their MinHash signatures.

The steps are:

1. Each document becomes its set of word shingles.  Its signature has one coordinate for each of
   ``COORDINATES`` equal ranges of the hash space: the least shingle hash in that range.  Documents with
   equal sets form a class, and only one document of a class goes on.
2. Documents are posted under every coordinate-value pair.  A similar pair collides in a known least
   number of coordinates, so a document with fewer shared coordinates has no partner.
3. For those left, the full sets are posted too.  A document with too many shingles that nobody
   else has can't reach the similarity with any partner.
4. Collisions are counted over each document's rarest coordinates only (two documents with enough
   collisions in all share one of them).  Each posting list first offers one hub, the member with the fewest
   shingles of its own, so a list gives as many pairs as it has members, and never all its pairs.
   Pairs above the match threshold are confirmed on the full sets.
5. Posting lists whose members all belong to one component by then are skipped.  Short ones of the others give
   the pairs between their components; the members of long ones are compared in blocks, without a row for each pair.

The estimate in steps 2 and 4 misses a pair of exactly the threshold similarity with a chance below 1e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelens.llm.words import mixed, shingles_of, slices, words_of
from zonelens.operators.components import connected_components
from zonelens.session import stored

COORDINATES = 128
SLACK = 5.6  # standard deviations below the expected number of collisions
SHORT_LIST = 50  # members up to which a posting list is turned into pairs
BLOCK = 256  # documents of a longer list that are compared at once
SKETCH = "doc_id long, n_shingles long, class_a long, class_b long, signature array<long>"


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    code, first = shingles_of(words_of(texts), size)
    for start, end in zip(first[:-1], first[1:]):
        yield np.unique(code[start:end])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def sketches(docs: DataFrame, size: int = 5) -> DataFrame:
    """Set size, set fingerprint (two hashes) and signature of every document."""
    ranges = np.arange(COORDINATES, dtype=np.uint64) * np.uint64((1 << 64) // COORDINATES)

    def sketch(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            count, one, two, signature = [], [], [], []
            for codes in _sets(batch.column(1), size):
                at = np.append(np.searchsorted(codes, ranges), len(codes))
                count.append(len(codes))
                one.append(codes.sum(dtype=np.uint64))
                two.append(mixed(codes).sum(dtype=np.uint64))
                signature.append(codes[at[:-1][at[1:] > at[:-1]]])
            prints = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (one, two)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), *prints, _lists(signature)],
                ["doc_id", "n_shingles", "class_a", "class_b", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, SKETCH)


def shingle_sets(docs: DataFrame, size: int = 5) -> DataFrame:
    """Every document's full shingle set as an array of hashes."""

    def collect(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(list(_sets(batch.column(1), size)))], ["doc_id", "codes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect, "doc_id long, codes array<long>")


def _least_matches(coordinates: Column, percent: int) -> Column:
    """Collisions that a pair at the threshold reaches, given the larger number of coordinates."""
    share = percent / 100
    return F.greatest(F.lit(1), F.ceil(coordinates * share - SLACK * F.sqrt(coordinates * (share * (1 - share)))))


def _shared(items: DataFrame) -> DataFrame:
    """Rows (doc_id, item, ...) whose item occurs in more than one row, with its number of rows."""
    return items.join(items.groupBy("item").agg(F.count("*").alias("holders")).where("holders > 1"), "item")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) above the match threshold whose full sets reach the similarity."""
    sides = [sets.select(F.col("doc_id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("signature", "codes"))) for x in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    matches = F.size(F.array_intersect("signature_a", "signature_b"))
    least = _least_matches(F.greatest(F.size("signature_a"), F.size("signature_b")), percent)
    common = F.size(F.array_intersect("codes_a", "codes_b"))
    union = F.size("codes_a") + F.size("codes_b") - F.col("common")
    return (both.where(matches >= least).withColumn("common", common)
            .where(F.lit(100) * F.col("common") >= F.lit(percent) * union).select("a", "b"))


def similar_links(docs: DataFrame, singles: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect what is similar among ``singles``, one sketch for each distinct set."""
    width = F.size("signature")
    posted = singles.select("doc_id", width.alias("width"), F.explode("signature").alias("item"))
    suspects = (_shared(posted).groupBy("doc_id").agg(F.count("*").alias("hits"), F.first("width").alias("width"))
                .where(F.col("hits") >= _least_matches(F.col("width"), percent)).select("doc_id"))
    suspects = stored(singles.join(suspects, "doc_id", "left_semi").select("doc_id", "signature"), "suspects")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(suspects.select("doc_id"), "doc_id", "left_semi")
    sets = stored(shingle_sets(texts, size), "sets")
    known = (_shared(sets.select("doc_id", F.size("codes").alias("total"), F.explode("codes").alias("item")))
             .groupBy("doc_id").agg(F.count("*").alias("known"), F.first("total").alias("total"))
             .where(F.lit(100) * F.col("known") >= F.lit(percent) * F.col("total")))
    sets = stored(suspects.join(sets, "doc_id").join(known, "doc_id"), "sets")

    own = Window.partitionBy("doc_id")
    place = F.row_number().over(own.orderBy("holders", "item"))
    coordinates = _shared(sets.select("doc_id", "known", "total", width.alias("width"), F.explode("signature").alias("item")))
    lone = F.col("width") - F.count("*").over(own)
    prefix = F.col("width") - _least_matches(F.col("width"), percent) + 1
    postings = stored(coordinates.withColumns({"place": place, "lone": lone}).where(F.col("place") + F.col("lone") <= prefix)
                      .select("item", "doc_id", "known", "total"), "postings")

    hubs = postings.groupBy("item").agg(F.min(F.struct(F.col("total") - F.col("known"), "doc_id")).alias("hub"))
    offers = postings.join(hubs, "item").where("doc_id != hub.doc_id").groupBy("doc_id", F.col("hub.doc_id").alias("hub")).count()
    best = offers.groupBy("doc_id").agg(F.max_by("hub", F.struct("count", "hub")).alias("b"))
    links = stored(_confirmed(best.withColumnRenamed("doc_id", "a"), sets, percent), "hub-links")

    groups = connected_components(links)
    placed = postings.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "item", "doc_id", "known", "total", F.coalesce("component", "doc_id").alias("component"))
    lists = placed.groupBy("item").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("total").alias("shortest"),
        F.count("*").alias("members"), F.min("doc_id").alias("hub")).where("low != high")
    # at most `known` shingles of a document are common, so no partner may be longer than that allows
    seekers = stored(placed.join(lists, "item").where(
        F.lit(100 + percent) * F.col("known") >= F.lit(percent) * (F.col("total") + F.col("shortest"))), "open-postings")
    left, right = (seekers.where(F.col("members") <= SHORT_LIST)
                   .select("item", F.col("doc_id").alias(x), F.col("component").alias(f"component_{x}")) for x in "ab")
    rest = left.join(right, "item").where("component_a < component_b").select("a", "b").distinct()
    long_lists = seekers.where(F.col("members") > SHORT_LIST)
    return links.union(_confirmed(rest, sets, percent)).union(_links_in_blocks(long_lists, sets, percent))


def _links_in_blocks(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components that meet in long posting lists.

    The documents that such lists connect form a family.  A family is cut into blocks of about BLOCK
    documents, each of one large component or of several small ones, and blocks are compared with each other
    inside tasks.  Blocks of the same component are skipped.  Pairs are formed from the blocks' ids first and
    dealt out by these, so that a large family's comparisons are spread over all tasks.
    """
    members = postings.groupBy("doc_id").agg(F.first("component").alias("component"), F.first("known").alias("known"))
    families = connected_components(postings.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    placed = stored(members.join(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "doc_id"), "families")
    sizes = placed.groupBy("family", "component").agg(F.count("*").alias("size"))
    small = sizes.where(F.col("size") <= BLOCK // 2).groupBy("family").agg(F.sum("size").alias("small"))
    parts = lambda n: F.ceil(F.col(n) / BLOCK)
    block = F.when(F.col("size") > BLOCK // 2, F.struct("component", F.pmod(F.xxhash64("doc_id"), parts("size")).alias("part"))).otherwise(
        F.struct(F.lit(None).cast("long").alias("component"), F.pmod(F.xxhash64("component"), parts("small")).alias("part")))
    rows = (placed.join(sizes, ["family", "component"]).join(small, "family", "left").withColumn("block", block)
            .join(sets.select("doc_id", "signature", "codes"), "doc_id"))
    lists = {"docs": "doc_id", "components": "component", "known": "known", "widths": F.size("signature"), "lengths": F.size("codes")}
    blocks = stored(rows.groupBy("family", "block").agg(
        F.min("doc_id").alias("id"), *(F.collect_list(c).alias(n) for n, c in lists.items()),
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("signature", "codes"))), "blocks")
    left, right = (blocks.select("family", F.col("block").alias(f"block_{x}"), F.col("id").alias(f"id_{x}")) for x in "ab")
    pairs = left.join(right, "family").where("block_a < block_b or (block_a = block_b and block_a.component is null)").where(
        "block_a.component is null or block_b.component is null or block_a.component != block_b.component").select("id_a", "id_b")
    for x in "ab":
        pairs = pairs.join(blocks.drop("family", "block").select(*(F.col(c).alias(f"{c}_{x}") for c in blocks.columns[2:])), f"id_{x}")
    names = [*lists, "signature", "codes"]

    def compare(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                sides = [{n: batch.column(f"{n}_{x}")[row].values.to_numpy(zero_copy_only=False) for n in names} for x in "ab"]
                found = _links_between(*sides, percent)
                yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return pairs.select(*(f"{n}_{x}" for x in "ab" for n in names)).mapInArrow(compare, "a long, b long")


def _links_between(one: dict, two: dict, percent: int) -> list[tuple[int, int]]:
    """Links between documents of two blocks: one for each document and component it is linked to."""
    grids = []
    for side in (one, two):
        values = side["signature"].view(np.uint64)
        grid = np.zeros((len(side["docs"]), COORDINATES), np.uint64)
        grid[np.repeat(np.arange(len(grid)), side["widths"]), values // np.uint64((1 << 64) // COORDINATES)] = values
        grids.append(grid)
    starts = [np.concatenate([[0], np.cumsum(side["lengths"])]) for side in (one, two)]
    share, links = percent / 100, []
    for i, own in enumerate(grids[0]):
        width = np.maximum(one["widths"][i], two["widths"])
        least = np.maximum(1, np.ceil(width * share - SLACK * np.sqrt(width * (share * (1 - share)))))
        both = one["lengths"][i] + two["lengths"]
        able = (100 + percent) * np.minimum(one["known"][i], two["known"]) >= percent * both
        near = (((grids[1] == own) & (own != 0)).sum(axis=1) >= least) & able & (two["components"] != one["components"][i])
        codes, linked = one["codes"][starts[0][i] : starts[0][i + 1]], set()
        for j in np.flatnonzero(near).tolist():
            if two["components"][j] not in linked:
                common = len(np.intersect1d(codes, two["codes"][starts[1][j] : starts[1][j + 1]], assume_unique=True))
                if 100 * common >= percent * (both[j] - common):
                    linked.add(two["components"][j])
                    links.append((int(one["docs"][i]), int(two["docs"][j])))
    return links


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Each document's component of near-duplicates.

    Two documents are linked when their sets of ``size``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100.  Returns doc_id, n_shingles, component_id (the least doc_id reachable through
    links) and kept (true for that one document).  Only doc_id and text are read; further columns are
    left out.  A text with fewer words is one shingle; null, empty and blank texts have none and stay alone.
    Rows with a null doc_id are left out; repeated rows of one doc_id count once.
    """
    sketch = stored(sketches(docs.where("doc_id is not null"), size), "sketches")
    filled = sketch.where("n_shingles > 0")
    # stored, so that adaptive execution may split the join of a text with very many copies
    classes = stored(filled.groupBy("class_a", "class_b", "n_shingles").agg(F.min("doc_id").alias("single")), "classes")
    copies = stored(filled.select("doc_id", "class_a", "class_b", "n_shingles").join(classes, ["class_a", "class_b", "n_shingles"])
                    .groupBy("doc_id").agg(F.min("single").alias("single")), "copies")
    singles = filled.join(copies.where("doc_id = single"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    groups = connected_components(similar_links(docs, singles, size, percent))
    component = copies.join(groups, F.col("single") == F.col("node"), "left").select(
        F.col("doc_id").alias("member"), F.coalesce("component", "single").alias("component_id"))
    return (sketch.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
            .join(component, F.col("doc_id") == F.col("member"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
