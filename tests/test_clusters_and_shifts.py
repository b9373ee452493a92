import itertools
import math
import random

import numpy as np

from geo import features, points, square
from zonelens.operators import neighbours, shifts


def test_zone_clusters(spark):
    # three squares in a row, one that touches the third in a corner, one that overlaps the first's border line, one repeated, one far away
    zones = [("A", None, "Polygon", [square(0, 0, 1, 1)]), ("B", None, "Polygon", [square(1, 0, 2, 1)]), ("C", None, "Polygon", [square(2, 0, 3, 1)]),
             ("D", None, "Polygon", [square(3, 1, 4, 2)]), (None, None, "Polygon", [square(0.25, 1, 0.75, 2)]), ("B2", None, "Polygon", [square(1, 0, 2, 1)]),
             ("F", None, "Polygon", [square(9, 9, 10, 10)]), ("G", None, None, None)]
    spots = [(0.5, 0.5)] * 9 + [(1.5, 0.5)] * 6 + [(2.5, 0.5)] * 1 + [(3.5, 1.5)] * 2 + [(0.5, 1.5)] * 6 + [(1.0, 0.5), (None, 1.0)]
    found = {r.feature_pos: r for r in neighbours.zone_clusters(points(spark, spots), features(spark, zones)).collect()}
    counts, around = {0: 9, 1: 6, 2: 1, 3: 2, 4: 6, 6: 0}, {0: [1, 4], 1: [0, 2], 2: [1], 3: [], 4: [0], 6: []}
    mean, variance = np.mean(list(counts.values())), np.var(list(counts.values()))
    assert {k: (r.community, r.incident_count, r.neighbours) for k, r in found.items()} == {
        k: (zones[k][0], n, len(around[k])) for k, n in counts.items()}
    for k, near in around.items():
        row = found[k]
        if not near:
            assert (row.local_i, row.pattern, row.p_value) == (None, None, None)
            continue
        n = np.mean([counts[j] for j in near])
        draws = [np.mean(c) for c in itertools.combinations([v for j, v in counts.items() if j != k], len(near))]
        chance = min(np.mean([d >= n for d in draws]), np.mean([d <= n for d in draws]))
        assert math.isclose(row.local_i, (counts[k] - mean) * (n - mean) / variance) and abs(row.p_value - chance) < 0.02
    assert found[0].pattern == "high-high" and found[2].pattern == "low-high"
    alike = neighbours.zone_clusters(points(spark, []), features(spark, zones[:2])).collect()
    assert [(r.neighbours, r.local_i, r.pattern, r.p_value) for r in alike] == [(1, None, None, None)] * 2


def test_random_subsets_are_even():
    for n, k in ((5, 2), (5, 4)):
        drawn = np.sort(neighbours.random_subsets(np.random.default_rng(1), n, k, 20_000), axis=1)
        _, times = np.unique(drawn, axis=0, return_counts=True)
        assert len(times) == math.comb(n, k) and abs(times / 20_000 - 1 / len(times)).max() < 0.02


def division(counts, totals, shortest=4):
    """The best division by trying every one."""
    m, found = len(counts), []
    for n in range(0, m // shortest + 1):
        for cuts in itertools.combinations(range(1, m), n):
            ends = [0, *cuts, m]
            if n and min(b - a for a, b in zip(ends, ends[1:])) < shortest:
                continue
            sums = [(sum(counts[a:b]), sum(totals[a:b])) for a, b in zip(ends, ends[1:])]
            found.append((-round(sum(s * math.log(s / e) for s, e in sums if s) - 2 * n * math.log(m), 7), n, cuts))
    return [0, *min(found)[2]]


def test_runs_match_trying_every_division():
    rng = random.Random(2)
    for case in range(60):
        m = rng.choice([1, 3, 7, 8, 9, 13, 16])
        totals = [rng.randrange(40, 90) for _ in range(m)]
        level = [rng.choice([0, 0.1, 0.4]) if i % 5 == 0 else None for i in range(m)]
        counts = []
        for i in range(m):
            level[i] = level[i - 1] if level[i] is None else level[i]
            counts.append(sum(rng.random() < level[i] for _ in range(totals[i])))
        assert shifts.best_runs(np.array(counts), np.array(totals)) == division(counts, totals), case
    assert shifts.best_runs(np.zeros(20, int), np.full(20, 5)) == [0]


def test_gaps_are_no_shifts(spark):
    rows = []
    for week in range(1, 31):
        gap = 11 <= week <= 15
        rows += [("steady", week, 0 if gap else 30), ("grows", week, 0 if gap else 5 if week < 21 else 40), (None, week, 0 if gap else 40)]
    found = shifts.level_shifts(spark.createDataFrame(rows, "community string, week_index int, accident_count long"))
    runs = sorted(((r.community or "", r.first_week, r.last_week, r.incidents) for r in found.collect()))
    assert [r for r in runs if r[0] == "grows"] == [("grows", 1, 20, 75), ("grows", 21, 30, 400)]
    assert all(a != 16 for _, a, *_ in runs)
    change = found.where("community = 'grows' and change is not null").first().change
    assert math.isclose(change, (400 / 1100) / (75 / 1125) - 1)
    assert shifts.level_shifts(spark.createDataFrame([("A", 1, 0)], "community string, week_index int, accident_count long")).count() == 0
