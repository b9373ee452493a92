import math
import random

from zonelens.operators.outbreaks import outbreaks


def brute_force(rows, top, widest, longest, weeks):
    cells = {}
    for x, y, w in rows:
        cells[x, y, w] = cells.get((x, y, w), 0) + 1
    n, windows = len(rows), []
    corners = {(x - i, y - j) for x, y, _ in cells for i in range(widest) for j in range(widest)}
    for x, y in corners:
        for k in range(1, widest + 1):
            inside = {key: m for key, m in cells.items() if x <= key[0] < x + k and y <= key[1] < y + k}
            for length in range(1, longest + 1):
                for first in range(1, weeks - length + 2):
                    c = sum(m for key, m in inside.items() if first <= key[2] < first + length)
                    e = sum(inside.values()) * sum(m for key, m in cells.items() if first <= key[2] < first + length) / n
                    if c > e:
                        score = c * math.log(c / e) + ((n - c) * math.log((n - c) / (n - e)) if n > c else 0)
                        windows.append((-round(score, 9), k, length, x, y, first, c, e))
    taken = []
    for w in sorted(windows):
        _, k, length, x, y, first, *_ = w
        if all(x >= a + m or a >= x + k or y >= b + m or b >= y + k or first >= f + d or f >= first + length for _, m, d, a, b, f, *_ in taken):
            taken.append(w)
        if len(taken) == top:
            break
    return taken


def test_windows_match_trying_every_one(spark):
    rng = random.Random(8)
    rows = [(rng.choice([30, 31, 33, -2]), rng.choice([31, 32]), rng.randrange(1, 7)) for _ in range(60)] + [(31, 32, 3)] * 15 + [(33, 31, 5)] * 9
    table = spark.createDataFrame([((x + 0.5) / 64, (y + 0.5) / 64, w) for x, y, w in rows] + [(None, 0.5, 1), (0.5, 0.5, -3), (0.5, 0.5, None)], "acci_y double, acci_x double, week_index int")
    found = [(r.cells_wide, r.weeks, r.cell_x, r.cell_y, r.first_week, r.incidents) for r in outbreaks(table, 6, 3, 2, last_week=6).orderBy("rank").collect()]
    want = [w[1:7] for w in brute_force(rows, 6, 3, 2, 6)]
    assert found == want and found[0][2:] == (31, 32, 3, want[0][5])


def test_fewer_windows_than_asked(spark):
    schema = "acci_y double, acci_x double, week_index int"
    assert outbreaks(spark.createDataFrame([], schema)).count() == 0
    assert outbreaks(spark.createDataFrame([(0.1, 0.1, 1)] * 3, schema)).count() == 0  # all incidents are where they are expected
