from itertools import permutations

import re

from zonelens.llm.filter_audit import audit_filters, fair_shares

GOOD = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    GOOD, GOOD, "short text", "", None, "\t\n ", GOOD + " 100%", "same " * 150, "SHOUTING " * 3 + GOOD.upper(), GOOD + " 100%", "short text",
    " ".join(f"w{i}" for i in range(100)), " ".join(["a", *(f"w{i}" for i in range(98))]), " ".join(f"w{i % 80}" for i in range(100)),
    "Ünï | cödé", "same " * 150, "x" * 200_000, "A" + "b" * 9, "AB" + "c" * 8, "word word",
]
LANGS = ["en", "en", "fr", None, "", "en", "fr", "en", "en", "en", "en", "fr", "fr", "fr", None, "fr", "en", "en", "en", "en"]


def brute_force(rows, labels):
    """Apply every order of the filters to the rows, one after another."""
    texts = {i: t or "" for i, t, _ in rows}
    fails = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {name for name, bad in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": any(j < i and t == text for j, t in texts.items())}.items() if bad}
    found, shares = {}, {}
    for part in {lang or "" for *_, lang in rows}:
        ids = {i for i, _, lang in rows if (lang or "") == part}
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                out = {i for i in left if name in fails[i]}
                left -= out
                shares[part, name] = shares.get((part, name), 0) + len(out)
                found[part, "".join(order), step] = [
                    len(left), len(out), sum(name in fails[i] for i in ids) - len(out), sum(fails[i] == {name} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in out), sum(labels.get(i, (0, 0))[1] == 1 for i in out)]
    return {(p, o, s, *counts, shares[p, o[s - 1]]) for (p, o, s), counts in found.items()}


def test_every_order_matches_applying_the_filters(spark, documents):
    labels = {0: (1, 0), 1: (1, None), 2: (0, 1), 6: (1, 1), 7: (None, 1), 9: (0, 0), 10: (1, 0)}
    table = spark.createDataFrame([(i, q, t, "x") for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int, lang string")
    found = [tuple(r) for r in audit_filters(documents(TEXTS, lang=LANGS), table).collect()]
    want = brute_force(list(zip(range(len(TEXTS)), TEXTS, LANGS)), labels)
    assert len(found) == len(want) == 3 * 600 and set(found) == want


def test_repeated_rows_and_empty_tables(spark, documents):
    docs, labels = documents([GOOD, "b"], lang=["en", "en"]), spark.createDataFrame([(0, 1, 0), (0, 1, 0)], "doc_id long, quality int, toxic int")
    rows = audit_filters(docs.union(docs), labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed, r.good_lost) for r in rows] == [(2, 2, 1)]
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_shares_of_two_filters():
    # removals of {}, {0}, {1}, {0, 1}: each filter's share is the mean of its two marginal removals
    assert fair_shares(2) == [[0, 1, -1, 1], [0, -1, 1, 1]]
