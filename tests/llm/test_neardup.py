import random
import re

from zonelens.llm.neardup import near_duplicates


def shingles(text, size=5):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w]
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def components(texts):
    """Every pair compared, then the least id of each component."""
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_equals_comparison_of_all_pairs(documents):
    draw = random.Random(3)
    words = [f"w{k}" for k in range(500)]
    texts = []
    for size in (8, 40, 300):
        base = draw.choices(words, k=size)
        passage = draw.choices(words, k=60)
        for share in (0, 0, 0.01, 0.02, 0.03, 0.05, 0.1, 0.3):
            texts.append(" ".join(draw.choice(words) if draw.random() < share else w for w in base))
        texts += [" ".join(passage + draw.choices(words, k=draw.randint(5, 60))) for _ in range(6)]
    texts += ["One two\tthree FOUR", "one two three four", "one", "ONE ", None, "", " \n\t", "É a b c d", "é a b c d", "x " * 5000]
    texts = dict(enumerate(texts))
    assert found(near_duplicates(documents(list(texts.values())))) == components(texts)


def test_long_lists_with_many_components(documents):
    draw = random.Random(5)
    base = [f"w{k}" for k in range(250)]
    edited = lambda share: " ".join(f"v{draw.random()}" if draw.random() < share else w for w in base)
    texts = [edited(draw.choice((0.01, 0.02, 0.03, 0.035, 0.04, 0.05))) for _ in range(400)]
    assert len({x for _, x, _ in components(dict(enumerate(texts))).values()}) > 20
    assert found(near_duplicates(documents(texts))) == components(dict(enumerate(texts)))


def test_a_chain_of_edits_is_one_component(documents):
    words = [f"w{k}" for k in range(400)]
    texts = {}
    for step in range(12):  # neighbours are similar, the ends have nothing in common
        texts[step] = " ".join(words[step * 30 : step * 30 + 400] + [f"v{k}" for k in range(step * 30)])
    assert found(near_duplicates(documents(list(texts.values())))) == components(texts)


def test_repeated_ids_and_empty_table(documents):
    same = documents([(5, "a b c d e f"), (5, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f")])
    assert found(near_duplicates(same.withColumnRenamed("source", "component_id"))) == {3: (2, 3, True), 5: (2, 3, False)}
    assert near_duplicates(documents([])).count() == 0
