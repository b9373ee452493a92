import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from zonelens.llm import packing
from zonelens.llm.packing import WordIds, pack_documents, plan_sequences


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD = ["", None, " \n\t ", "it's DON'T  we’ll", "é ́x  y z\u0085w\x1cq", "<|endoftext|> a<|startoftext|>b <|endof text|>",
       "ΟΔΟΣ ΣΑΣ", "1234 5a6", "x" * 5000, "日本語 テキスト", "a " * 3000, "😀👍🏽 ok", "İstanbul ﬁn", "\x00 a\x0bb\x0cc", "straße ŉa ǆ ªº ĸ café. naïve!! (über) x’s end..."]


def test_ids_equal_those_of_whole_texts(vocabulary):
    whole = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as file:
        words = WordIds(file.read())
    rng = random.Random(5)
    letters = "ŉßéÀ.!&ab'sT é́\n\t<|>1Σ​ \x1f"
    for text in [t or "" for t in ODD] + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(2000)]:
        assert np.frombuffer(words.of(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_words_that_occur_again_are_not_forgotten(vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 3)
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()
    words, learned = packing.word_ids(content), []
    assert words is packing.word_ids(content)
    monkeypatch.setattr(words, "_learn", lambda new, learn=words._learn: learned.extend(new) or learn(new))
    whole = Tokenizer.from_file(vocabulary)
    for n in range(20):
        text = f"lasting number{n} thing{n}."
        assert np.frombuffer(words.of(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert learned.count(b"lasting") == 1


def check_packing(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_round_trip(spark, documents, vocabulary):
    docs = documents(ODD)
    rows = pack_documents(docs.union(docs.where("doc_id = 3")), vocabulary, 2048).collect()
    whole = Tokenizer.from_file(vocabulary)
    want = []
    for i, text in [*enumerate(ODD), (3, ODD[3])]:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        want += [(i, k, at, len(ids[at : at + 2048]), zlib.crc32(np.array(ids[at : at + 2048], "<u4").tobytes())) for k, at in enumerate(range(0, len(ids), 2048))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    total = sum(r.length for r in rows)
    assert check_packing(rows, 2048) <= -(-total // 2048) + 1
    assert pack_documents(docs.limit(0), vocabulary).count() == 0


def test_plans_are_whole_and_tight():
    rng = random.Random(3)
    for capacity, n in ((10, 50), (100, 3000), (2048, 20000)):
        counts = {}
        for _ in range(n):
            length = min(capacity, 1 + int(rng.expovariate(3 / capacity)))
            counts[length] = counts.get(length, 0) + 1
        plan = plan_sequences(counts, capacity)
        fill, seen = {}, dict.fromkeys(counts, 0)
        order = np.lexsort((plan.rank, plan.length))
        for k in order:
            length, rank, each, sequence, offset = (int(x[k]) for x in (plan.length, plan.rank, plan.each, plan.sequence, plan.offset))
            assert rank == seen[length]
            following = [int(plan.rank[j]) for j in order if plan.length[j] == length and plan.rank[j] > rank]
            size = (min(following) if following else counts[length]) - rank
            seen[length] += size
            for j in range(size):
                fill.setdefault(sequence + j // each, []).append((offset + j % each * length, length))
        assert seen == counts
        for places in fill.values():
            ends = [0, *(offset + length for offset, length in sorted(places))]
            assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= capacity
        least = -(-sum(length * m for length, m in counts.items()) // capacity)
        assert len(fill) <= 1.01 * least + 1


def test_two_pieces_replace_the_smallest():
    # greedily 6 + 3 leaves a gap of 1; 3 gives way to 2 + 2, and the rest fills one more sequence
    plan = plan_sequences({6: 1, 3: 1, 2: 2}, 10)
    assert sorted(zip(plan.length.tolist(), plan.sequence.tolist(), plan.offset.tolist())) == [(2, 0, 6), (3, 1, 0), (6, 0, 0)]


def test_the_vocabulary_drops_white_space(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        assert json.load(file)["pre_tokenizer"]["pretokenizers"][0]["behavior"] == "Removed"
