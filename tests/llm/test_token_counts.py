import os
import random
import time

import pytest

from zonelens.llm.token_counts import Merges, count_tokens


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equals_the_tokenizers_library(documents, vocabulary):
    from tokenizers import Tokenizer

    draw = random.Random(2)
    letters = "aaabcdeeet  \n\t'sllé中Ω🤖½٣  \x1c\x85#$.,0123<|>"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 300))) for _ in range(300)]
    texts += [None, "", " ", "a" * 3000, "a<|endoftext|>b  <|endoftext|>", "I'm we'll 'S", "word " * 300_000, "x  y\n\n z " * 50_000]
    rows = {r.doc_id: r for r in count_tokens(documents(texts), vocabulary).collect()}
    library = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(texts):
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), expected, expected > 1024)


def test_repeated_rows_clashing_names_and_empty_table(documents, vocabulary):
    docs = documents([(1, "a b"), (1, "a b"), (None, "a")]).withColumnRenamed("source", "n_tokens")
    assert sorted((r.doc_id or 0, r.n_tokens) for r in count_tokens(docs, vocabulary).collect()) == [(0, 1), (1, 2), (1, 2)]
    assert count_tokens(documents([]), vocabulary).count() == 0


def test_long_runs_of_letters(vocabulary):
    from tokenizers import Tokenizer

    merges, library, rng = Merges.read(vocabulary), Tokenizer.from_file(vocabulary), random.Random(1)
    texts = ["".join(rng.choices(letters, k=n)) for letters in ("a", "ab", "etaoinshr", "éèñab") for n in (2, 3, 700, 9000)]
    want = [len(e.ids) for e in library.encode_batch(texts)]
    assert merges.count([t.encode() for t in texts]).tolist() == want == [merges.count_long(t.encode()) for t in texts]
    text, start = "".join(rng.choices("etaoinshrdlu", k=1_000_000)), time.process_time()
    assert merges.count([text.encode()]).tolist() == [len(library.encode(text).ids)]
    assert time.process_time() - start < 60
