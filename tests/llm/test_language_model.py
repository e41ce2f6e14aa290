import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sifter.llm.language_model import Tokens, discounts, how_often, score_texts, text_perplexity

RNG = random.Random(4)
WORDS = [f"w{i}" for i in range(40)] + ["É", "é", "The", "the"]


def text(n):
    out = []
    for _ in range(n):
        out.append(RNG.choice(WORDS[:8] if out and out[-1] in WORDS[:5] else WORDS))
    return " ".join(out)


ROWS = [(i, text(RNG.choice([0, 1, 7, 60]))) for i in range(150)] + [(200, None), (201, ""), (202, "new words\tonly"), (None, "w1 w2")]


def expected(rows, training, order):
    """The model of the definition, word by word."""
    tokens = lambda t: ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in (t or "").split()] + [None]
    grams = lambda t, n: zip(*((["<s>"] * (n - 1) + t)[i:] for i in range(n)))
    learnt = [tokens(t) for d, t in rows if training(d)]
    count = Counter(w for t in learnt for w in t)
    total, size = sum(count.values()), len(count)
    uses = {order: Counter(g for t in learnt for g in grams(t, order))}
    for n in range(order - 1, 0, -1):
        uses[n] = Counter(g[1:] for g in uses[n + 1])
    off = {n: discounts(how_often(np.array(list(uses[n].values())))) for n in uses}
    after = defaultdict(dict)
    for n in uses:
        for g, k in uses[n].items():
            after[g[:-1]][g[-1]] = k

    def probability(context, w):
        d, known = off[len(context) + 1], after.get(context)
        lower = probability(context[1:], w) if context else 1 / (size + 1)
        if not known:
            return lower
        n = known.get(w, 0)
        return (n - d[min(n, 3)] + sum(d[min(k, 3)] for k in known.values()) * lower) / sum(known.values())

    for v in ["<s>", "w1", "w9", "never"]:  # a distribution over the vocabulary and one unknown word
        assert abs(sum(probability(("w2", "<s>", v)[-order + 1:], w) for w in [*count, "never"]) - 1) < 1e-9
    out = {}
    for doc_id, t in rows:
        t = tokens(t)
        out[doc_id] = (len(t), sum(count[w] > 0 for w in t), total, sum(log10((count[w] + 1) / (total + size + 1)) for w in t),
                       sum(log10(probability(g[:-1], g[-1])) for g in grams(t, order)))
    return out


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_follow_the_definition(documents, order):
    got = score_texts(documents(ROWS), F.col("doc_id") % 3 != 0, order).collect()
    want = expected(ROWS, lambda d: d is not None and d % 3 != 0, order)
    assert len(got) == len(ROWS)
    for r in got:
        assert r.held_out == (r.doc_id is None or r.doc_id % 3 == 0)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == pytest.approx(want[r.doc_id], rel=1e-9)


def test_without_training_texts_or_documents(documents):
    assert {r.n_known for r in score_texts(documents(ROWS[:5]), F.lit(False)).collect()} == {0}
    assert score_texts(documents([]), F.lit(True)).count() == 0


def test_held_out_texts_are_likelier_than_by_single_words(spark, data_root):
    held_out = text_perplexity(spark, f"{data_root}/sf0.1").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > held_out[1]


def test_words_whose_hashes_begin_alike_stay_apart():
    tokens = Tokens(pa.RecordBatch.from_pydict({"text": ["a b a c"], "training": [True]}))
    tokens.tokens[3] = tokens.tokens[1] ^ np.uint64(1)
    pairs = tokens.grams(2)
    assert len(set(pairs.at)) == 5 and {*tokens.tokens} <= {*pairs.last}


def test_long_words_made_to_collide_stay_apart(documents):
    word = "a"
    for _ in range(11):  # made up for the test: letters whose weighted sums are equal modulo 2 ** 64
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    got = {r.doc_id: r.n_known for r in score_texts(documents([(1, word), (2, other), (3, word)]), F.col("doc_id") == 1).collect()}
    assert got == {1: 2, 2: 1, 3: 2}
