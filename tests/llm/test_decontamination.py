import random
from collections import Counter
from math import log1p

import numpy as np

from sifter.llm import decontamination
from sifter.llm.decontamination import BlockMaxIndex, contaminated, drop_contaminated, word_hashes

RNG = random.Random(7)
WORDS = [f"w{i}" for i in range(400)]
ITEMS = [(i, " ".join(RNG.choice(WORDS) for _ in range(RNG.randint(12, 40))) + "? " + " ".join(RNG.choice(WORDS) for _ in range(6)) + ".")
         for i in range(70)]


def filler(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def test_search_finds_all_scores_above_the_threshold():
    index = BlockMaxIndex(ITEMS)
    bags = [set(filler(40).split()) | set(ITEMS[i][1].lower().strip(".").replace("?", "").split()[:n])
            for i, n in enumerate([0, 5, 10, 15, 20, 25, 30, 40])]
    lists = [np.sort(index.known(np.concatenate(word_hashes([" ".join(bag)])))[1]) for bag in bags]
    starts = np.cumsum([0, *map(len, lists)])[:-1]
    got = {(p, i): s for p, i, s in index.search(starts, np.concatenate(lists), 0.3)}

    counts = [Counter(t.replace("?", "").strip(".").split()) for _, t in ITEMS]
    frequency = Counter(w for c in counts for w in c)
    average = sum(c.total() for c in counts) / len(ITEMS)

    def weight(w, c):
        idf = log1p((len(ITEMS) - frequency[w] + 0.5) / (frequency[w] + 0.5))
        return idf * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / average))

    want = {}
    for p, bag in enumerate(bags):
        for i, c in enumerate(counts):
            score = sum(weight(w, c) for w in c if w in bag) / sum(weight(w, c) for w in c)
            if score >= 0.3:
                want[p, i] = score
    assert got.keys() == want.keys() and want
    assert all(abs(got[k] - want[k]) < 1e-4 for k in want)


def test_leaks_are_found_and_others_left(spark, documents, monkeypatch):
    leak = ITEMS[3][1]
    question = leak.split("?")[0]
    rows = [(i, filler(300)) for i in range(20)]
    rows += [(50, f"{filler(90)} {leak.upper()} {filler(500)}"), (51, leak), (52, f"{filler(3000)}\n{ITEMS[9][1]}"), (None, leak),
             (53, question), (54, None), (55, ""), (56, " ".join(sorted(leak.split()))), (57, f"{leak} {ITEMS[4][1]}")]
    items = spark.createDataFrame([*ITEMS, (None, None), (99, ""), (98, "...")], "item_id long, text string")
    docs = documents(rows)
    want = [(50, 3), (51, 3), (52, 9), (57, 3), (57, 4), (None, 3)]
    assert sorted(((r.doc_id, r.item_id) for r in contaminated(docs, items).collect()), key=repr) == sorted(want, key=repr)
    assert drop_contaminated(docs, items).count() == len(rows) - 5
    assert contaminated(docs, items.limit(0)).count() == 0 == contaminated(documents([]), items).count()
    monkeypatch.setattr(decontamination, "SCAN_ITEMS", 32)
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 10)
    assert sorted(((r.doc_id, r.item_id) for r in contaminated(docs, items).collect()), key=repr) == sorted(want, key=repr)
