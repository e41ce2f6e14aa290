import random

import xxhash
from pyspark.sql import functions as F

from sifter.llm.graph import components
from sifter.llm.simhash import _tree, drop_near_copies, fingerprint, links, near_copies


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for part in words for w in part.replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values, max_bits):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def test_fingerprints_follow_their_definition():
    for text in ["", " \n ", "One", "one two THREE", "a b c d e f g h", "É é x\ty z " * 9, "a b c d e f"]:
        assert fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    for seed in list(values)[:20]:  # chains of up to four changed bits each
        for _ in range(12):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                seed ^= 1 << bit
            values.add(seed)
    for _ in range(200):  # a crowd that shares most segments
        values.add(0xFFFF ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = {v - 2**64 if v >= 2**63 else v: v for v in values}
    df = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    got = {signed[r.node]: signed[r.root] for r in components(links(df)).collect()}
    want = roots(sorted(values), 4)
    same = lambda groups: sorted(sorted(v for v in values if groups.get(v, v) == g) for g in {groups.get(v, v) for v in values})
    assert same(got) == same(want)


def test_components_of_documents(documents):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    long = [rng.choice(words) for _ in range(400)]
    near = [*long[:200], "changed", *long[201:]]
    rows = [(4, " ".join(long)), (2, " ".join(near)), (3, " ".join(long).upper()), (8, None), (7, ""), (9, "..."),
            (5, " ".join(rng.choice(words) for _ in range(90))), (5, "x"), (None, "x")]
    got = near_copies(documents(rows)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    want = roots(sorted({plain_fingerprint(t) for _, t in rows}), 4)
    least = {}
    for d, t in rows:
        if d is not None:
            g = want[plain_fingerprint(t)]
            least[g] = min(least.get(g, d), d)
    assert prints[4] == plain_fingerprint(rows[0][1]) and prints[8] == 0
    assert sorted((repr(r.doc_id), r.component_id) for r in got) == sorted((repr(d), least[want[plain_fingerprint(t)]]) for d, t in rows)
    assert drop_near_copies(documents(rows)).count() == len(least)
    assert near_copies(documents([])).count() == 0
    assert documents(rows).where(F.col("doc_id") == 4).count() == 1


def test_tree_reaches_each_fingerprint_once():
    import numpy as np

    values = np.unique(np.random.default_rng(0).integers(0, 255, 400).astype(np.uint64))
    assert len(_tree(values, 4)) == len(values) - 1
