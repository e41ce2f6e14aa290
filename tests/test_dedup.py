"""Duplicate detection against brute-force all-pairs comparisons."""

import itertools

import pytest

from sifter.operators import dedup
from sifter.plans import queries as q

# Summaries below are made up for the test.
HAND = [
    ("r1", "bug", "a", 1, "app crashes on start every time"),
    ("r1", "bug", "b", 2, "app crashes on start every time today"),      # ~A
    ("r1", "bug", "c", 3, "app crashes on start every time today now"),  # ~B, not ~A at 0.8? checked by brute force
    ("r1", "bug", "d", 4, "completely different words here"),
    ("r1", "bug", "e", 5, None),
    ("r1", "bug", "f", 6, ""),
    ("r1", "feedback", "g", 7, "app crashes on start every time"),      # other category
    ("r2", "bug", "h", 1, "App CRASHES on start every time"),          # other run; case folds
    ("r2", "bug", "i", 2, "app crashes on start every time"),
    ("r2", "bug", "j", 3, "app crashes on start every time"),
]


def _items(spark, rows=HAND):
    return spark.createDataFrame(rows, "run_id string, category string, item_id string, seq bigint, summary string")


def _tokens(s):
    return set(s.lower().split()) if s else set()


def brute_similar(rows, threshold):
    out = {}
    for r in rows:
        best = None
        for e in rows:
            if (e[0], e[1]) != (r[0], r[1]) or (e[3], e[2]) >= (r[3], r[2]):
                continue
            a, b = _tokens(r[4]), _tokens(e[4])
            if not a or not b:
                continue
            j = len(a & b) / len(a | b)
            if j >= threshold and (best is None or (e[3], e[2]) < best[0]):
                best = ((e[3], e[2]), e[2], j)
        out[(r[0], r[2])] = (best[1], round(best[2], 9)) if best else (None, None)
    return out


def _rows_from(df):
    return [(r.run_id, r.category, r.item_id, r.seq, r.summary) for r in df.collect()]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_equals_brute_force_on_hand_rows(spark, threshold):
    got = {(r.run_id, r.item_id): (r.duplicate_of, None if r.jaccard is None else round(r.jaccard, 9))
           for r in dedup.duplicates_similar(_items(spark), threshold).collect()}
    assert got == brute_similar(HAND, threshold)


def test_similar_equals_brute_force_on_odd_rows(spark, odd_dir):
    items = q._categorised(spark, odd_dir)
    rows = _rows_from(items)
    got = {(r.run_id, r.item_id): (r.duplicate_of, None if r.jaccard is None else round(r.jaccard, 9))
           for r in dedup.duplicates_similar(items, 0.8).collect()}
    assert got == brute_similar(rows, 0.8)


def test_a_large_family_of_near_copies_is_not_paired_item_by_item(spark, monkeypatch):
    # Made-up summaries: each has a word of its own; in between stand some that resemble only each other.
    n, compared = 4000, []
    common = "app shows an error when the payment page opens after the update"
    rows = [("r", "bug", f"i{k}", k, f"{common} {k}" if k % 10 else f"payment error {k // 20}") for k in range(n)]
    verified = dedup._earliest_verified

    def counting(pairs, *rest):
        compared.append(pairs.distinct().count())
        return verified(pairs, *rest)

    monkeypatch.setattr(dedup, "_earliest_verified", counting)
    got = {r.item_id: r.duplicate_of for r in dedup.duplicates_similar(_items(spark, rows)).collect()}
    assert all(got[f"i{k}"] == (("i1" if k > 1 else None) if k % 10 else (f"i{k - 10}" if k % 20 else None)) for k in range(n))
    assert len(compared) > 1 and sum(compared) < 150 * n


def test_exact_duplicates_name_the_first_copy(spark):
    got = {r.item_id: r.duplicate_of for r in dedup.duplicates_exact(_items(spark)).collect()}
    assert got["i"] is None and got["j"] == "i" and got["g"] is None and got["a"] is None and got["e"] is None


def test_minhash_stays_within_its_error_bounds(spark, odd_dir):
    items = q._categorised(spark, odd_dir)
    rows = _rows_from(items)
    by_key = {(r[0], r[2]): r for r in rows}
    got = dedup.duplicates_minhash(items).collect()
    for r in got:
        me = by_key[(r.run_id, r.item_id)]
        best = 0.0
        for e in rows:
            if (e[0], e[1]) == (me[0], me[1]) and (e[3], e[2]) < (me[3], me[2]) and _tokens(e[4]) and _tokens(me[4]):
                a, b = _tokens(me[4]), _tokens(e[4])
                best = max(best, len(a & b) / len(a | b))
        if best >= 0.9:
            assert r.is_duplicate
        if best < 0.5:
            assert not r.is_duplicate
        if r.is_duplicate:
            e = by_key[(r.run_id, r.duplicate_of)]
            a, b = _tokens(me[4]), _tokens(e[4])
            assert len(a & b) / len(a | b) >= 0.5 and (e[3], e[2]) < (me[3], me[2])


def test_minhash_misses_no_pair_at_the_usual_bar(spark):
    # Made-up summaries: of each pair, eight words are shared and one is its own, so the ratio is exactly 0.8.
    rows = [("r", "bug", f"{side}{k}", 2 * k + (side == "b"), " ".join([*(f"w{k}x{i}" for i in range(8)), side]))
            for k in range(50) for side in "ab"]
    got = {r.item_id: r.duplicate_of for r in dedup.duplicates_minhash(_items(spark, rows)).collect()}
    assert got == {f"{side}{k}": f"a{k}" if side == "b" else None for k in range(50) for side in "ab"}


def test_group_roots_follow_chains(spark):
    links = spark.createDataFrame(
        [("r", "a", None), ("r", "b", "a"), ("r", "c", "b"), ("r", "d", "c"), ("r", "e", None), ("r", "f", "e"),
         ("s", "a", None)],
        "run_id string, item_id string, duplicate_of string",
    )
    got = {(r.run_id, r.item_id): (r.root_item_id, r.depth, r.group_size)
           for r in dedup.duplicate_group_roots(links).collect()}
    assert got == {("r", "a"): ("a", 0, 4), ("r", "b"): ("a", 1, 4), ("r", "c"): ("a", 2, 4),
                   ("r", "d"): ("a", 3, 4), ("r", "e"): ("e", 0, 2), ("r", "f"): ("e", 1, 2), ("s", "a"): ("a", 0, 1)}


def test_known_summaries_skip_missing_and_respect_lookback(spark):
    rows = [("r", "bug", f"i{k}", k, None if k % 3 == 0 else f"s{k}") for k in range(1, 12)]
    got = {r.item_id: (r.known, r.n_known) for r in dedup.known_summaries(_items(spark, rows), lookback=3).collect()}
    for rid, cat, item, seq, summary in rows:
        earlier = [s for (_, _, _, sq, s) in rows if sq < seq and s is not None][-3:]
        assert got[item] == ("".join(earlier), len(earlier))


def test_pairs_brute_force_helper_is_consistent():
    rows = [("r", "c", str(i), i, " ".join(w)) for i, w in enumerate(itertools.permutations("abc", 2))]
    assert len(brute_similar(rows, 0.3)) == len(rows)


@pytest.mark.parametrize("lookback,chunks", [(3, 8), (250, 16)])
def test_known_summaries_split_a_hot_group_across_chunks(spark, lookback, chunks):
    # Made-up items: one run and category far larger than a chunk, with missing summaries.
    rows = [("hot", "bug", f"h{k}", (k * 7919) % 5000, None if k % 4 == 0 else f"s{k}|") for k in range(1200)]
    rows += [("small", "bug", "x1", 1, "a"), ("small", "bug", "x2", 2, None)]
    got = {(r.run_id, r.item_id): (r.known, r.n_known)
           for r in dedup.known_summaries(_items(spark, rows), lookback=lookback, chunks=chunks).collect()}
    for run in ("hot", "small"):
        group = sorted((r for r in rows if r[0] == run), key=lambda r: (r[3], r[2]))
        for i, r in enumerate(group):
            earlier = [x[4] for x in group[:i] if x[4] is not None][-lookback:]
            assert got[(run, r[2])] == ("".join(earlier), len(earlier))


def _reads_stored_columns(df):
    return "LogicalRDD" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_positions_come_from_stored_columns(spark):
    rows, offsets = dedup._positions(_items(spark), ["run_id", "category"], "summary")
    assert _reads_stored_columns(rows) and _reads_stored_columns(offsets)


def test_token_sets_are_made_once(spark):
    reps, members = dedup._representatives(dedup._with_token_sets(_items(spark)))
    assert _reads_stored_columns(reps) and _reads_stored_columns(members)


def test_chains_are_followed_over_stored_columns(spark):
    links = spark.createDataFrame([("r", "a", None), ("r", "b", "a"), ("r", "c", "b")], "run_id string, item_id string, duplicate_of string")
    roots = dedup.duplicate_group_roots(links)
    assert _reads_stored_columns(roots)
    assert sorted(tuple(r) for r in roots.collect()) == [("r", "a", "a", 0, 3), ("r", "b", "a", 1, 3), ("r", "c", "a", 2, 3)]
