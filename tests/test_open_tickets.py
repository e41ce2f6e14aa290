"""Repeats of open tickets, against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from sifter.operators.open_tickets import _keys, _similar_sets
from sifter.plans import queries as q


def words(s):
    return frozenset((s or "").lower().split())


def test_repeats_equal_a_comparison_of_all_pairs(spark, sf001):
    got = q.ticket_dedup_across_runs(spark, sf001).collect()
    t = q._triage(spark, sf001)
    runs = {r.run_id: r for r in t.runs.collect()}
    items = {(r.run_id, r.item_id): r for r in t.detailed.select("run_id", "item_id", "ticket_type", "summary").collect()}
    earlier = {}
    for e in spark.read.parquet(f"{sf001}/earlier_tickets.parquet").collect():
        earlier.setdefault((e.app_name, e.category), []).append((e, words(e.summary)))
    repeats = 0
    for r in got:
        run, item = runs[r.run_id], items[r.run_id, r.item_id]
        mine, at = words(item.summary), run.run_ts
        same = [e for e, theirs in earlier.get((run.app_name, item.ticket_type), []) if run.app_name and mine and theirs and at
                and len(mine & theirs) >= 0.8 * len(mine | theirs) and e.run_id != r.run_id and e.opened_at < at
                and (e.closed_at is None or e.closed_at > at)]
        first = min(((e.opened_at, e.ticket_id) for e in same), default=(None, None))[1]
        assert (r.n_open, r.is_repeat, r.repeats_ticket_id) == (len(same), bool(same), first)
        repeats += bool(same)
    assert repeats and len(got) == q.write_tickets_idempotent(spark, sf001).count()


def test_similar_sets_of_any_size_are_found_and_few_others_compared(spark):
    rng, sets = random.Random(5), set()
    for size in [*range(1, 31), 45, 60, 210]:
        for _ in range(4):
            base = rng.sample(range(400), size)
            sets.add(tuple(sorted(f"w{t}" for t in base)))
            changed = base[rng.randint(0, max(1, size // 8)):] + rng.sample(range(400, 500), rng.randint(0, size // 8))
            sets.add(tuple(sorted(f"w{t}" for t in changed or base)))
    df = spark.createDataFrame([("app", "bug", list(s)) for s in sets], "app_name string, category string, toks array<string>")
    got = {(tuple(r.toks), tuple(r.earlier_toks)) for r in _similar_sets(df, df, 0.8).collect()}
    assert got == {(a, b) for a in sets for b in sets if len({*a} & {*b}) >= 0.8 * len({*a} | {*b})} and len(got) > len(sets)

    # Texts of thirteen out of 500 words share single words all the time.
    texts = spark.createDataFrame([(i, rng.sample(range(500), 13)) for i in range(1000)], "id int, toks array<bigint>")
    keys = texts.select("id", F.explode(_keys(F.array_sort("toks"), 0.8)).alias("key"))
    assert keys.join(keys.withColumnRenamed("id", "other"), "key").where("id < other").select("id", "other").distinct().count() < 5000
