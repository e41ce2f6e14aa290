"""Duplicate detection within a run and category.

An item is a duplicate when it resembles an *earlier* item (lower
``(seq, item_id)``) of the same run and category; earlier duplicates still
count, so the relation is not recursive and needs no sequential pass.

* exact: one aggregation per (run, category, summary) finds the first copy.
* similar: token-set Jaccard at a threshold, computed exactly. Identical token
  sets are collapsed first (a copy inherits its first occurrence's answer),
  then candidate pairs come from prefix filtering: under an order of
  tokens by rarity, two sets with Jaccard >= t share a token among the first
  ``n - ceil(t*n) + 1`` of each. Candidates are read in order and verified with
  the exact ratio until the earliest match is certain, so the result equals an
  all-pairs comparison while a family of near copies isn't paired item by item.
* minhash: banded MinHash signatures for very large runs; candidates are
  verified exactly, so false positives never survive.
* judged: the model's verdict plus "an earlier summary exists" (in gates).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sifter.functions.text import token_set
from sifter.session import store

_EPS = 1e-9
_GROUP = ["run_id", "category"]
_LIST = [*_GROUP, "token"]


def categorised_items(triaged: DataFrame) -> DataFrame:
    """Items that passed the category gate: run, category, item, seq, summary."""
    return triaged.where(F.col("categorised")).select(
        "run_id", F.col("raw_category").alias("category"), "item_id", "seq", "summary"
    )


def _key() -> Column:
    return F.struct("seq", "item_id")


def _positions(rows: DataFrame, keys: list[str], counted: str, chunks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Each row's position ``idx`` in its group by ``(seq, item_id)``, counting rows where ``counted`` isn't null.

    A group may hold a large share of all rows, so rows are range-partitioned into
    chunks, each counts its own, and the counts of a group's earlier chunks are
    added. The second result has these: one row per group and ``_chunk``, with ``_offset``.
    """
    chunks = chunks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    x = rows.repartitionByRange(chunks, *keys, "seq", "item_id")
    x = store(x.withColumn("_chunk", F.spark_partition_id()), "chunks")
    in_chunk = Window.partitionBy("_chunk", *keys).orderBy("seq", "item_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("_local", F.count(counted).over(in_chunk))
    counts = x.groupBy(*keys, "_chunk").agg(F.count(counted).alias("_n"))
    earlier_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(earlier_chunks), F.lit(0)).cast("bigint").alias("_offset"))
    x = x.join(offsets, [*keys, "_chunk"]).withColumn("idx", F.col("_offset") + F.col("_local"))
    return x.drop("_local", "_offset"), offsets


def known_summaries(items: DataFrame, lookback: int = 100, chunks: int | None = None) -> DataFrame:
    """The latest ``lookback`` earlier summaries of each item's run and category, concatenated.

    A run and category may hold a large share of all items, so it is not
    processed as one window partition. Items are range-partitioned on
    ``(run, category, seq, item_id)`` into ``chunks`` contiguous chunks; a
    group spanning several chunks is split between them. Each row's position
    among the group's non-null summaries (``idx``) is its running count inside
    its chunk plus the counts of the group's earlier chunks. Each chunk then
    receives, as context rows, the at most ``lookback`` non-null summaries
    that precede it, found by a join on position buckets of ``lookback``
    rows, and a range frame over ``idx`` inside the chunk picks each row's
    earlier summaries. Work and shuffle stay proportional to the items plus
    chunks x lookback.
    """
    if lookback < 1:
        raise ValueError("lookback must be at least 1")
    keys = ["run_id", "category"]
    x, offsets = _positions(items.select("run_id", "category", "item_id", "seq", "summary"), keys, "summary", chunks)

    def bucket_of(c):
        return F.floor((c - 1) / F.lit(lookback)).cast("bigint")

    present = x.where(F.col("summary").isNotNull()).select(*keys, "idx", "summary", bucket_of(F.col("idx")).alias("_b"))
    starts = offsets.where(F.col("_offset") > 0).withColumn(
        "_lo", F.greatest(F.lit(1).cast("bigint"), F.col("_offset") - F.lit(lookback - 1))
    )
    starts = starts.withColumn("_b", F.explode(F.array_distinct(F.array(bucket_of(F.col("_lo")),
                                                                          bucket_of(F.col("_offset"))))))
    context = starts.join(present, [*keys, "_b"]).where(
        (F.col("idx") >= F.col("_lo")) & (F.col("idx") <= F.col("_offset"))
    ).select(*keys, "_chunk", "idx", "summary", F.lit(None).cast("string").alias("item_id"),
             F.lit(True).alias("_context"))
    rows = x.select(*keys, "_chunk", "idx", "summary", "item_id", F.lit(False).alias("_context")).unionByName(context)
    by_idx = Window.partitionBy("_chunk", *keys).orderBy("idx")
    before_own = F.collect_list("summary").over(by_idx.rangeBetween(-lookback, -1))
    before_missing = F.collect_list("summary").over(by_idx.rangeBetween(-(lookback - 1), 0))
    known = F.when(F.col("summary").isNotNull(), before_own).otherwise(before_missing)
    return rows.select("run_id", "item_id", "_context", known.alias("_known")).where(~F.col("_context")).select(
        "run_id", "item_id",
        F.array_join("_known", "").alias("known"),
        F.size("_known").cast("int").alias("n_known"),
    )


def duplicates_exact(items: DataFrame) -> DataFrame:
    """``duplicate_of``: the earliest earlier item with a byte-equal summary."""
    first = items.where(F.col("summary").isNotNull()).groupBy("run_id", "category", "summary").agg(
        F.min(_key()).alias("_first")
    )
    joined = items.join(first, ["run_id", "category", "summary"], "left")
    return joined.select(
        "run_id", "item_id",
        F.when(_key() > F.col("_first"), F.col("_first.item_id")).alias("duplicate_of"),
    )


def _with_token_sets(items: DataFrame) -> DataFrame:
    toks = token_set(F.col("summary"))
    return items.select("run_id", "category", "item_id", "seq", F.array_sort(toks).alias("toks")).where(
        F.size("toks") > 0
    )


def _representatives(tokenised: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(reps, members): one representative per distinct token set, and each item's representative.

    Both are read several times, so what they come from is stored.
    """
    tokenised = store(tokenised, "token-sets")
    reps = store(tokenised.groupBy("run_id", "category", "toks").agg(F.min(_key()).alias("_rep")), "distinct-token-sets")
    members = tokenised.join(reps, ["run_id", "category", "toks"]).select(
        "run_id", "category", "item_id", "seq", F.col("_rep.item_id").alias("rep_id"),
    )
    reps = reps.select("run_id", "category", F.col("_rep.item_id").alias("item_id"),
                       F.col("_rep.seq").alias("seq"), "toks")
    return reps, members


def _inherit(members: DataFrame, rep_best: DataFrame, items: DataFrame) -> DataFrame:
    """Answers for every item: a representative keeps its own, a copy points at its
    representative's match, or at the representative itself (ratio 1)."""
    best = rep_best.select(F.col("item_id").alias("rep_id"), "run_id", F.col("dup_id").alias("_rep_dup"),
                           F.col("ratio").alias("_rep_ratio"))
    m = members.join(best, ["run_id", "rep_id"], "left")
    is_rep = F.col("item_id") == F.col("rep_id")
    dup = F.when(is_rep, F.col("_rep_dup")).otherwise(F.coalesce(F.col("_rep_dup"), F.col("rep_id")))
    ratio = F.when(is_rep, F.col("_rep_ratio")).otherwise(
        F.when(F.col("_rep_dup").isNotNull(), F.col("_rep_ratio")).otherwise(F.lit(1.0))
    )
    answered = m.select("run_id", "item_id", dup.alias("duplicate_of"), ratio.alias("jaccard"))
    return items.select("run_id", "item_id").join(answered, ["run_id", "item_id"], "left")


def _jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def _earliest_verified(pairs: DataFrame, reps: DataFrame, threshold: float) -> DataFrame:
    """From candidate pairs (a later, b earlier), the earliest b with Jaccard >= threshold.

    Token sets join the distinct pairs only here, so none travels with each shared token.
    """
    sets = reps.select("run_id", "item_id", "toks")
    verified = (
        pairs.distinct()
        .join(sets.withColumnsRenamed({"item_id": "a_id", "toks": "a_toks"}), ["run_id", "a_id"])
        .join(sets.withColumnsRenamed({"item_id": "b_id", "toks": "b_toks"}), ["run_id", "b_id"])
        .withColumn("ratio", _jaccard(F.col("a_toks"), F.col("b_toks")))
        .where(F.col("ratio") >= F.lit(threshold))
    )
    return _earliest(verified.select("run_id", F.col("a_id").alias("item_id"), F.col("b_seq").alias("dup_seq"), F.col("b_id").alias("dup_id"), "ratio"))


def _earliest(matches: DataFrame) -> DataFrame:
    """Each item's earliest match."""
    first = F.min(F.struct("dup_seq", "dup_id", "ratio")).alias("_first")
    return matches.groupBy("run_id", "item_id").agg(first).select("run_id", "item_id", "_first.*")


def _rare_tokens(reps: DataFrame, threshold: float) -> DataFrame:
    """The rarest tokens of each set, so many that two sets which reach ``threshold`` share one of them.

    With tokens ordered by rarity in their run and category, the first few of two such sets can't all differ.
    """
    exploded = reps.select(*_GROUP, "item_id", "seq", F.size("toks").alias("n"), F.explode("toks").alias("token"))
    freq = exploded.groupBy(*_LIST).agg(F.count(F.lit(1)).alias("df"))
    ranked = exploded.join(freq, _LIST).withColumn(
        "pos", F.row_number().over(Window.partitionBy("run_id", "item_id").orderBy("df", "token"))
    )
    prefix_len = F.col("n") - F.ceil(F.lit(threshold) * F.col("n") - F.lit(_EPS)) + 1
    return ranked.where(F.col("pos") <= prefix_len).select(*_LIST, "item_id", "seq", "n")


def _earliest_similar(reps: DataFrame, threshold: float, block: int = 64) -> DataFrame:
    """The earliest earlier set with Jaccard >= threshold, for each set that has one.

    The sets that share a rare token stand in a list, in order. All lists are read
    from their start, a block at first and four times as much each time after
    that. A set leaves a list once the rest of it can't hold an earlier match than
    the one it has. So members of a large family of near copies are compared with
    the first few of it, not with each other, and no match is missed.
    """
    ranked, _ = _positions(_rare_tokens(reps, threshold), _LIST, "item_id")
    lists = store(ranked.drop("_chunk"))
    longest = lists.agg(F.max("idx")).first()[0] or 0
    best = None
    start, end = 1, block
    while best is None or start <= longest:
        later = lists.where(F.col("idx") > start).select(
            *_LIST, F.col("item_id").alias("a_id"), F.struct("seq", "item_id").alias("a_key"), F.col("n").alias("a_n"))
        if best is not None:
            heads = lists.where(F.col("idx") == start).select(*_LIST, F.struct("seq", "item_id").alias("_head"))
            known = best.select("run_id", F.col("item_id").alias("a_id"), F.struct(F.col("dup_seq").alias("seq"), F.col("dup_id").alias("item_id")).alias("_known"))
            later = later.join(heads, _LIST).join(known, ["run_id", "a_id"], "left").withColumn(
                "a_key", F.coalesce("_known", "a_key")).where("_head < a_key").drop("_head", "_known")
        earlier = lists.where(F.col("idx").between(start, end)).select(
            *_LIST, F.col("item_id").alias("b_id"), F.col("seq").alias("b_seq"), F.col("n").alias("b_n"))
        pairs = later.join(earlier, _LIST).where(
            (F.struct("b_seq", "b_id") < F.col("a_key"))
            & (F.col("b_n") >= F.lit(threshold) * F.col("a_n") - F.lit(_EPS))
            & (F.col("b_n") * F.lit(threshold) <= F.col("a_n") + F.lit(_EPS))
        ).select("run_id", "a_id", "b_id", "b_seq")
        found = _earliest_verified(pairs, reps, threshold)
        best = store(found if best is None else _earliest(best.union(found)))
        start, end = end + 1, end * 4
    return best


def duplicates_similar(items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``duplicate_of`` and ``jaccard``: the earliest earlier item whose token set has
    Jaccard ratio >= threshold with this one. Exact for any run size."""
    if not 0.0 < threshold <= 1.0:
        raise ValueError("threshold must be in (0, 1]")
    reps, members = _representatives(_with_token_sets(items))
    return _inherit(members, _earliest_similar(reps, threshold), items)


def duplicates_minhash(items: DataFrame, sure: float = 0.8, never: float = 0.5, bands: int = 2, rows_per_band: int = 8,
                       seed: int = 17) -> DataFrame:
    """Near-duplicate marking that is exact at both ends and approximate between.

    Every item with an earlier one of Jaccard ratio ``sure`` or more is marked:
    those pairs share a rare token and none is missed. A few MinHash bands add
    likely pairs below that. All are verified, so no item is marked for a ratio
    below ``never``. Hashes are seeded, so the result does not depend on
    partitioning.
    """
    reps, members = _representatives(_with_token_sets(items))
    hashes = F.expr(f"transform(sequence(0, {bands * rows_per_band - 1}), i -> array_min(transform(toks, t -> xxhash64(t, i + {seed}))))")
    keys = F.expr(f"transform(sequence(0, {bands - 1}), j -> xxhash64(j, slice(_sig, j * {rows_per_band} + 1, {rows_per_band})))")
    banded = reps.withColumn("_sig", hashes).select("run_id", "category", "item_id", "seq", F.explode(keys).alias("bucket"))
    # The first of a bucket stands for it, so that a family of near copies isn't paired item by item.
    first = banded.groupBy("run_id", "category", "bucket").agg(F.min(F.struct(F.col("seq").alias("b_seq"), F.col("item_id").alias("b_id"))).alias("b"))
    likely = banded.join(first, ["run_id", "category", "bucket"]).select("run_id", F.col("item_id").alias("a_id"), "b.b_id", "b.b_seq").where("a_id != b_id")
    matches = _earliest_similar(reps, sure).union(_earliest_verified(likely, reps, never))
    out = _inherit(members, _earliest(matches), items)
    return out.select("run_id", "item_id", F.col("duplicate_of").isNotNull().alias("is_duplicate"), "duplicate_of")


def duplicate_group_roots(links: DataFrame) -> DataFrame:
    """Follow ``duplicate_of`` links to the root of each chain by pointer jumping.

    Each round joins the pointer table with itself, halving every remaining
    chain, so a chain of depth d needs about log2(d) rounds. Each round is
    stored to keep the plan short.
    """
    state = links.select(
        "run_id", "item_id",
        F.col("duplicate_of").alias("ptr"),
        F.when(F.col("duplicate_of").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("depth"),
    )
    state = store(state, "links")
    while True:
        hop = state.select("run_id", F.col("item_id").alias("ptr"), F.col("ptr").alias("_next"),
                           F.col("depth").alias("_more"))
        stepped = state.join(hop, ["run_id", "ptr"], "left").select(
            "run_id", "item_id",
            F.coalesce(F.col("_next"), F.col("ptr")).alias("ptr"),
            (F.col("depth") + F.coalesce(F.col("_more"), F.lit(0))).alias("depth"),
            F.col("_next").isNotNull().alias("_moved"),
        )
        stepped = store(stepped, "links")
        if stepped.where(F.col("_moved")).isEmpty():
            state = stepped.drop("_moved")
            break
        state = stepped.drop("_moved")
    roots = state.select("run_id", "item_id", F.coalesce(F.col("ptr"), F.col("item_id")).alias("root_item_id"),
                         F.col("depth").cast("int").alias("depth"))
    sizes = roots.groupBy("run_id", "root_item_id").agg(F.count(F.lit(1)).alias("group_size"))
    return roots.join(sizes, ["run_id", "root_item_id"]).select(
        "run_id", "item_id", "root_item_id", "depth", "group_size"
    )
