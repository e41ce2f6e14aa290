"""New tickets that repeat a ticket which is still open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.functions.text import token_set
from sifter.session import store

_EPS = 1e-9
_SET = ["app_name", "category", "toks"]
#: Two sets are compared if they share this many of their rarest tokens, or fewer if they are small or long.
MOST_CHOSEN = 4


def _shared(size: Column, threshold: float) -> Column:
    """How many tokens a set of ``size`` shares at least with one that is like it."""
    return F.ceil(threshold * size - _EPS).cast("int")


def _picks(tokens: Column, among: Column, n: int) -> Column:
    """Hashes of all choices of ``n`` of the first ``among`` tokens (hashes), which keep their order."""
    picks = F.transform(F.slice(tokens, F.lit(1), among), lambda t, i: F.struct(t.alias("h"), i.alias("i")))
    for _ in range(n - 1):
        picks = F.flatten(F.transform(picks, lambda p: F.transform(
            F.slice(tokens, p["i"] + 2, among - p["i"] - 1),
            lambda t, i: F.struct(F.xxhash64(p["h"], t).alias("h"), (p["i"] + 1 + i).alias("i")))))
    return picks["h"]


def _keys(rarest_first: Column, threshold: float) -> Column:
    """Hashes of which two sets with a ratio of ``threshold`` or more have one in common.

    Of the tokens that two such sets share, the first ``n`` by rarity stand near the
    start of both, so both choose them among their first tokens. Texts of few words
    in common use share single words all the time, but seldom four of their rarest.
    Long sets choose fewer, or they would have too many choices. As the smaller set of a pair
    decides on ``n``, a set has keys for each size that its partners can have.
    """
    size = F.size(rarest_first)

    def chosen(smaller: Column) -> Column:
        most = F.when(smaller <= 24, 4).when(smaller <= 40, 3).when(smaller <= 200, 2).otherwise(1)
        return F.least(most, _shared(smaller, threshold))

    numbers = F.transform(F.sequence(_shared(size, threshold), size), chosen)
    start = size - _shared(size, threshold)
    return F.array_distinct(F.concat(*[
        F.when(F.array_contains(numbers, n), _picks(rarest_first, start + n, n)).otherwise(F.array().cast("array<bigint>"))
        for n in range(1, MOST_CHOSEN + 1)]))


def _similar_sets(new: DataFrame, earlier: DataFrame, threshold: float) -> DataFrame:
    """Pairs (toks, earlier_toks) of the same app and category whose Jaccard ratio reaches ``threshold``.

    Only sets that have one of their `_keys` in common are compared.
    """
    sets = new.select(*_SET, F.lit(True).alias("new")).distinct().union(earlier.select(*_SET, F.lit(False).alias("new")).distinct())
    sets = store(sets.where(F.col("app_name").isNotNull() & F.col("category").isNotNull())
                 .withColumn("id", F.monotonically_increasing_id()), "ticket-words")
    tokens = sets.select("id", F.explode("toks").alias("token"))
    frequency = tokens.groupBy("token").agg(F.count("*").alias("n"))
    rarest_first = tokens.join(frequency, "token").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("n", F.xxhash64("token").alias("h"))))["h"].alias("rarest"))
    keys = store(sets.select("id", "new", "app_name", "category").join(rarest_first, "id").select(
        "id", "new", F.explode(_keys(F.col("rarest"), threshold)).alias("_key"), F.xxhash64("app_name", "category").alias("_group")), "ticket-keys")
    old = keys.where(~F.col("new")).select("_group", "_key", F.col("id").alias("earlier_id"))
    pairs = keys.where("new").join(old, ["_group", "_key"]).select("id", "earlier_id").distinct()
    old_sets = sets.select(F.col("id").alias("earlier_id"), F.col("app_name").alias("_app"), F.col("category").alias("_category"), F.col("toks").alias("earlier_toks"))
    return pairs.join(sets, "id").join(old_sets, "earlier_id").where(
        (F.col("app_name") == F.col("_app")) & (F.col("category") == F.col("_category"))
        & (F.size(F.array_intersect("toks", "earlier_toks")) / F.size(F.array_union("toks", "earlier_toks")) >= threshold)
    ).select(*_SET, "earlier_toks")


def repeats_of_open_tickets(tickets: DataFrame, earlier: DataFrame, threshold: float = 0.8) -> DataFrame:
    """For each new ticket, the open tickets of earlier runs of the same app that say the same.

    ``tickets`` has run_id, item_id, app_name, category, summary and run_ts. An
    earlier ticket counts if it was open at run_ts and its summary has a token-set
    ratio of ``threshold`` or more. What is null or empty matches nothing.
    """
    toks = F.array_sort(token_set(F.col("summary")))
    new = tickets.withColumn("toks", toks)
    old = earlier.withColumn("toks", toks).where(F.size("toks") > 0)
    pairs = _similar_sets(new.where(F.size("toks") > 0), old, threshold)
    old = old.select("app_name", "category", F.col("toks").alias("earlier_toks"), F.col("run_id").alias("_run"), "ticket_id", "opened_at", "closed_at")
    found = (
        new.join(pairs, _SET).join(old, ["app_name", "category", "earlier_toks"])
        .where((F.col("_run") != F.col("run_id")) & (F.col("opened_at") < F.col("run_ts"))
               & (F.col("closed_at").isNull() | (F.col("closed_at") > F.col("run_ts"))))
        .groupBy("run_id", "item_id").agg(F.count("*").alias("n_open"), F.min(F.struct("opened_at", "ticket_id")).alias("first"))
    )
    return tickets.select("run_id", "item_id").join(found, ["run_id", "item_id"], "left").select(
        "run_id", "item_id", F.col("n_open").isNotNull().alias("is_repeat"), F.col("first.ticket_id").alias("repeats_ticket_id"),
        F.coalesce("n_open", F.lit(0)).cast("bigint").alias("n_open"))
