"""Exact duplicates by deterministic block naming.

Every text is cut into fixed-size blocks. The distinct blocks of the whole
table are sorted and numbered; from then on a block is its number. Adjacent
numbers are paired, the distinct pairs are numbered in the same way, and so on
until every document has a single number. Two texts have the same number of
blocks and the same final number exactly if they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.rows import ROW, filter_rows, number_rows, whole_text
from sifter.session import store

BLOCK_BYTES = 16384
#: Stands for the missing right half of an odd last name; no name is that small.
NO_NAME = -(2**63)


def normalised_text() -> Column:
    """The text with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(whole_text(), r"[\x20\x09-\x0D]+", " ")


def name_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES, key_bits: int = 64) -> DataFrame:
    """One row per document: _row, doc_id, text_sha256, blocks, name.

    Rows agree in (blocks, name) exactly if their normalised texts are equal.
    ``key_bits`` is the width of the hash by which blocks look up their names;
    blocks that share a hash are told apart by their content.
    """
    size = F.greatest(F.lit(1), F.ceil(F.length("bytes") / block_bytes)).cast("int")
    blocks = (
        number_rows(docs)
        .select(ROW, "doc_id", normalised_text().cast("binary").alias("bytes"))
        .withColumn("blocks", size)
        .withColumn("text_sha256", F.sha2("bytes", 256))
        .select(
            F.struct(ROW, "doc_id", "text_sha256", "blocks").alias("doc"),
            F.posexplode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.substring(
                F.col("bytes"), i * block_bytes + 1, F.lit(block_bytes)))).alias("pos", "block"),
        )
        .withColumn("key", F.shiftright(F.xxhash64("block"), 64 - key_bits))
    )
    contents = blocks.select("key", "block").distinct()
    names = store(_numbered(contents, ["block"]).select("key", "name"), "block-names")
    # Stored first, so that a join with it can split a key that many documents have.
    by_key = store(names.groupBy("key").agg(F.min("name").alias("name"), F.count("*").alias("contents")), "names-by-key")
    shared = by_key.where("contents > 1").select("key")
    places = blocks.select("doc", "pos", "key")
    named = places.join(by_key.where("contents = 1"), "key").select("doc", "pos", "name")
    if not shared.isEmpty():
        alike = blocks.join(shared, "key", "left_semi")
        own = store(_numbered(alike.select("block").distinct(), ["block"]), "shared-names")
        named = named.union(alike.join(own, "block").select("doc", "pos", (-1 - F.col("name")).alias("name")))
    level = store(named.withColumn("width", F.col("doc.blocks")), "names")

    finished = level.where("width = 1")
    pending = level.where("width > 1")
    while not pending.isEmpty():
        level = store(_name_pairs(pending), "names")
        finished = finished.unionByName(level.where("width = 1"))
        pending = level.where("width > 1")
    return finished.select("doc.*", "name")


def _numbered(distinct: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows in sorted order within their partition, each with a number of its own."""
    return distinct.sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id())


def _name_pairs(level: DataFrame) -> DataFrame:
    """The next level: one name for each two adjacent names of a document."""
    even = F.col("pos") % 2 == 0
    pairs = store(
        level.groupBy("doc", "width", F.shiftright("pos", 1).alias("pos")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(NO_NAME)).alias("right"),
        ),
        "pairs",
    )
    names = store(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]), "pair-names")
    return pairs.join(names, ["left", "right"]).select(
        "doc", "pos", "name", F.shiftright(F.col("width") + 1, 1).alias("width"))


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES, key_bits: int = 64) -> DataFrame:
    """For each document the group of equal texts it is in, and whether it stays.

    ``docs`` has doc_id and text; other columns are ignored. The result has one
    row per input row: _row, doc_id, keep_id, group_size, kept, text_sha256. The
    row with the smallest doc_id stays; among rows that repeat it, the first. A
    null text is an empty one, empty texts are equal, and a null doc_id ranks
    behind all others. An empty table gives an empty result.
    """
    named = store(name_texts(docs, block_bytes, key_bits), "text-names")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    groups = store(named.groupBy("blocks", "name").agg(F.min(rank).alias("first"), F.count("*").alias("group_size")), "groups")
    return named.join(groups, ["blocks", "name"]).select(
        ROW, "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose normalised text a row with a smaller doc_id has."""
    kept = exact_copies(docs).where("kept").select(ROW)
    return filter_rows(docs, kept)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-copy groups of all documents."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet")).drop(ROW)
