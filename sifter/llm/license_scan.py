"""Licence scan by diagonal voting.

All word pairs of all documents are joined with the word pairs of the licence
templates. A document that quotes a template from word p on has the template's
pair t at word p + t: all these matches lie on one diagonal, p. Votes are
counted per document, template and diagonal; neighbouring diagonals (a word
added or left out) are merged, and a span counts if it holds enough different
places of the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.llm.license_templates import NOTICES, PHRASES
from sifter.llm.rows import ROW, number_rows, whole_text

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), SEPARATORS), "")


def word_pairs(words: Column) -> Column:
    """Each word with its successor; the last one is left out."""
    return F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )


def template_pairs(spark: SparkSession, phrases: list, notices: list) -> DataFrame:
    """One row per word pair of a template: template, label, phrase, pairs, at, gram, gram_hash."""
    rows = [(i, label, i < len(phrases), text) for i, (label, text) in enumerate([*phrases, *notices])]
    return (
        spark.createDataFrame(rows, "template int, label string, phrase boolean, text string")
        .withColumn("grams", word_pairs(words_of(F.col("text"))))
        .select("template", "label", "phrase", F.size("grams").alias("pairs"), F.posexplode("grams").alias("at", "gram"))
        .withColumn("gram_hash", F.xxhash64("gram"))
    )


def scan_licenses(docs: DataFrame, phrases: list = PHRASES, notices: list = NOTICES,
                  coverage: float = 0.85, drift: int = 2) -> DataFrame:
    """The licences that each document names.

    ``docs`` has doc_id and text; other columns are ignored. The result has one
    row per input row: doc_id, n_words, n_base (places of a phrase), first_word
    and last_word (smallest and largest start of such a place, else null),
    base_labels, labels (with those of notices found to at least ``coverage``),
    score (the largest share of a template that was found). A null, empty or
    wordless text has no words, no labels and score 0. ``drift`` is how far
    apart two neighbouring diagonals of one notice may be. The templates are
    program constants, so the joined side has a fixed size.
    """
    grams = F.broadcast(template_pairs(docs.sparkSession, phrases, notices))
    words = number_rows(docs).select(ROW, "doc_id", words_of(whole_text()).alias("words"))
    # The first array entry stands for the document itself and never matches a template.
    places = words.select(
        ROW, "doc_id", F.size("words").alias("n_words"),
        F.posexplode(F.concat(F.array(F.lit("")), word_pairs(F.col("words")))).alias("place", "gram"),
    ).withColumn("gram_hash", F.xxhash64("gram"))
    votes = places.join(grams, ["gram_hash", "gram"], "left").where("place = 0 or template is not null")
    diagonals = votes.groupBy(
        ROW, "doc_id", "n_words", "template", "label", "phrase", "pairs",
        (F.col("place") - 1 - F.col("at")).alias("diagonal"),
    ).agg(F.collect_set("at").alias("places"))

    # Neighbouring diagonals of a notice are one span: a gap beyond `drift` starts the next. A phrase has no gaps.
    order = Window.partitionBy(ROW, "template").orderBy("diagonal")
    gap = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order), F.lit(0))
    # A place of the template counts once, however often the span repeats it.
    places = diagonals.withColumn("span", F.sum((F.col("phrase") | (gap > drift)).cast("int")).over(order)).select(
        ROW, "doc_id", "n_words", "template", "label", "phrase", "pairs", "span", "diagonal", F.explode_outer("places").alias("at"))
    found = F.col("share") >= F.when(F.col("phrase"), F.lit(1.0)).otherwise(F.lit(coverage))
    spans = (
        places.groupBy(ROW, "doc_id", "n_words", "template", "label", "phrase", "pairs", "span", "at")
        .agg(F.min("diagonal").alias("start"))
        .groupBy(ROW, "doc_id", "n_words", "template", "label", "phrase", "pairs", "span")
        .agg(F.min("start").alias("start"), (F.count("at") / F.first("pairs")).alias("share"))
    )
    place = F.when(found & F.col("phrase"), F.col("start"))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return (
        spans.groupBy(ROW, "doc_id", "n_words")
        .agg(
            F.count(place).alias("n_base"),
            F.min(place).cast("long").alias("first_word"), F.max(place).cast("long").alias("last_word"),
            joined(F.collect_set(F.when(found & F.col("phrase"), F.col("label")))).alias("base_labels"),
            joined(F.collect_set(F.when(found, F.col("label")))).alias("labels"),
            F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        )
        .select("doc_id", F.col("n_words").cast("long"), "n_base", "first_word", "last_word", "base_labels", "labels",
                "score")
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named in all documents."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
