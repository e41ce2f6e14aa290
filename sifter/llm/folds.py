"""Folds of labelled documents, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.llm.rows import whole_text


def fold(folds: int) -> Column:
    """A number below ``folds`` that follows from the document's id alone; a null id has that of an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(docs: DataFrame, ids: DataFrame, rows: int) -> DataFrame:
    """``ids`` (doc_id and labels) with the texts, for at most ``rows`` of them, chosen by a hash of doc_id."""
    chosen = ids.orderBy(F.xxhash64(F.lit("sample"), "doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
