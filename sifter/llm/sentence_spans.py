"""Removal of passages that documents share, by runs of sentences.

Short runs of consecutive sentences are hashed and joined over the whole table:
those of two sentences, and the shortest ones that make a long passage, however
many sentences that takes. The first place of a repeated run keeps its
sentences; at every other place they go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sifter.llm.rows import ROW, number_rows, whole_text
from sifter.llm.textbytes import SpanHashes
from sifter.session import store

#: A passage of fifty words often has only two sentences, so longer runs would miss it.
RUN = 2
#: Shorter runs ("Yes. No.") repeat by chance.
MIN_WORDS = 8
#: A passage of so many words counts whatever its sentences are: one long sentence, or many short lines.
LONG_WORDS = 50
#: A sentence ends with a mark before white space, or with its line; the white space belongs to it.
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?](?!\s)[^.!?\n]*)*(?:[.!?]\s+|\n\s*)?")


def sentences_of(text: str) -> list[str]:
    """The sentences of a text; joined, they are the text."""
    return [s for s in SENTENCE.findall(text) if s]


def run_hashes(sentences: list[str], run: int, min_words: int, long_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first sentence, end, hash) of each run to compare; case and white space don't count.

    Beside runs of ``run`` sentences these are the shortest with ``long_words``
    words from each sentence on, and up to each sentence. Together they cover
    every sentence of any passage that long, and none reaches beyond it.
    """
    words = [s.lower().split() for s in sentences]
    each = np.array([xxh64_intdigest(" ".join(w)) for w in words], np.uint64)
    total, places = np.cumsum([0, *map(len, words)]), np.arange(len(words) + 1)
    pairs = places[:-run][total[run:] - total[:-run] >= min_words]
    ends = np.searchsorted(total, total + long_words)
    starts = np.searchsorted(total, total - long_words, "right") - 1
    onward, back = ends < len(total), starts >= 0
    first = np.concatenate([pairs, places[onward], starts[back]])
    end = np.concatenate([pairs + run, ends[onward], places[back]])
    first, end = np.divmod(np.unique(first * len(total) + end), len(total))
    return first.astype(np.int32), end.astype(np.int32), SpanHashes(each).of(first, end).view(np.int64)


def _runs(docs: DataFrame, run: int, min_words: int, long_words: int) -> DataFrame:
    """_row, doc_id, at, end, run_hash of every run of sentences to compare."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [run_hashes(sentences_of(t.as_py()), run, min_words, long_words) for t in batch.column(2)]
            which = np.repeat(np.arange(len(found)), [len(at) for at, _, _ in found])
            if len(which):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(which)), batch.column(1).take(pa.array(which)),
                     *(pa.array(np.concatenate(x)) for x in zip(*found))],
                    [ROW, "doc_id", "at", "end", "run_hash"])

    rows = number_rows(docs).select(ROW, F.col("doc_id").cast("long"), whole_text().alias("text"))
    return rows.mapInArrow(of_batches, f"{ROW} long, doc_id long, at int, end int, run_hash long")


def remove_shared_passages(docs: DataFrame, run: int = RUN, min_words: int = MIN_WORDS, long_words: int = LONG_WORDS) -> DataFrame:
    """Documents without the sentences of passages that stand earlier in the table.

    ``docs`` has doc_id and text; other columns are ignored. Passages are
    ``run`` sentences with ``min_words`` words or more, and any number of
    sentences with ``long_words`` words or more; earlier is a smaller doc_id or,
    in the same document, an earlier sentence. The result has
    one row per input row: doc_id, n_sentences, n_removed, n_spans (gapless
    stretches of removed sentences) and text (what is left, unchanged). A null
    text counts as empty; null doc_ids come last. Runs are equal if their 64-bit
    hashes are, so a chance match is to be expected only beyond some 10^9 runs.
    """
    runs = store(_runs(docs, run, min_words, long_words), "runs")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW, "at")
    repeated = store(
        runs.groupBy("run_hash").agg(F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1")
        .select("run_hash", F.col(f"first.{ROW}").alias("first_row"), F.col("first.at").alias("first_at")), "repeated")
    later = runs.join(repeated, "run_hash").where((F.col(ROW) != F.col("first_row")) | (F.col("at") != F.col("first_at")))
    removed = later.groupBy(ROW).agg(F.collect_set(F.struct("at", "end")).alias("removed"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, texts = [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                sentences = sentences_of(text.as_py())
                edges = np.zeros(len(sentences) + 1, np.int64)
                if runs.is_valid:
                    np.add.at(edges, runs.values.field("at").to_numpy(), 1)
                    np.add.at(edges, runs.values.field("end").to_numpy(), -1)
                gone = np.cumsum(edges) > 0
                counts.append((len(sentences), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum())))
                texts.append("".join(s for s, g in zip(sentences, gone) if not g))
            columns = np.array(counts, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns), pa.array(texts, pa.string())],
                ["doc_id", "n_sentences", "n_removed", "n_spans", "text"])

    rows = number_rows(docs).select(ROW, F.col("doc_id").cast("long"), whole_text().alias("text"))
    return rows.join(removed, ROW, "left").select("doc_id", "text", "removed").mapInArrow(
        of_batches, "doc_id long, n_sentences long, n_removed long, n_spans long, text string")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated passages."""
    return remove_shared_passages(spark.read.parquet(f"{folder}/documents.parquet"))
