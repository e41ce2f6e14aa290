"""Benchmark decontamination: a BM25 index of test items, asked with every training passage.

The index is small and goes to the passages. Its items stand in blocks, and for
each term it knows the most that the term adds to any item of a block. A
passage skips all blocks whose sum of these bounds stays below the threshold
and scores the items of the others; none above the threshold is missed. What is
retrieved counts only if the passage holds both question and answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.rows import ROW, filter_rows, number_rows, whole_text
from sifter.llm.textbytes import LOWER_CASE, SpanHashes, mixed, slabs, word_spans

#: Letters, digits and characters beyond ASCII make words.
WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
SHINGLE_WORDS = 5
LEAST_OVERLAP = 0.8
#: Share of an item's own BM25 score that a passage must reach.
LEAST_SCORE = 0.6
K1, B = 1.2, 0.75
BLOCK_ITEMS, INDEX_ITEMS = 16, 1024
#: Most items whose indexes go along with one scan of the documents; more take further scans.
SCAN_ITEMS = 32 * INDEX_ITEMS
#: Shortest step from one passage to the next, in words; a passage is two steps long.
LEAST_STEP = 64


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """The hashed lower-cased words of each text."""
    out: list[np.ndarray] = []
    for _, data, offsets in slabs(pa.array(texts, pa.string())):
        data = LOWER_CASE[data]
        starts, ends, of = word_spans(WORD[data], offsets)
        out += np.split(SpanHashes(data).of(starts, ends), np.searchsorted(of, np.arange(1, len(offsets) - 1)))
    return out


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        total = mixed(total + words[i:i + len(total)])
    return total


def question_and_answer(words: np.ndarray, last_sentence: int) -> tuple[np.ndarray, np.ndarray]:
    """The item's words before its last sentence, and those of it; a lone sentence is halved."""
    cut = len(words) - last_sentence or (len(words) + 1) // 2
    return words[:cut], words[cut:]


def last_sentence_words(text: str) -> int:
    """How many words the last sentence of a text has."""
    sentences = [s for s in text.replace("?", ".").replace("!", ".").replace("\n", ".").split(".") if any(map(str.isalnum, s))]
    return len(word_hashes([sentences[-1]])[0]) if sentences else 0


@dataclass
class Part:
    """A question or an answer: its shingles, of fewer words where it is short."""

    size: int
    hashes: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray) -> Part:
        size = max(1, min(SHINGLE_WORDS, len(words)))
        return cls(size, np.unique(shingles(words, size)))

    def overlap(self, passage: np.ndarray) -> float:
        """The share of the part's shingles that a passage has; an empty part is no obstacle."""
        return float(np.isin(self.hashes, shingles(passage, self.size)).mean()) if len(self.hashes) else 1.0


class BlockMaxIndex:
    """An inverted index of test items with the bounds of each block."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        words = word_hashes([text for _, text in items])
        self.ids = [item_id for item_id, _ in items]
        self.parts = [[Part.of(p) for p in question_and_answer(w, last_sentence_words(text))]
                      for w, (_, text) in zip(words, items)]
        self.step = max(LEAST_STEP, max(map(len, words), default=0))
        self.blocks = -(-len(items) // BLOCK_ITEMS)
        average = sum(map(len, words)) / max(1, len(items)) or 1
        terms, owners, weights = [], [], []
        for item, of_item in enumerate(words):
            distinct, counts = np.unique(of_item, return_counts=True)
            terms.append(distinct)
            owners.append(np.full(len(distinct), item))
            weights.append(counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(of_item) / average)))
        term, self.item, weight = (np.concatenate(x) if x else np.empty(0) for x in (terms, owners, weights))
        self.vocabulary, term, frequency = np.unique(term.astype(np.uint64), return_inverse=True, return_counts=True)
        weight = weight * np.log1p((len(items) - frequency[term] + 0.5) / (frequency[term] + 0.5))
        own = np.bincount(self.item.astype(int), weight, minlength=len(items))
        order = np.lexsort((self.item, term))
        self.item = self.item[order].astype(np.int64)
        self.impact = (weight[order] / own[self.item]).astype(np.float32)
        self.first = np.searchsorted(term[order], np.arange(len(self.vocabulary) + 1))
        self.bounds = np.zeros((len(self.vocabulary), self.blocks), np.float32)
        np.maximum.at(self.bounds, (term[order], self.item // BLOCK_ITEMS), self.impact)

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, term) of the words that the index has."""
        if not len(self.vocabulary):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        places = np.flatnonzero(self.vocabulary[at] == hashes)
        return places, at[places]

    def search(self, starts: np.ndarray, terms: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
        """(passage, item, score) of all scores of at least ``least``.

        Passage i has the distinct terms from starts[i] on.
        """
        slack = least - 1e-4
        bound = np.add.reduceat(self.bounds[terms], starts, axis=0) if len(terms) else np.empty((0, self.blocks))
        ends = np.append(starts[1:], len(terms))
        reachable = bound >= slack
        for passage in np.flatnonzero(reachable.any(axis=1)):
            mine = terms[starts[passage]:ends[passage]]
            postings = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in mine])
            postings = postings[reachable[passage, self.item[postings] // BLOCK_ITEMS]]
            scores = np.bincount(self.item[postings], self.impact[postings])
            for item in np.flatnonzero(scores >= slack):
                yield int(passage), int(item), float(scores[item])


def matches(column: pa.StringArray, index: BlockMaxIndex, least_score: float, least_overlap: float) -> dict:
    """{(row, item): (score, question overlap, answer overlap)} of the best passage of each text and item."""
    found: dict = {}
    for first, data, offsets in slabs(column):
        data = LOWER_CASE[data]
        starts, ends, texts = word_spans(WORD[data], offsets)
        hashes = SpanHashes(data).of(starts, ends)
        text_starts = np.searchsorted(texts, np.arange(len(offsets)))
        # Passage p of a text holds its steps p and p + 1; each step is in two passages.
        steps = np.maximum(1, -(-np.diff(text_starts) // index.step))
        first_passage = np.concatenate([[0], np.cumsum(steps)])
        places, terms = index.known(hashes)
        step = (places - text_starts[texts[places]]) // index.step
        passage = first_passage[texts[places]] + step
        inner = step > 0
        size = max(1, len(index.vocabulary))
        pairs = np.unique(np.concatenate([passage * size + terms, (passage[inner] - 1) * size + terms[inner]]))
        passage, terms = np.divmod(pairs, size)
        passages, begins = np.unique(passage, return_index=True)
        for at, item, score in index.search(begins, terms, least_score):
            text = int(np.searchsorted(first_passage, passages[at], "right")) - 1
            begin = text_starts[text] + (passages[at] - first_passage[text]) * index.step
            words = hashes[begin:min(begin + 2 * index.step, text_starts[text + 1])]
            question, answer = (part.overlap(words) for part in index.parts[item])
            if min(question, answer) >= least_overlap:
                key = (first + text, item)
                found[key] = max(found.get(key, (0.0,)), (score, question, answer))
    return found


def contaminated(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE,
                 least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """The test items that documents hold.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. The result has one row per document row and item row found: _row,
    doc_id, item_id, score (BM25, as a share of the item's own), question_overlap
    and answer_overlap (shares of five-word shingles, or of all words of a
    shorter part). Null and empty texts hold nothing, and items without words are
    in nothing. No items or no documents give no rows.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), whole_text().alias("text")).where("text != ''")
    scans = max(1, math.ceil(items.count() / (0.8 * SCAN_ITEMS)))
    rows = number_rows(docs).select(ROW, F.col("doc_id").cast("long"), whole_text().alias("text"))
    schema = f"{ROW} long, doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    for scan in range(scans):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == scan).orderBy("item_id", "text").toArrow()
        texts = list(zip(part.column(0).to_pylist(), part.column(1).to_pylist()))
        indexes = [BlockMaxIndex(texts[i:i + INDEX_ITEMS]) for i in range(0, len(texts), INDEX_ITEMS)]
        found = found.union(rows.mapInArrow(_searching(indexes, least_score, least_overlap), schema))
    return found


def _searching(indexes: list[BlockMaxIndex], least_score: float, least_overlap: float):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in indexes:
                found = matches(batch.column(2), index, least_score, least_overlap)
                at = pa.array([row for row, _ in found], pa.int64())
                values = np.array(list(found.values()), float).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array([index.ids[i] for _, i in found], pa.int64()),
                     *map(pa.array, values)],
                    [ROW, "doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return of_batches


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a test item."""
    return filter_rows(docs, contaminated(docs, items), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every test item that stands in any document."""
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return contaminated(docs, items).drop(ROW)
