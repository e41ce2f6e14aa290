"""Perplexity under an interpolated, modified Kneser-Ney model of any order.

Grams are stretches of so many tokens. Chunks of documents send their longest
grams to buckets twice: by all but the last token, where a bucket learns how
often each follows its context, and by all but the first, where it learns how
many different tokens stand before the rest. What still shorter grams need is
summed from the distinct grams that are one token longer. Each bucket is a
sorted hash array that its worker maps into memory and looks up for every chunk
that asks. Each chunk then scores its own texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.chunks import (SCHEMA, SortedTable, bucket_count, by_bucket, chunked, message_rows, opened, pack,
                               rows_by_chunk, unpack)
from sifter.llm.folds import fold
from sifter.llm.rows import split_alike, whole_text
from sifter.llm.textbytes import LOWER_CASE, WHITE_SPACE, mixed, slabs, word_hashes, word_spans
from sifter.session import shuffles_removed, store

HELD_OUT_FOLDS, HELD_OUT = 7, 2
#: Hashes of the end of a text, which is a token, and of its start, which only precedes one.
END, START = np.uint64(0xE7D1), np.uint64(0x57A27)
#: Tokens in the longest grams.
ORDER = 3
#: Passes over the texts to count what stands before grams just below the longest. Each handles its share of the
#: buckets and frees their disk, of which this exchange takes the most.
PASSES = 2
ANSWER, ASK, STATISTICS, TALLY = range(4)
#: What longer grams say about one: its hash, how often a token follows it, how many do once, twice and more often,
#: and how many it follows.
KNOWN = [np.uint64, np.uint64, *[np.uint32] * 4]
#: What a chunk hears of a gram: how often it occurs, then of its context if it is one of the longest, else of itself,
#: what longer grams say.
ANSWERED = KNOWN


class Tokens:
    """The tokens of a chunk's texts, by number, with the stretches that end at each."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        parts, owners = [], []
        for first, data, offsets in slabs(batch.column("text")):
            data = LOWER_CASE[data]
            starts, ends, texts = word_spans(~WHITE_SPACE[data], offsets)
            last = np.searchsorted(texts, np.arange(1, len(offsets)))
            parts.append(np.insert(word_hashes(data, starts, ends), last, END))
            owners.append(np.insert(texts, last, np.arange(len(offsets) - 1)) + first)
        self.tokens, self.text = np.concatenate(parts), np.concatenate(owners)
        self.begins = np.flatnonzero(np.r_[True, self.text[1:] != self.text[:-1]])
        self.training = batch.column("training").to_numpy(zero_copy_only=False)[self.text]

    @cached_property
    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """A number for each token and for the start of a text, and the hash of each number, ascending."""
        return pd.factorize(np.append(self.tokens, START), sort=True)

    def grams(self, size: int) -> Grams:
        """The distinct grams of a size; before a text stand as many starts as needed."""
        numbers, words = self.numbered
        columns = [numbers]
        for _ in range(size - 1):
            after = columns[0]
            before = np.r_[after[-1:], after[:-2], after[-1:]]
            before[self.begins] = after[-1]
            columns.insert(0, before)
        return Grams(words, columns, self.begins)


class Grams:
    """Distinct grams in the order of their first tokens, and which of them ends at each token (``at``) and before it (``context``)."""

    def __init__(self, words: np.ndarray, columns: list[np.ndarray], begins: np.ndarray) -> None:
        hashes, before, last = _gram_hashes([words[c] for c in columns])
        numbers, distinct = pd.factorize(hashes)
        first = np.empty(len(distinct), np.int64)
        first[numbers[::-1]] = np.arange(len(numbers))[::-1]
        order = np.sort(columns[0][first] << 32 | np.arange(len(first))) & 0xFFFFFFFF  # by number, then by place
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        first = first[order]
        self.hashes, self.before, self.last = distinct[order], before[first], last[first]
        self.tokens = [words[c[first]] for c in columns]
        numbers = place[numbers]
        self.at = numbers[:-1]
        self.context = np.r_[numbers[-1], numbers[:-2]]
        self.context[begins] = numbers[-1]


def _joined(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of grams, given those of all but their last token and of all but their first."""
    return mixed(mixed(before) + last)


def _gram_hashes(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of grams, of all but their last token and of all but their first, given a column of hashes for each token."""
    if len(columns) == 1:
        return columns[0], np.zeros_like(columns[0]), columns[0]
    while len(columns) > 2:
        columns = [_joined(a, b) for a, b in pairwise(columns)]
    return _joined(*columns), *columns


def _steps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=np.uint64(0))


def _short(hashes: np.ndarray) -> np.ndarray:
    """Half of each token's hash, to tell apart the tokens beside one gram, which has its whole hash."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _ask_longest(size: int, buckets: int):
    """Sends each chunk's longest grams to buckets by their contexts."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch in chunked(batches):
            tokens = Tokens(batch)
            grams = tokens.grams(size)
            seen = np.bincount(grams.at[tokens.training], minlength=len(grams.hashes)).astype(np.uint32)
            yield message_rows([(ASK, b, chunk, pack(_steps(grams.before[at]), _short(grams.tokens[-1][at]), seen[at]))
                                for b, at in by_bucket(grams.before % np.uint64(buckets))])

    return of_partition


def _ask(size: int, order: int, buckets: int, turn: int = 0, turns: int = 1):
    """Sends each chunk's grams to buckets; those just below the longest once for each token that stands before them.

    Of several turns, each asks its share of the buckets.
    """

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch in chunked(batches):
            tokens = Tokens(batch)
            grams = tokens.grams(size + (size == order - 1))
            seen = np.bincount(grams.at[tokens.training], minlength=len(grams.hashes)).astype(np.uint32)
            _, before, last = _gram_hashes(grams.tokens[-size:])
            hashes = grams.last if size == order - 1 else grams.hashes
            hashes = hashes % np.uint64(buckets)
            mine, rows = np.flatnonzero(hashes % np.uint64(turns) == turn), []
            for b, at in by_bucket(hashes[mine]):
                at = mine[at]
                at = at[np.argsort(last[at], kind="stable")]
                rows.append((ASK, b, chunk, pack(_steps(last[at]), before[at], _short(grams.tokens[0][at]), seen[at])))
            yield message_rows(rows)

    return of_partition


def how_often(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3, 4, and more."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:6]


def _tally(numbers: np.ndarray) -> list[tuple[int, int, int, bytes]]:
    """Rows whose place is in ``bucket`` and whose number, to be summed over all tasks, is in ``chunk``."""
    return [(TALLY, i, int(n), b"") for i, n in enumerate(numbers)]


def _summed(rows: DataFrame) -> np.ndarray:
    sums = rows.where(f"kind = {TALLY}").groupBy("bucket").agg(F.sum("chunk").alias("n")).orderBy("bucket")
    return np.array([r.n for r in sums.collect()] or [0] * 8)


def _asked(messages: pa.Table, *kinds: type) -> Iterator[list]:
    """The chunk that asks and its columns, of which the first comes as steps."""
    for kind, chunk, payload in zip(*(messages.column(c).to_pylist() for c in ("kind", "chunk", "payload"))):
        if kind == ASK:
            steps, *values = unpack(payload, np.uint64, *kinds)
            yield [chunk, np.cumsum(steps), *values]


def _answer(bucket: int, chunk: int, values: list[np.ndarray]) -> tuple[int, int, int, bytes]:
    return ANSWER, bucket, chunk, pack(*(v.astype(k) for v, k in zip(values, ANSWERED)))


def _by_count(counts: np.ndarray) -> list[np.ndarray]:
    """Counts, and whether each is one, two, or more."""
    return [counts, counts == 1, counts == 2, counts >= 3]


def _count_longest():
    """Answers each chunk how often its longest grams occur, and what follows their contexts. A bucket has all grams of a context."""

    def of_bucket(messages: pa.Table) -> pa.Table:
        chunks, contexts, tokens, seen = zip(*_asked(messages, np.uint32, np.uint32))
        hashes = [_joined(context, token.astype(np.uint64)) for context, token in zip(contexts, tokens)]
        table = SortedTable(np.concatenate(hashes), np.concatenate(seen))
        counts = np.asarray(table.values[0])
        followed = SortedTable(np.concatenate(contexts)[table.first], *_by_count(counts))
        bucket = messages.column("bucket")[0].as_py()
        rows = [_answer(bucket, chunk, [*table.of(whole), *followed.of(before), np.zeros(len(whole))])
                for chunk, whole, before in zip(chunks, hashes, contexts)]
        return pa.Table.from_batches([message_rows(rows + _tally(how_often(counts)))])

    return of_bucket


def _count(size: int, order: int, buckets: int):
    """Answers each chunk with what is known of its grams, and sums up what the distinct ones say about shorter grams.

    Chunks ask for a gram just below the longest once for each token before it.
    """

    def of_bucket(messages: pa.Table) -> pa.Table:
        chunks, lasts, befores, firsts, seen = zip(*_asked(messages, np.uint64, np.uint32, np.uint32))
        wanted = [_joined(before, last) if size > 1 else last for before, last in zip(befores, lasts)]
        hashes, before, last, first, times = (np.concatenate(x) for x in (wanted, befores, lasts, firsts, seen))
        table = SortedTable(hashes, times)
        if size == order - 1:
            distinct = SortedTable(_joined(hashes, first.astype(np.uint64)), times)
            statistics = SortedTable(hashes[distinct.first], *[np.zeros(len(distinct.first))] * 4, np.asarray(distinct.values[0]) > 0)
        else:
            told = [unpack(p, *KNOWN) for kind, p in zip(messages.column("kind").to_pylist(), messages.column("payload"))
                    if kind == STATISTICS] or [[np.empty(0, k) for k in KNOWN]]
            told = [(np.cumsum(steps), *values) for steps, *values in told]
            statistics = SortedTable(*(np.concatenate(x) for x in zip(*told)))
        bucket = messages.column("bucket")[0].as_py()
        rows = []
        for chunk, asked in zip(chunks, wanted):
            asked = np.unique(asked)
            rows.append(_answer(bucket, chunk, [*table.of(asked), *statistics.of(asked)]))

        known, counts = np.asarray(table.values[0]), statistics.of(table.hashes)[-1]
        rows += _tally(np.r_[how_often(counts), known.sum(), np.count_nonzero(known), counts.sum()])
        if size > 1:
            learnt = counts > 0
            before, last, counts = before[table.first[learnt]], last[table.first[learnt]], counts[learnt]
            none = np.zeros(len(counts), np.int64)
            shorter = SortedTable(np.concatenate([before, last]), *(np.concatenate([v, none]) for v in _by_count(counts)),
                                  np.concatenate([none, none + 1]))
            for target, at in by_bucket(shorter.hashes % np.uint64(buckets)):
                values = [_steps(shorter.hashes[at]), *(v[at] for v in shorter.values)]
                rows.append((STATISTICS, target, -1, pack(*(v.astype(k) for v, k in zip(values, KNOWN)))))
        return pa.Table.from_batches([message_rows(rows)])

    return of_bucket


def discounts(tally: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2, and 3 or more, given how many counts are 1, 2, 3, 4 ..."""
    one, two, three, four = (max(float(n), 1e-9) for n in tally[:4])
    ratio = one / (one + 2 * two)
    off = [1 - 2 * ratio * two / one, 2 - 3 * ratio * three / two, 3 - 4 * ratio * four / three]
    return np.array([0.0, *(min(max(d, 0.1), n + 0.9) for n, d in enumerate(off))])


@dataclass
class Totals:
    """What the model knows of the whole training corpus; discounts are by size of gram, from 1."""

    tokens: int
    vocabulary: int
    discounts: list[np.ndarray]
    pairs: int
    follow_tally: np.ndarray

    def follow_share(self, follows: np.ndarray) -> np.ndarray:
        """The lowest-order probability of words that follow so many others; unknown words share one place."""
        if not self.pairs:
            return np.full(len(follows), 1 / (self.vocabulary + 1))
        spare = float(self.discounts[0][1:] @ self.follow_tally)
        kept = follows - self.discounts[0][np.minimum(follows, 3)]
        return (kept + spare / (self.vocabulary + 1)) / self.pairs


def _score(totals: Totals, buckets: int):
    order = len(totals.discounts)

    def of_chunk(rows: pa.Table, answers: pa.Table) -> pa.Table:
        batch = opened(rows.column("rows")[0])
        tokens = Tokens(batch)
        sizes, where = answers.column("kind").to_numpy(), answers.column("bucket").to_numpy()
        payloads = {(k, b): p for k, b, p in zip(sizes, where, answers.column("payload"))}
        for size in range(1, order + 1):
            grams = tokens.grams(size)
            known = np.zeros((len(ANSWERED), len(grams.hashes)), np.int64)
            for bucket, at in by_bucket((grams.before if size == order else grams.hashes) % np.uint64(buckets)):
                if size < order:
                    at = at[np.argsort(grams.hashes[at])]
                known[:, at] = unpack(payloads[size, bucket], *ANSWERED)
            count, followed, once, twice, often, follows = known
            left = np.stack([once, twice, often], axis=1) @ totals.discounts[min(size, order - 1)][1:]
            if size == order:
                total, spare = followed[grams.at], left[grams.at]
            if size == 1:
                seen = count[grams.at]
                share = totals.follow_share(follows)[grams.at]
            else:
                uses = (count if size == order else follows)[grams.at]
                kept = uses - totals.discounts[size - 1][np.minimum(uses, 3)]
                share = np.where(total > 0, (kept + spare * share) / np.maximum(total, 1), share)
            total, spare = followed[grams.context], left[grams.context]

        sums = lambda values: np.add.reduceat(values, tokens.begins)
        n_tokens = sums(np.ones(len(seen), np.int64))
        base = sums(np.log10(seen + 1.0)) - n_tokens * np.log10(totals.tokens + totals.vocabulary + 1)
        return pa.table({
            "doc_id": batch.column("doc_id"), "held_out": pa.array(~batch.column("training").to_numpy(zero_copy_only=False)),
            "n_tokens": n_tokens, "n_known": sums((seen > 0).astype(np.int64)),
            "train_tokens": np.full(len(n_tokens), totals.tokens), "base_score": base, "score": sums(np.log10(share))})

    return of_chunk


def score_texts(docs: DataFrame, training: Column, order: int = ORDER) -> DataFrame:
    """The log10 probability of each text under a model of the texts where ``training`` holds.

    ``docs`` has doc_id and text; other columns are ignored, and docs must be a
    stored table. Tokens are words between ASCII white space, in lower case (A-Z),
    and one end per text. The result has one row per input row: doc_id, held_out,
    n_tokens, n_known (tokens that training texts have), train_tokens (all of
    those texts), base_score (of single words, with one added to each count) and
    score (of the model, which judges a token by the ``order`` - 1 before it). A
    null text counts as empty: a lone end. Without training texts every token is
    unknown.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = docs.sparkSession
    split_alike(spark)
    buckets = bucket_count(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(training, F.lit(False)).alias("training"), whole_text().alias("text"))
    levels = {}
    with shuffles_removed(spark):
        for size in range(order, 0, -1):
            answered = _count_longest() if size == order else _count(size, order, buckets)
            turns = PASSES if size == order - 1 else 1
            parts = []
            for turn in range(turns):
                asked = texts.mapInArrow(_ask_longest(order, buckets) if size == order else _ask(size, order, buckets, turn, turns), SCHEMA)
                if size < order - 1:
                    asked = asked.union(levels[size + 1].where(f"kind = {STATISTICS}"))
                parts.append(store(asked.groupBy("bucket").applyInArrow(answered, SCHEMA), f"grams-{size}"))
            levels[size] = reduce(DataFrame.union, parts)

    tallies = [_summed(levels[size]) for size in range(1, order + 1)]
    words = tallies[0]
    totals = Totals(tokens=int(words[5]), vocabulary=int(words[6]), discounts=[discounts(t) for t in tallies], pairs=int(words[7]),
                    follow_tally=np.array([words[0], words[1], words[2:5].sum()]))
    answers = reduce(DataFrame.union, [
        level.where(f"kind = {ANSWER}").select(F.lit(size).alias("kind"), "bucket", "chunk", "payload") for size, level in levels.items()])
    return rows_by_chunk(texts).groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score(totals, buckets), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double")


def text_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of all documents, learnt from six sevenths of them."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), fold(HELD_OUT_FOLDS) != HELD_OUT)
