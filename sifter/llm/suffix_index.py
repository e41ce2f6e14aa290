"""Byte-level dedup of long repeated strings with suffix arrays.

Strings of a fixed length that start anywhere are looked for everywhere else.
Each of them holds one k-gram with the smallest hash, its anchor, and equal
strings have equal anchors. So texts are cut into segments of neighbouring
strings with one anchor, and segments meet by anchor. Those whose anchor occurs
nowhere else can't repeat. The others go, batch by batch, into a family of suffix
arrays: the strings of a batch are sorted and scanned against all levels, then
become the lowest level, and levels of equal size merge. Each string is thus
merged only as often as the family has levels. A family holds the strings of a
few anchors, or of one that has many, and goes before the next one is built.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.chunks import (SCHEMA, SortedTable, bucket_count, by_bucket, chunked, message_rows, opened, pack,
                               rows_by_chunk, unpack)
from sifter.llm.rows import ROW, number_rows, whole_text
from sifter.llm.textbytes import SLAB_BYTES, SpanHashes, mixed, slabs
from sifter.session import store

MATCH_BYTES, ANCHOR_BYTES = 100, 32
#: Strings that get a suffix array of their own.
BATCH = 1 << 17
#: Strings whose anchors are looked for at a time, and the bits that their places take.
STEP, PLACE_BITS = 1 << 18, 24
NO_ID = 2**63 - 1
ANSWER, ASK, BYTES = range(3)


class SuffixArrays:
    """Sorted arrays of strings of one length, each level about twice as large as the next."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, strings: np.ndarray) -> np.ndarray:
        """Add a batch; which of its strings were there before, in the family or earlier in the batch."""
        array, first = np.unique(strings, return_index=True)
        old = np.ones(len(strings), bool)
        new = np.ones(len(array), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, array), len(level) - 1)
            new &= level[at] != array
        old[first[new]] = False
        if new.any():
            self.levels.append(array[new])
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            self.levels[-2:] = [np.sort(np.concatenate(self.levels[-2:]), kind="stable")]
        return old


@dataclass
class Segments:
    """Neighbouring strings that share an anchor: those that start from ``first`` to ``last`` of a text."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def segments_of(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> Segments:
    """All segments of a slab; places count from the start of the slab."""
    hashes = SpanHashes(data)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    found = []
    for start in range(0, len(data) - length + 1, STEP):
        stop = min(len(data), start + STEP + length - 1)
        places = np.arange(start, stop - gram + 1)
        grams = (hashes.sums[start + gram:stop + 1] - hashes.sums[start:stop - gram + 1]) * hashes.down[start:stop - gram + 1]
        grams = mixed(grams) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | (places - start).astype(np.uint64)
        size = 1  # the smallest of ever more neighbours
        while 2 * size <= length - gram + 1:
            grams = np.minimum(grams[:-size], grams[size:])
            size *= 2
        rest = length - gram + 1 - size
        grams = np.minimum(grams[:len(grams) - rest], grams[rest:])
        strings = np.flatnonzero(places[:len(grams)] + length <= ends[start:start + len(grams)])
        anchors = (grams[strings] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        new = np.flatnonzero(np.r_[True, (np.diff(anchors) != 0) | (np.diff(strings) != 1)][:len(strings)])
        found.append((strings[new] + start, strings[np.r_[new[1:], len(strings)][:len(new)] - 1] + start, anchors[new] + start))
    first, last, anchor = (np.concatenate(x) for x in zip(*found)) if found else np.empty((3, 0), np.int64)
    content = mixed(hashes.of(first, last + length) + (anchor - first).astype(np.uint64))
    return Segments(np.searchsorted(offsets, first, "right") - 1, first, last, hashes.of(anchor, anchor + gram), content)


def _ask_anchors(buckets: int, length: int, gram: int):
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch in chunked(batches):
            anchors, counts = _anchors(_all_segments(batch, length, gram))
            where = anchors % np.uint64(buckets)
            yield message_rows([(ASK, b, chunk, pack(np.diff(anchors[at], prepend=np.uint64(0)), (counts[at] > 1).astype(np.uint8)))
                                for b, at in by_bucket(where)])

    return of_partition


def _all_segments(batch: pa.RecordBatch, length: int, gram: int) -> list[tuple[int, np.ndarray, np.ndarray, Segments]]:
    return [(first, data, offsets, segments_of(data, offsets, length, gram)) for first, data, offsets in slabs(batch.column("text"))]


def _anchors(parts: list) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([s.anchor for *_, s in parts]), return_counts=True)


def _answer_anchors(asked: pa.Table) -> pa.Table:
    """Tells each chunk which of its anchors occur twice, in it or elsewhere."""
    questions = [unpack(p, np.uint64, np.uint8) for p in asked.column("payload")]
    questions = [(np.cumsum(steps), more) for steps, more in questions]
    places = SortedTable(np.concatenate([a for a, _ in questions]), np.concatenate([more for _, more in questions]).astype(np.int64) + 1)
    bucket = asked.column("bucket")[0].as_py()
    return pa.Table.from_batches([message_rows([
        (ANSWER, bucket, chunk, pack((places.of(anchors)[0] > 1).astype(np.uint8)))
        for chunk, (anchors, _) in zip(asked.column("chunk").to_pylist(), questions)])])


def _send_segments(buckets: int, length: int, gram: int):
    """Sends the segments that may repeat to their anchor's bucket; of equal ones in a chunk, the first."""

    def of_chunk(rows: pa.Table, answers: pa.Table) -> pa.Table:
        batch, chunk = opened(rows.column("rows")[0]), rows.column("chunk")[0].as_py()
        parts = _all_segments(batch, length, gram)
        anchors, _ = _anchors(parts)
        shared, told = np.zeros(len(anchors), bool), dict(zip(answers.column("bucket").to_pylist(), answers.column("payload")))
        for bucket, at in by_bucket(anchors % np.uint64(buckets)):
            shared[at] = unpack(told[bucket], np.uint8)[0] > 0
        anchors = anchors[shared]

        row, doc_id = (batch.column(c).to_numpy() for c in (ROW, "doc_id"))
        columns, texts = [], []
        for first, data, offsets, s in parts:
            at = np.flatnonzero(np.isin(s.anchor, anchors))
            text, begin = first + s.text[at], offsets[s.text[at]]
            columns.append((doc_id[text], row[text], s.first[at] - begin, s.last[at] - s.first[at], s.anchor[at], s.content[at]))
            texts.append((data, s.first[at]))
        which = np.repeat(np.arange(len(parts)), [len(c[0]) for c in columns])
        begins = np.concatenate([b for _, b in texts])
        doc_id, row, start, more, anchor, content = (np.concatenate(c) for c in zip(*columns))
        order = np.lexsort((start, row, doc_id, content))
        again = order[1:][content[order[1:]] == content[order[:-1]]]
        out = [(ANSWER, -1, chunk, pack(row[again], start[again], start[again] + more[again] + length))] if len(again) else []
        sent = np.setdiff1d(np.arange(len(row)), again)
        for bucket, at in by_bucket(anchor[sent] % np.uint64(buckets)):
            at = sent[at]
            out.append((ASK, bucket, chunk, pack(doc_id[at], row[at], start[at], more[at], anchor[at])))
            out.append((BYTES, bucket, chunk, pack(np.concatenate(
                [texts[p][0][b:b + n] for p, b, n in zip(which[at], begins[at], more[at] + length)]))))
        return pa.Table.from_batches([message_rows(out)])

    return of_chunk


def _contents(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of segments that stand one after another in ``data``, taken slab by slab to save memory."""
    hashes, row = np.empty(len(starts), np.uint64), 0
    while row < len(starts):
        last = max(row + 1, int(np.searchsorted(ends, starts[row] + SLAB_BYTES, "right")))
        slab = SpanHashes(data[starts[row]:ends[last - 1]])
        hashes[row:last] = slab.of(starts[row:last] - starts[row], ends[row:last] - starts[row])
        row = last
    return hashes


def _batches(order: np.ndarray, anchor: np.ndarray, strings: np.ndarray, size: int) -> Iterator[tuple[SuffixArrays, np.ndarray]]:
    """(family, segments) of about ``size`` strings or one segment, in which each anchor's segments keep their order.

    Equal strings have equal anchors, so a family is kept only while its last anchor goes on.
    """
    by_anchor = np.argsort(anchor, kind="stable")
    order, anchor, ends = order[by_anchor], anchor[by_anchor], np.cumsum(strings[by_anchor])
    groups = np.flatnonzero(np.r_[anchor[1:] != anchor[:-1], True][:len(anchor)]) + 1
    group_ends, row = ends[groups - 1], 0
    while row < len(order):
        before = ends[row - 1] if row else 0
        own, whole = np.searchsorted(groups, row, "right"), np.searchsorted(group_ends, before + size, "right") - 1
        stop = groups[max(own, whole)]
        family = SuffixArrays()
        while row < stop:
            before = ends[row - 1] if row else 0
            last = min(stop, max(row + 1, int(np.searchsorted(ends, before + size, "right"))))
            yield family, order[row:last]
            row = last


def _find_repeats(length: int, batch_strings: int):
    """Tells each chunk which stretches of its texts stand earlier."""

    def of_bucket(sent: pa.Table) -> pa.Table:
        kinds, chunks = sent.column("kind").to_pylist(), sent.column("chunk").to_pylist()
        asked = {c: unpack(p, *[np.int64] * 4, np.uint64) for k, c, p in zip(kinds, chunks, sent.column("payload")) if k == ASK}
        bytes_of = {c: unpack(p, np.uint8)[0] for k, c, p in zip(kinds, chunks, sent.column("payload")) if k == BYTES}
        chunk = np.repeat(list(asked), [len(a[0]) for a in asked.values()])
        doc_id, row, start, more, anchor = (np.concatenate(x) for x in zip(*asked.values()))
        data = np.concatenate([bytes_of[c] for c in asked])
        begin = np.cumsum(more + length) - more - length

        # Equal segments need no sorting: all but the first repeat as a whole.
        content = _contents(data, begin, begin + more + length)
        order = np.lexsort((start, row, doc_id))
        _, first = np.unique(content[order], return_index=True)
        own = np.zeros(len(order), bool)
        own[order[first]] = True
        found = [np.stack([chunk, row, start, start + more + length])[:, ~own]]

        # Of the rest, only those whose anchor stands in several segments can repeat in part.
        order = order[own[order]]
        _, inverse, counts = np.unique(anchor[order], return_inverse=True, return_counts=True)
        order = order[counts[inverse] > 1]
        for family, batch in _batches(order, anchor[order], more[order] + 1, batch_strings):
            size = more[batch] + 1
            owner = np.repeat(batch, size)
            shift = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
            views = np.lib.stride_tricks.sliding_window_view(data, length)[begin[owner] + shift]
            old = family.add(views.view(f"S{length}").ravel())
            edge = np.r_[True, owner[1:] != owner[:-1]]
            opens = np.flatnonzero(old & (edge | ~np.r_[False, old[:-1]]))
            closes = np.flatnonzero(old & np.r_[edge[1:] | ~old[1:], True])
            at = owner[opens]
            found.append(np.stack([chunk[at], row[at], start[at] + shift[opens], start[at] + shift[closes] + length]))
        chunk, row, start, end = np.concatenate(found, axis=1)
        return pa.Table.from_batches([message_rows([
            (ANSWER, -1, c, pack(row[at], start[at], end[at])) for c, at in _by_chunk(chunk)])])

    return of_bucket


def _by_chunk(chunk: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return by_bucket(chunk) if len(chunk) else iter(())


def _cut_repeats(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """What is left of each text of a chunk."""
    batch = opened(rows.column("rows")[0])
    told = [unpack(p, *[np.int64] * 3) for p in answers.column("payload")]
    row, start, end = (np.concatenate(x) for x in zip(*told)) if told else np.empty((3, 0), np.int64)
    order = np.argsort(row, kind="stable")
    row, start, end = row[order], start[order], end[order]
    numbers = batch.column(ROW).to_numpy()
    lows, highs = np.searchsorted(row, numbers), np.searchsorted(row, numbers, "right")
    out = []
    for first, data, offsets in slabs(batch.column("text")):
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]), first):
            text, own = data[a:b], slice(lows[i], highs[i])
            removed = np.zeros(len(text) + 1, np.int64)
            np.add.at(removed, start[own], 1)
            np.add.at(removed, end[own], -1)
            gone = np.cumsum(removed) > 0
            spans = int(np.count_nonzero(gone[1:] > gone[:-1])) + int(gone[0])
            left = text[~gone[:-1]].tobytes()
            out.append((len(text), len(text) - len(left), spans, hashlib.sha256(left).hexdigest(), left.decode(errors="replace")))
    n_bytes, n_removed, n_spans, digests, texts = zip(*out)
    doc_id = pa.array(batch.column("doc_id").to_numpy(), mask=batch.column("doc_id").to_numpy() == NO_ID)
    return pa.table({"doc_id": doc_id, "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                     "n_spans": pa.array(n_spans, pa.int64()), "kept_sha256": pa.array(digests), "text": pa.array(texts)})


def remove_repeats(docs: DataFrame, length: int = MATCH_BYTES, gram: int = ANCHOR_BYTES,
                   batch_strings: int = BATCH) -> DataFrame:
    """Texts without the bytes of strings that stand earlier in the table.

    ``docs`` has doc_id and text; other columns are ignored, and docs must be a
    stored table. Every string of ``length`` bytes within a text that also starts
    earlier (in a document with a smaller doc_id, or in the same one further
    left) goes; overlaps count, and strings are judged as they came. The result
    has one row per input row: doc_id, n_bytes, n_removed, n_spans (gapless
    stretches removed), kept_sha256 and text (what is left; a character cut in
    two shows as a replacement mark). A null text counts as empty; null doc_ids
    come last, and rows that repeat a doc_id in their order.
    """
    buckets = bucket_count(docs.sparkSession)
    texts = number_rows(docs).select(ROW, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), whole_text().alias("text"))
    answers = texts.mapInArrow(_ask_anchors(buckets, length, gram), SCHEMA).groupBy("bucket").applyInArrow(_answer_anchors, SCHEMA)
    sent = store(rows_by_chunk(texts).groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _send_segments(buckets, length, gram), SCHEMA), "segments")
    repeats = sent.where(f"kind != {ANSWER}").groupBy("bucket").applyInArrow(_find_repeats(length, batch_strings), SCHEMA)
    repeats = repeats.union(sent.where(f"kind = {ANSWER}"))
    return rows_by_chunk(texts).groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(
        _cut_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without strings of 100 bytes that stand earlier."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
