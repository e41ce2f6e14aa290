"""Near-duplicates by SimHash fingerprints and multi-index hashing.

Documents become 64-bit fingerprints of their word shingles. Two fingerprints
that differ in at most four bits differ in at most one bit within one of three
segments. So each distinct fingerprint is filed under the value of each
segment and looked up under all values within one bit of it; what meets under a
value is compared in full. Links then form components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from sifter.llm.graph import components
from sifter.llm.rows import ROW, filter_rows, number_rows, whole_text
from sifter.session import store

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Lower-cases A-Z and leaves all other bytes alone.
LOWER_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Shingles whose bits are counted at a time.
BLOCK = 1 << 15
#: From this many fingerprints under one value on, they are linked by search instead of in pairs.
LARGE_RUN = 32


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text, as a signed integer; 0 without words."""
    words = text.encode().translate(LOWER_CASE).split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    starts = [0, *(ends[: len(last) - 1] + 1).tolist()]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(starts), BLOCK):
        hashes = b"".join([xxh64_digest(joined[s:e], SEED) for s, e in zip(starts[i:i + BLOCK], last[i:i + BLOCK])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """_row, doc_id and fingerprint (long) of each document."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints, pa.int64())], [ROW, "doc_id", "fingerprint"])

    rows = number_rows(docs).select(ROW, F.col("doc_id").cast("long"), whole_text().alias("text"))
    return rows.mapInArrow(of_batches, f"{ROW} long, doc_id long, fingerprint long")


def _segments(max_bits: int, count: int) -> list[tuple[int, int, bool]]:
    """(first bit, bits, whether to look one bit around) of each segment.

    Were all segments further apart than looked for, the fingerprints would
    differ in more than ``max_bits``.
    """
    if not count <= max_bits + 1 <= 2 * count:
        raise ValueError(f"{count} segments can't find {max_bits} bits within one bit of a segment")
    edges = [64 * i // count for i in range(count + 1)]
    around = max_bits + 1 - count
    return [(edges[i], edges[i + 1] - edges[i], i < around) for i in range(count)]


def _values(number: int, first: int, bits: int, around: bool) -> Column:
    """The values, marked with the segment's number, under which a fingerprint is filed and looked up."""
    value = F.shiftrightunsigned("fingerprint", first).bitwiseAND((1 << bits) - 1)
    found = F.array(value)
    if around:  # of two values one bit apart, the one that lacks the bit looks for the other
        lacking = F.filter(F.array(*[F.lit(1 << i) for i in range(bits)]), lambda bit: value.bitwiseAND(bit) == 0)
        found = F.concat(found, F.transform(lacking, lambda bit: value + bit))
    return F.transform(found, lambda v: v + (number << 58))


def links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all that differ in ``max_bits`` or fewer.

    ``prints`` has one column of distinct longs. Fingerprints under one segment
    value that all resemble each other get a tree of links, not all pairs.
    """
    values = [_values(i, *segment) for i, segment in enumerate(_segments(max_bits, segments))]
    filed = prints.select("fingerprint", F.explode(F.concat(*values)).alias("value"))

    def of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            found = np.concatenate([found, batch.column(1).to_numpy()])
            open_run = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield _run_links(keys[:open_run], found[:open_run], max_bits)
            keys, found = keys[open_run:], found[open_run:]
        yield _run_links(keys, found, max_bits)

    ordered = filed.repartition("value").sortWithinPartitions("value").select("value", "fingerprint")
    return ordered.mapInArrow(of_runs, "a long, b long").distinct()


def _run_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within each run of equal sorted keys."""
    prints = prints.view(np.uint64)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(keys)])
    pairs = [np.empty((0, 2), np.uint64)]
    small = np.repeat(sizes < LARGE_RUN, sizes)
    k, p = keys[small], prints[small]
    for step in range(1, LARGE_RUN):
        near = np.flatnonzero((k[step:] == k[:-step]) & (np.bitwise_count(p[step:] ^ p[:-step]) <= max_bits))
        pairs.append(np.stack([p[near], p[near + step]], axis=1))
    for start, size in zip(starts[sizes >= LARGE_RUN], sizes[sizes >= LARGE_RUN]):
        pairs.append(_tree(np.unique(prints[start:start + size]), max_bits))
    out = np.concatenate(pairs).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], ["a", "b"])


def _tree(left: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that connect what ``max_bits`` connects; each fingerprint is reached once."""
    pairs, reached = [np.empty((0, 2), np.uint64)], []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        near = np.bitwise_count(left ^ at) <= max_bits
        hits = left[near]
        if len(hits):
            pairs.append(np.stack([np.full(len(hits), at), hits], axis=1))
            reached.extend(hits)
            left = left[~near]
    return np.concatenate(pairs)


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate component of each document.

    ``docs`` has doc_id and text; other columns are ignored. The result has one
    row per input row: _row, doc_id, fingerprint (16 hex digits), component_id
    (the smallest doc_id reachable over links of at most ``max_bits`` differing
    bits) and first (whether the row stands for its component). Null, empty and
    wordless texts have fingerprint zero, which links like any other; null
    doc_ids rank last.
    """
    prints = store(fingerprints(docs, shingle_words), "fingerprints")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    distinct = prints.groupBy("fingerprint").agg(F.min(rank).alias("least"))
    roots = components(links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    placed = store(distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "placed")
    groups = placed.groupBy("root").agg(F.min("least").alias("least"))
    named = placed.select("fingerprint", "root").join(groups, "root").select("fingerprint", "least")
    return prints.join(named, "fingerprint").select(
        ROW, "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("least.doc_id").alias("component_id"), (F.col(ROW) == F.col(f"least.{ROW}")).alias("first"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, of each near-duplicate component."""
    first = near_copies(docs).where("first").select(ROW)
    return filter_rows(docs, first)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate components of all documents."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet")).drop(ROW, "first")
