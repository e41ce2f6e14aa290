"""Packing of documents into training sequences by minimum bin slack.

Documents are tokenised and cut into full windows; what remains of each is
packed. A window starts from the longest remaining piece. Which other lengths
fill it closest to capacity is a subset-sum problem over the counts of the
remaining lengths, solved on a bitset: bit s says that some pieces add up to s.
Walking back through the bitsets gives how many pieces of each length to take,
and the same choice is used as often as the counts allow. A window that no
choice fills is closed by cutting one more piece.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.rows import whole_text

CAPACITY = 2048
END_OF_DOCUMENT = 1
#: Tokens that wait for packing at a time in one task.
POOL_TOKENS = 1 << 22
RANKS, SPECIAL = "byte_bpe_50k.tiktoken", {"<|endoftext|>": 50256}
SLOW_TOKENIZER = "byte_bpe_50k.json"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


@lru_cache(maxsize=1)
def encoding(tokenizer_dir: str):
    """The byte-level BPE tokenizer of the folder."""
    import tiktoken

    with open(os.path.join(tokenizer_dir, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def slow_encoding(tokenizer_dir: str):
    """The same tokenizer in a slower library that takes any text."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(tokenizer_dir, SLOW_TOKENIZER))


def token_ids(text: str, tokenizer_dir: str) -> list[int]:
    """The ids of a text. The fast library gives up on some hundred thousand white-space characters in a row."""
    try:
        return encoding(tokenizer_dir).encode(text, allowed_special="all")
    except ValueError:
        return slow_encoding(tokenizer_dir).encode(text, add_special_tokens=False).ids


def choose(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` closest, given how many there are of each.

    ``lengths`` holds the keys of ``counts`` from the longest to the shortest.
    """
    reachable, steps, goal = 1, [], 1 << room
    for length in lengths:
        if length > room:
            continue
        left, take = min(counts[length], room // length), 1
        while left:  # counts in binary parts: 1, 2, 4 ... and the rest
            take = min(take, left)
            steps.append((length, take, reachable))
            reachable |= reachable << length * take & 2 * goal - 1
            left, take = left - take, take * 2
        if reachable & goal:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


class Packer:
    """Pieces of documents that wait for a window, by length."""

    def __init__(self, first_sequence: int) -> None:
        self.waiting: dict[int, list[tuple]] = {}
        self.tokens, self.sequence, self.rows = 0, first_sequence, []

    def add(self, doc_id: int | None, ids: np.ndarray, capacity: int) -> None:
        """Emit the full windows of a document and keep what remains."""
        full = len(ids) // capacity * capacity
        for start in range(0, full, capacity):
            self._emit([(doc_id, start, ids[start:start + capacity], len(ids))])
        if full < len(ids):
            self._keep((doc_id, full, ids[full:], len(ids)))

    def pack(self, capacity: int) -> None:
        """Fill windows for as long as the waiting pieces hold enough tokens."""
        lengths = sorted(self.waiting, reverse=True)
        while self.tokens >= capacity:
            while not self.waiting.get(lengths[0]):
                lengths.pop(0)
            longest = lengths[0]
            if longest > capacity:
                self._cut(longest, capacity, lengths)
                continue
            counts = {length: len(self.waiting[length]) for length in lengths}
            counts[longest] -= 1
            chosen = choose(counts, lengths, capacity - longest)
            chosen[longest] = chosen.get(longest, 0) + 1
            slack = capacity - sum(length * n for length, n in chosen.items())
            times = 1 if slack else min(len(self.waiting[length]) // n for length, n in chosen.items())
            for _ in range(times):
                window = [self._take(length) for length, n in chosen.items() for _ in range(n)]
                if slack:  # every piece left is longer than the slack, or it would have been chosen
                    length = next(x for x in reversed(lengths) if self.waiting.get(x))
                    self._cut(length, slack, lengths)
                    window.append(self._take(slack))
                self._emit(window)
            lengths = [length for length in lengths if self.waiting.get(length)]

    def finish(self, capacity: int) -> None:
        """Pack everything: the last tokens go into sequences whose lengths are powers of two, without padding."""
        while capacity:
            self.pack(capacity)
            capacity //= 2

    def _keep(self, piece: tuple) -> None:
        self.waiting.setdefault(len(piece[2]), []).append(piece)
        self.tokens += len(piece[2])

    def _take(self, length: int) -> tuple:
        self.tokens -= length
        return self.waiting[length].pop()

    def _cut(self, length: int, at: int, lengths: list[int]) -> None:
        doc_id, start, ids, total = self._take(length)
        for piece in ((doc_id, start, ids[:at], total), (doc_id, start + at, ids[at:], total)):
            self._keep(piece)
            if len(piece[2]) not in lengths:
                lengths.append(len(piece[2]))
        lengths.sort(reverse=True)

    def _emit(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in window:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def emitted(self) -> pa.RecordBatch:
        """The rows since the last call."""
        columns = list(zip(*self.rows)) or [[]] * 7
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          [c.split()[0] for c in SCHEMA.split(", ")])


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY,
                   pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """The pieces into which documents are cut and the sequences that hold them.

    ``docs`` has doc_id and text; other columns are ignored. Each document is
    its token ids and an end token. The result has one row per piece: doc_id,
    start (its document's tokens before it), length, ids_crc32, doc_tokens,
    sequence_id, offset (place in the sequence). All sequences hold ``capacity``
    (a power of two) tokens but the last few of each task, whose lengths are
    smaller powers of two. Tasks pack what they read, so no token is shuffled,
    and hold at most ``pool_tokens`` and one document. A null or empty text is a
    lone end token.
    """

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(text.as_py(), tokenizer_dir)
                ids.append(END_OF_DOCUMENT)
                packer.add(doc_id, np.array(ids, "<u4"), capacity)
                if packer.tokens >= pool_tokens:
                    packer.pack(capacity)
                if len(packer.rows) >= 1 << 16:
                    yield packer.emitted()
        packer.finish(capacity)
        yield packer.emitted()

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(of_partition, SCHEMA)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
