"""Token files for training: flat unsigned integers on disk, to be memory-mapped.

Documents are sorted by doc_id over all partitions, and each partition writes a
shard of three files: ``.ids`` holds the token ids of its documents one after
another, ``.offsets`` where each of them starts in there and the last one ends
(64-bit), and ``.docs`` their doc_ids. How many tokens stand before a shard is
the prefix sum of the shards before it. ``index.json`` lists shards and bases.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, count, islice
from tempfile import TemporaryFile
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.rows import whole_text
from sifter.session import scratch_path

if TYPE_CHECKING:
    from tokenizers import Tokenizer

END_OF_DOCUMENT = 1
TOKENIZER = "word_bpe_49k.json"
#: Bytes of text that are encoded together; a longer text comes alone.
SLICE_BYTES = 8 << 20
#: Token ids of distinct words that a Python worker remembers.
KNOWN_IDS = 1 << 21
#: Bytes of ids in a batch of rows that are read back.
READ_BYTES = 8 << 20
SHARD_SCHEMA = "shard int, name string, width int, documents long, null_ids long, tokens long"
SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


#: How a tokenizer may prepare texts for `WordEncoder` to hand it plain words in pieces.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Visible ASCII without the signs that open a contraction or a special token, and the pieces that SPLIT makes of it in lower case.
PLAIN, PIECES = re.compile("[!-&(-;=-~]+"), re.compile("[a-z]+|[0-9]|[^a-z0-9]+")


def takes_pieces(tokenizer: Tokenizer) -> bool:
    """Whether all that happens to a plain word before its pieces are encoded is lower-casing and SPLIT."""
    spec = json.loads(tokenizer.to_str())
    normalizers, splitters = ((spec[key] or {}).get(part, []) for key, part in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers")))
    return ([n["type"] for n in normalizers] == NORMALIZERS and normalizers[1]["pattern"] == {"Regex": r"\s+"}
            and [s["type"] for s in splitters] == ["Split", "ByteLevel"] and splitters[0]["pattern"] == {"Regex": SPLIT}
            and splitters[0]["invert"] and splitters[0]["behavior"] == "Removed"
            and not splitters[1]["use_regex"] and not splitters[1]["add_prefix_space"]
            and all(not PLAIN.fullmatch(token["content"]) and "<" in token["content"] for token in spec["added_tokens"]))


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, so each distinct word is encoded once and remembered."""

    def __init__(self, path: str, end_id: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        self.model, self.plain = self.tokenizer.model, PLAIN.fullmatch if takes_pieces(self.tokenizer) else lambda word: None
        self._forget()

    def _forget(self) -> None:
        """Start over with a vocabulary of one: the end of a document."""
        self.known, self.ids, self.ends = {None: 0}, array("I", [self.end_id]), array("q", [0, 1])

    def _places(self, words: list[str]) -> np.ndarray:
        """The place of each word in the vocabulary, which grows by those not seen before."""
        if len(self.ids) > KNOWN_IDS:
            self._forget()
        new = [word for word in words if word not in self.known]
        plain = [word for word in new if self.plain(word)]
        self._learn(plain, [[token.id for piece in PIECES.findall(word.lower()) for token in self.model.tokenize(piece)] for word in plain])
        others = [word for word in new if not self.plain(word)]
        self._learn(others, [encoded.ids for encoded in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _learn(self, words: list[str], encoded: list[list[int]]) -> None:
        self.known.update(zip(words, count(len(self.ends) - 1)))
        self.ends.extend(islice(accumulate(map(len, encoded), initial=len(self.ids)), 1, None))
        self.ids.extend(chain.from_iterable(encoded))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, lengths): the ids of all texts, the end of a document behind each, and how many each text has."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        places = self._places(words.dictionary.to_pylist())[words.indices.to_numpy()]
        text_ends = np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)
        places = np.insert(places, text_ends, 0)
        starts, lengths = np.array(self.ends)[places], np.diff(self.ends)[places]
        after = np.cumsum(lengths)
        ids = np.array(self.ids)[np.arange(after[-1]) + np.repeat(starts - after + lengths, lengths)]
        return ids, np.diff(after[text_ends + np.arange(len(texts))], prepend=0)


@lru_cache(maxsize=1)
def word_encoder(path: str, end_id: int) -> WordEncoder:
    """The encoder of a tokenizer file, kept from task to task."""
    return WordEncoder(path, end_id)


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in stretches whose column ``text`` holds up to ``limit`` bytes, or one row."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        last = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + limit, "right")))
        yield batch.slice(row, last - row)
        row = last


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a path or URI names, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def mapped(path: str, kind: str) -> np.ndarray:
    """A file as an array, memory-mapped; one in a remote store is copied to a nameless local file first."""
    system, place = file_system(path)
    if not system.get_file_info(place).size:
        return np.empty(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(place, kind, "r")
    with TemporaryFile() as copy, system.open_input_stream(place) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, kind, "r")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode ``docs`` (doc_id, text; other columns are ignored) into token files in a new ``folder``.

    The folder is on storage that all executors share. Documents come in
    ascending order of doc_id, null ids first; rows of equal ids all stay, in an
    order that follows from their texts. A null or empty text is a lone
    ``end_id``. Ids take two bytes where the vocabulary allows it, else four. A
    task that runs twice writes files of its own each time, and the index names
    those that count.
    """
    system, place = file_system(folder)
    system.create_dir(place)

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        encoder = word_encoder(tokenizer_file, end_id)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        shard, documents, nulls, tokens = context.partitionId(), 0, 0, 0
        name = f"shard-{shard:05d}-{context.taskAttemptId()}"
        system, place = file_system(f"{folder}/{name}")
        with (system.open_output_stream(f"{place}.ids") as ids_file, system.open_output_stream(f"{place}.docs") as docs_file,
              system.open_output_stream(f"{place}.offsets") as offsets_file):
            offsets_file.write(np.zeros(1, "<i8").tobytes())
            for part in (part for batch in batches for part in slices(batch)):
                ids, lengths = encoder.encode(part.column("text"))
                ids_file.write(ids.astype(f"<u{width}").tobytes())
                offsets_file.write((tokens + np.cumsum(lengths)).astype("<i8").tobytes())
                docs_file.write(pc.fill_null(part.column("doc_id"), 0).to_numpy().astype("<i8").tobytes())
                documents, nulls, tokens = documents + part.num_rows, nulls + part.column("doc_id").null_count, tokens + len(ids)
        columns = [[shard], [name], [width], [documents], [nulls], [tokens]]
        kinds = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         [c.split()[0] for c in SHARD_SCHEMA.split(", ")])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    keys = "doc_id", F.xxhash64("text")  # the hash splits an id that many rows share
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys, "text")
    shards = [row.asDict() for row in sorted(ordered.mapInArrow(of_partition, SHARD_SCHEMA).collect())]
    for shard, base in zip(shards, accumulate((s["tokens"] for s in shards), initial=0)):
        shard["base"] = base
    with system.open_output_stream(f"{place}/index.json") as index:
        index.write(json.dumps([s for s in shards if s["documents"]]).encode())


class TokenFiles:
    """Token files opened for a training loader: any stretch of the corpus, or the ids of one document."""

    def __init__(self, folder: str) -> None:
        self.folder, self.shards = folder, read_index(folder)
        self.bases = np.array([s["base"] for s in self.shards], np.int64)
        self.ids = [mapped(f"{folder}/{s['name']}.ids", f"<u{s['width']}") for s in self.shards]

    def __len__(self) -> int:
        """Tokens of the corpus."""
        return sum(map(len, self.ids))

    def read(self, start: int, length: int) -> np.ndarray:
        """The ids from token ``start`` on, also across shards; fewer than ``length`` at the corpus's end."""
        parts, shard = [np.empty(0, np.uint32)], max(0, int(np.searchsorted(self.bases, start, "right")) - 1)
        while length > 0 and shard < len(self.shards):
            part = self.ids[shard][start - self.bases[shard]:][:length]
            parts.append(part.astype(np.uint32))
            start, length, shard = start + len(part), length - len(part), shard + 1
        return np.concatenate(parts)


def read_index(folder: str) -> list[dict]:
    """The shards of token files in order, each with the number of tokens before it."""
    system, place = file_system(folder)
    with system.open_input_stream(f"{place}/index.json") as index:
        return json.loads(index.read())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the token files: doc_id, start (tokens of all documents before it), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers, whatever their width in the files.
    """

    def of_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            path = f"{folder}/{shard['name']}"
            ids, offsets, docs = mapped(f"{path}.ids", f"<u{shard['width']}"), mapped(f"{path}.offsets", "<i8"), mapped(f"{path}.docs", "<i8")
            row = 0
            while row < len(docs):
                last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + READ_BYTES // 4, "right")) - 1)
                ends = (offsets[row:last + 1] - offsets[row]) * 4
                data = ids[offsets[row]:offsets[last]].astype("<u4")
                doc_ids = pa.array(docs[row:last], mask=np.arange(row, last) < shard["null_ids"])
                texts = pa.Array.from_buffers(pa.large_binary(), last - row, [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(shard["base"] + offsets[row:last]), pa.array(np.diff(ends) // 4), texts],
                                                 [c.split()[0] for c in SCHEMA.split(", ")])
                row = last

    shards = [(s["name"], s["width"], s["null_ids"], s["base"]) for s in read_index(folder)]
    return spark.createDataFrame(shards, "name string, width int, null_ids long, base long").mapInArrow(of_shards, SCHEMA)


def corpus_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written as token files and read back, with a checksum of each one's ids.

    ``tokenizer_dir`` defaults to $TOKENIZER_DIR.
    """
    out = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), out,
                      os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
