import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sifter.llm import token_files
from sifter.llm.token_files import TokenFiles, read_index, read_token_files, word_encoder, write_token_files

PIECES = ["a", "B", "É", "́", " ", "\n", "\x0b", "\x1c", "\x85", " ", "　", "İ", "Σ", "'s", "'", "1", ",",
          "<|endoftext|>", "<|", "한", "ᆫ", "🙂", "\x00", "​"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)


def whole_ids(tokenizer_file, text):
    """The ids by encoding a text in one piece."""
    return [*word_encoder(tokenizer_file, 1).tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_words_encoded_alone_give_the_ids_of_whole_texts(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_IDS", 500)
    rng, encoder = random.Random(5), word_encoder(tokenizer_file, 1)
    for _ in range(1000):
        texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(3)]
        ids, lengths = encoder.encode(pa.array(texts))
        expected = [whole_ids(tokenizer_file, text) for text in texts]
        assert ids.tolist() == sum(expected, []) and lengths.tolist() == list(map(len, expected))


def test_plain_words_are_encoded_in_pieces(tokenizer_file):
    rng, encoder = random.Random(8), word_encoder(tokenizer_file, 1)
    assert encoder.plain("Word-17,") and not any(map(encoder.plain, ["it's", "<|endoftext|>", "\x00", "é"]))
    for _ in range(300):
        text = "".join(rng.choices([*map(chr, range(128)), "the", "ING", "</w>", "<|endoftext|>"], k=40))
        assert encoder.encode(pa.array([text]))[0].tolist() == whole_ids(tokenizer_file, text)


def test_files_hold_all_documents_in_order(spark, documents, tokenizer_file, tmp_path):
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices(["the", "naïve", "日本語", "it's", "Word,"], k=rng.choice([0, 1, 50, 3000])))) for i in range(-20, 60)]
    rows += [(100, None), (101, " \n " * 700_000), (102, "a" * 300_000), (7, "again"), (7, "again"), (None, "no id"), (None, "nor here")]
    folder = str(tmp_path / "files")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several shards for few rows
    write_token_files(documents(rows), folder, tokenizer_file)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = read_token_files(spark, folder).orderBy("start").collect()
    assert sorted((r.doc_id is not None, r.doc_id, r.ids) if r.doc_id is not None else (False, 0, r.ids) for r in got) == sorted(
        (d is not None, d or 0, np.array(whole_ids(tokenizer_file, t), "<u4").tobytes()) for d, t in rows)
    assert [r.doc_id for r in got] == sorted((d for d, _ in rows), key=lambda d: (d is not None, d))
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    corpus = np.frombuffer(b"".join(r.ids for r in got), "<u4")
    opened = TokenFiles(folder)
    assert len(opened) == len(corpus) and len(opened.shards) > 1 and {s["width"] for s in opened.shards} == {2}
    for start in [0, 5, *opened.bases.tolist(), len(corpus) - 3, len(corpus)]:
        assert opened.read(start, 2048).tolist() == corpus[start:start + 2048].tolist()
    assert opened.read(0, len(corpus)).tolist() == corpus.tolist()


def test_no_documents_and_checksums(spark, documents, tokenizer_file, tmp_path):
    write_token_files(documents([]), str(tmp_path / "none"), tokenizer_file)
    assert read_index(str(tmp_path / "none")) == [] and read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert len(TokenFiles(str(tmp_path / "none"))) == 0
    documents([(3, "b b"), (1, None)]).write.parquet(str(tmp_path / "docs" / "documents.parquet"))
    got = {r.doc_id: r for r in token_files.corpus_tokens(spark, str(tmp_path / "docs")).collect()}
    ids = whole_ids(tokenizer_file, "b b")
    assert (got[1].start, got[1].n_tokens, got[3].start, got[3].n_tokens) == (0, 1, 1, len(ids))
    assert got[3].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
