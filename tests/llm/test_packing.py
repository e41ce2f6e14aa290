import os
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from sifter.llm.packing import choose, pack_documents, token_ids


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_choice_is_the_best_one():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(0, 3) for _ in range(5)}
        room = rng.randint(0, 80)
        chosen = choose(counts, sorted(counts, reverse=True), room)
        assert all(n <= counts[length] for length, n in chosen.items())
        sums = (sum(k * n for k, n in zip(counts, ns)) for ns in product(*(range(c + 1) for c in counts.values())))
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("run", [" ", "\n", "\t ", "\u3000"])
def test_long_runs_of_white_space_have_the_same_ids(tokenizer, run):
    text = "it's" + run * 2_000_000 + "<|endoftext|> b"
    assert token_ids(text, os.environ["TOKENIZER_DIR"]) == tokenizer.encode(text, add_special_tokens=False).ids


def test_sequences_hold_every_token_once(documents, tokenizer):
    rng = random.Random(0)
    words = ["naïve", "the", "<|endoftext|>", "x1", " ", "it's", "日本語", "\r\n", "a  b", "🙂", "don't", "1234"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 5, 90, 700, 3000])))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "a" * 5000), (103, " " * 999), (104, "\n" * 1_000_000), (None, "null id")]
    got = pack_documents(documents(rows), os.environ["TOKENIZER_DIR"], 256, 4096).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == {d for d, _ in rows}
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    lengths = []
    for rs in sequences.values():
        at = 0
        for r in sorted(rs, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        lengths.append(at)
    assert all(n & (n - 1) == 0 and n <= 256 for n in lengths)
    assert sum(n < 256 for n in lengths) <= 8 * 3
    assert pack_documents(documents([]), os.environ["TOKENIZER_DIR"]).count() == 0
