import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sifter.llm.chunks import message_rows, pack
from sifter.llm.suffix_index import ASK, BYTES, SuffixArrays, _find_repeats, remove_repeats

RNG = random.Random(11)


def prose(n):
    return "".join(RNG.choice("abcde ñ") for _ in range(n))


def expected(rows, length):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(data[i:i + length])
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()))
    return sorted(out, key=repr)


def make_rows():
    passage, other = prose(130), prose(400)
    rows = [(i, prose(RNG.randint(0, 500))) for i in range(20)]
    rows += [(30 + i, prose(RNG.randint(0, 200)) + passage[RNG.randint(0, 9):RNG.randint(105, 130)] + prose(90)) for i in range(25)]
    rows += [(60, other), (59, other), (61, other[:200] + "X" + other[201:]), (62, other[50:150]), (63, other[50:149]), (64, "a" * 350),
             (65, "ab" * 300), (66, None), (67, ""), (68, passage + passage), (69, "\0" * 120), (70, "\0" * 119 + "b"), (None, other)]
    return rows


@pytest.mark.parametrize("batch, partitions", [(1 << 17, 3), (64, 20)])
def test_removes_what_stands_earlier(documents, batch, partitions):
    rows = make_rows()
    got = remove_repeats(documents(rows, partitions), batch_strings=batch).collect()
    have = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got), key=repr)
    assert have == expected(rows, 100)


def test_levels_grow_geometrically():
    family, seen = SuffixArrays(), set()
    for _ in range(60):
        batch = [RNG.choice("abcdefgh") + RNG.choice("abcdefgh") + RNG.choice("abcdefgh") for _ in range(9)]
        old = family.add(np.array(batch, "S3"))
        for string, was in zip(batch, old):
            assert was == (string in seen)
            seen.add(string)
    sizes = [len(level) for level in family.levels]
    assert sum(sizes) == len(seen) and all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))


def test_many_strings_take_little_memory():
    """Four megabytes of segments, each anchor in two of them."""
    n, more = 30_000, 40
    row = np.arange(n)
    data = np.random.default_rng(3).integers(0, 256, n * (more + 100), np.uint8)
    places = pack(row, row, np.zeros(n, np.int64), np.full(n, more), (row // 2).astype(np.uint64))
    sent = pa.Table.from_batches([message_rows([(ASK, 0, 0, places), (BYTES, 0, 0, pack(data))])])
    tracemalloc.start()
    _find_repeats(100, 1 << 17)(sent)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * len(data)


def test_no_documents(documents):
    assert remove_repeats(documents([])).count() == 0
