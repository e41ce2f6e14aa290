import hashlib
import re

import pytest

from sifter.llm.exact_dedup import drop_exact_copies, exact_copies

LONG = "lorem ipsum dolor " * 40
ROWS = [(5, "a  b"), (3, "a b"), (9, "a\tb"), (1, None), (2, ""), (7, LONG), (8, LONG + "x"), (6, LONG), (4, "a b "),
        (10, "é" * 30), (11, "é" * 30), (None, "a b"), (12, "c"), (12, "c"), (13, " "), (14, LONG[:33] + "X" + LONG[34:])]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        first = min(i for i in ids if i is not None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, first, len(ids), digest) for i in ids]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_bytes, key_bits", [(16384, 64), (8, 64), (8, 2)])
def test_groups_equal_texts(documents, block_bytes, key_bits):
    got = exact_copies(documents(ROWS), block_bytes, key_bits).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == expected(ROWS)
    kept = [r.doc_id for r in got if r.kept]
    assert sorted(kept) == sorted({e[1] for e in expected(ROWS)})


def test_drops_all_but_the_first(documents):
    docs = documents(ROWS)
    out = drop_exact_copies(docs)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == sorted({e[1] for e in expected(ROWS)})
    assert drop_exact_copies(documents([])).count() == 0
