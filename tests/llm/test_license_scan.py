import re

from sifter.llm.license_scan import scan_licenses

PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
ROWS = [
    (1, "Released under the MIT License."), (2, None), (3, ""), (4, "... !!"), (5, "license"),
    (6, "mit mit-license x MIT\nLICENSE general public license"), (7, "general public public license"),
    (8, "This is licensed under CC BY-NC 4.0, ok"), (9, "émit license"), (10, "mit license " * 500),
    (11, "Licensed under the very Apache License, Version 2.0"), (1, "apache license"), (None, "mit license"),
    (12, "of the in the and to any"),
]


def base(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    hits = [(i, k) for k, p in PHRASES.items() for i in range(len(words)) if words[i:i + len(p)] == p]
    places = [i for i, _ in hits]
    return (len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({k for _, k in hits})))


def test_phrases_equal_a_plain_search(documents):
    got = scan_licenses(documents(ROWS)).collect()
    have = sorted([(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got], key=repr)
    assert have == sorted([(d, *base(t)) for d, t in ROWS], key=repr)
    for r in got:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notices_survive_a_changed_word(documents):
    labels = {r.doc_id: r.labels for r in scan_licenses(documents(ROWS)).collect()}
    assert labels[8] == "cc-by-nc"
    assert labels[11] == "apache"
    assert labels[12] == ""
    assert scan_licenses(documents([])).count() == 0


def test_repeated_parts_of_a_notice_are_not_the_notice(documents):
    text = "licensed under licensed under licensed under 4 0 4 0 4 0"  # made up for the test
    got = scan_licenses(documents([(1, text), (2, f"{text}. Licensed under CC BY 4.0.")])).collect()
    assert {r.doc_id: r.labels for r in got} == {1: "", 2: "cc-by"}
    assert max(r.score for r in got if r.doc_id == 1) < 0.85
