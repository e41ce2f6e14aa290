import random

from sifter.llm.sentence_spans import remove_shared_passages, sentences_of

PASSAGE = "One two three four five six. Seven eight nine ten eleven? Twelve thirteen fourteen fifteen v1.2 sixteen!"
ROWS = [
    (7, f"Start of seven here. {PASSAGE} End of seven."), (3, f"{PASSAGE}\nOther words."), (5, None), (6, ""),
    (9, "Yes. No. Yes. No."), (8, f"{PASSAGE} {PASSAGE}"), (4, "one  two three four five six.\nseven eight nine ten eleven? x"),
    (None, PASSAGE), (3, "Nothing of note."), (10, "No mark at all"),
]


def expected(rows, run=2, min_words=8, long_words=50):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        parts = sentences_of(text or "")
        words = [tuple(p.lower().split()) for p in parts]
        gone = set()
        for i in range(len(parts)):
            for end in range(i + 1, len(parts) + 1):
                key = tuple(words[i:end])
                if sum(map(len, key)) >= (min_words if end - i == run else long_words):
                    gone |= set(range(i, end)) if key in seen else set()
                    seen.add(key)
        out.append((doc_id, len(parts), len(gone), "".join(p for i, p in enumerate(parts) if i not in gone)))
    return sorted(out, key=repr)


def test_sentences_add_up_to_their_text():
    for text in ["", "a. b", "a.b. c\n\nd!?", PASSAGE, "...", "\n", "x" * 50, "é? ñ.\t z"]:
        assert "".join(sentences_of(text)) == text
    assert sentences_of("v1.2 is out. Yes") == ["v1.2 is out. ", "Yes"]


def test_later_copies_go(documents):
    got = remove_shared_passages(documents(ROWS)).collect()
    assert sorted(((r.doc_id, r.n_sentences, r.n_removed, r.text) for r in got), key=repr) == expected(ROWS)
    assert {r.doc_id: r.n_spans for r in got}[7] == 1
    assert remove_shared_passages(documents([])).count() == 0


def test_long_passages_go_whatever_their_sentences_are(documents):
    rng = random.Random(3)
    sentence = lambda n: " ".join(rng.choice("abcdefghijklmnop") * 3 for _ in range(n)) + rng.choice([". ", "\n"])
    short = "".join(sentence(rng.choice([1, 2, 3])) for _ in range(60))
    long, mixed = sentence(70), "".join(sentence(n) for n in [1, 49, 2, 1, 60, 1, 3, 1])
    rows = [(1, short), (2, short), (3, long), (4, long), (5, f"Before it. {long}After it."), (6, mixed), (7, f"Here. {mixed}There."),
            (8, sentence(49)), (9, "x. " * 120), (10, f"New. {short[40:]}")]
    rows.append((11, rows[7][1]))
    got = {r.doc_id: r for r in remove_shared_passages(documents(rows)).collect()}
    assert sorted(((r.doc_id, r.n_sentences, r.n_removed, r.text) for r in got.values()), key=repr) == expected(rows)
    assert [got[i].text for i in (2, 4, 5, 7)] == ["", "", "Before it. After it.", "Here. There."]
    assert got[11].text == rows[7][1]
