import random

import numpy as np
import pyarrow as pa
import pytest

from sifter.llm.deobfuscation import Deobfuscator, letter_counts
from sifter.llm.quality import FEATURES, document_quality, features, fit, score_quality, train_quality
from sifter.llm.textbytes import slabs
from sifter.llm.toxicity import document_toxicity, drop_toxic, score_toxicity, train_toxicity


@pytest.fixture(scope="module")
def deobfuscator():
    text = "you are a stupid clown and an idiot who is a loser the moron is here " * 20
    ((_, data, offsets),) = slabs(pa.array([text]))
    return Deobfuscator(letter_counts(data, offsets))


@pytest.fixture(scope="module")
def restore(deobfuscator):
    return deobfuscator.restore


@pytest.mark.parametrize("written, meant", [
    ("1d10t", "idiot"), ("s t u p i d", "stupid"), ("stuuuupid", "stupid"), ("l0s3r", "loser"), ("m.o.r.o.n", "moron"),
    ("cl*wn", "clown"), ("loser", "loser"), ("", ""), ("%%%", ""),
])
def test_disguised_words_are_restored(restore, written, meant):
    assert restore(written) == meant


# The insults are made up for this test.
@pytest.mark.parametrize("written, meant", [
    ("m 0 r 0 n", "moron"), ("i d 1 0 t", "idiot"), ("a s s", "ass"), ("a 5 $.", "ass"), ("stuupid", "stupid"), ("stu-pid", "stupid"),
    ("id.iot", "idiot"), ("a$$", "ass"), ("a$$!", "ass"), ("(a55)", "ass"), ("1d10t", "idiot"), ("m.0.r.0.n", "moron"),
])
def test_disguised_words_are_found_in_whole_texts(deobfuscator, written, meant):
    texts = pa.array(["", f"what {written} said", "12 3 4 5 plain words.", written])
    ((_, data, offsets),) = slabs(texts)
    words, where = deobfuscator.restored(data, offsets)
    assert {1, 3} == {int(t) for w, t in zip(words, where) if w == meant}
    assert 2 not in where


def test_features_take_whole_texts():
    texts = pa.array(["", "same same same same", "x" * 3_000_000 + "!!", "é ñ"])
    out = features(texts)
    assert out.shape == (4, FEATURES) and np.isfinite(out).all()
    assert (features(texts.slice(1, 2)) == out[1:3]).all()


def test_risk_tells_classes_apart_without_bad_examples():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(1, 1, (900, 4)), rng.normal(-1, 1, (300, 4))
    model = fit(good[:400], np.concatenate([good[400:], bad]), 500 / 800)
    score = lambda x: (np.clip((x - model.mean) / model.scale, -8, 8) @ model.weights + model.bias) > 0
    assert score(good).mean() > 0.9 and score(bad).mean() < 0.1


@pytest.mark.parametrize("job, label, least", [(document_quality, "quality", 0.97), (document_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.1"
    scored = job(spark, folder)
    known = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = known.select("predicted", label, "score").collect()
    assert len(rows) > 500 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == r[label] for r in rows]) >= least
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_toxic_documents_go_and_odd_rows_stay(spark, documents):
    # The insults are made up for this test.
    rng, rows, labels = random.Random(2), [(None, None), (900, None), (901, ""), (902, "zorp! y0u bl4rgh zorp"), (903, "x " * 9999)], []
    for i in range(400):
        words = [rng.choice(["sun", "moon", "tree", "river", "stone"]) for _ in range(30)]
        if i % 4 == 0:
            words[3:6] = ["zorp", "blargh", "snurk"]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = documents(rows)
    known = spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, toxic int")
    kept = {r.doc_id for r in drop_toxic(docs, known).collect()}
    assert kept == {None, 900, 901, 903, *(i for i, toxic in labels if not toxic)}
    assert score_toxicity(documents([]), train_toxicity(docs, known)).count() == 0


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 0), (2, 0), (3, 0)], 0.0)])
def test_without_good_examples_all_texts_have_one_quality(spark, documents, labels, score):
    docs = documents([(1, "some text"), (2, None), (None, "")])
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, train_quality(docs, known)).collect()] == [score] * 3
    assert score_quality(documents([]), train_quality(documents([]), known)).count() == 0
