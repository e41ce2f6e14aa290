"""Every stage works on what the one before it kept, and keeps the columns of documents."""

import random

import corpus_pipeline
from sifter.session import store


def test_stages_drop_what_they_are_for(spark, tmp_path):
    # The insults are made up for this test.
    rng = random.Random(9)
    words = [f"word{i}" for i in range(500)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n)) + "."
    item = f"{text(30)} {text(8)}"
    docs = [(i, text(120)) for i in range(200)]
    docs += [(i, f"{text(60)} zorp blargh snurk {text(20)}") for i in range(200, 260)]
    near = text(600)
    docs += [(300, near), (301, near), (302, near.replace(".", " once.")), (303, f"{text(50)} {item} {text(40)}"), (304, None), (305, "")]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    table = spark.createDataFrame([(d, t, "en", "s", len(t or "")) for d, t in docs], schema)
    folder = str(tmp_path)
    table.write.parquet(f"{folder}/documents.parquet")
    labels = [(d, 1, int(200 <= d < 260)) for d, _ in docs if d < 260]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept, left = spark.read.parquet(f"{folder}/documents.parquet"), {d for d, _ in docs}
    gone = [set(range(200, 260)), {301, 305}, {302}, {303}]
    for (name, stage), drops in zip(corpus_pipeline.STAGES, gone):
        kept = store(stage(spark, kept, folder))
        left -= drops
        assert kept.columns == table.columns, name
        assert {r.doc_id for r in kept.collect()} == left, name
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == left
