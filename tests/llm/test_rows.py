"""Row numbers that hold over several scans."""

from sifter.llm.rows import PARALLELISM_CONF, ROW, filter_rows, number_rows


def test_scans_are_split_alike_whatever_executors_come_or_go(spark, tmp_path):
    spark.range(1000).write.parquet(f"{tmp_path}/t")
    before = spark.conf.get(PARALLELISM_CONF, None)
    try:
        spark.conf.unset(PARALLELISM_CONF)
        table = spark.read.parquet(f"{tmp_path}/t")
        numbered = {tuple(r) for r in number_rows(table).collect()}
        assert int(spark.conf.get(PARALLELISM_CONF)) == spark.sparkContext.defaultParallelism
        assert {tuple(r) for r in number_rows(table).collect()} == numbered
        spark.conf.set(PARALLELISM_CONF, 3)
        number_rows(table)
        assert spark.conf.get(PARALLELISM_CONF) == "3"
    finally:
        spark.conf.unset(PARALLELISM_CONF) if before is None else spark.conf.set(PARALLELISM_CONF, before)


def test_columns_named_like_the_number_stay(spark, documents):
    docs = documents([(1, "a"), (2, "b"), (None, None)]).selectExpr("*", "'mine' as _ROW").coalesce(1)
    second = number_rows(documents([(1, "a"), (2, "b"), (None, None)]).coalesce(1)).where("doc_id = 2").select(ROW)
    kept, others = filter_rows(docs, second), filter_rows(docs, second, "left_anti")
    assert kept.columns == others.columns == docs.columns
    assert [(r.doc_id, r._ROW) for r in kept.collect()] == [(2, "mine")]
    assert {r.doc_id for r in others.collect()} == {1, None}
