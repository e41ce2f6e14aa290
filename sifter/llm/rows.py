"""Row identity for operators that look at documents more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW = "_row"


#: Into how many parts a scan of a small table is split. By default this follows the cores at hand.
PARALLELISM_CONF = "spark.sql.leafNodeDefaultParallelism"


def split_alike(spark: SparkSession) -> None:
    """Have all scans of a table split it alike, also after an executor is lost or added.

    This fixes the session's default parallelism at its present value, unless it
    is set. Call it before rows of several scans are matched by their place.
    """
    if spark.conf.get(PARALLELISM_CONF, None) is None:
        spark.conf.set(PARALLELISM_CONF, spark.sparkContext.defaultParallelism)


def number_rows(docs: DataFrame, name: str = ROW) -> DataFrame:
    """``docs`` with a unique long ``_row``, so that null and repeated doc_ids stay apart.

    The number follows from a row's place in the input, so ``docs`` must be a
    stored table: each scan then gives a row the same number.
    """
    split_alike(docs.sparkSession)
    return docs.withColumn(name, F.monotonically_increasing_id())


def filter_rows(docs: DataFrame, rows: DataFrame, how: str = "left_semi") -> DataFrame:
    """``docs`` with only the rows whose ``_row`` is in ``rows`` or, by ``left_anti``, only the others.

    All columns of ``docs`` stay, also one named like the number.
    """
    name = ROW
    while name in map(str.lower, docs.columns):
        name += "_"
    return number_rows(docs, name).join(rows.select(F.col(ROW).alias(name)), name, how).drop(name)


def whole_text() -> Column:
    """The text of a document; a null counts as empty."""
    return F.coalesce(F.col("text"), F.lit(""))
