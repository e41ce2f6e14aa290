"""Session helpers: shared scratch storage and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Folders that this process wrote with `store`, until `release` removes them.
_stored: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the context's checkpoint directory or the ``spark.checkpoint.dir``
    setting. On a cluster this must name storage every executor can reach; only
    a local session without either gets a scratch folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at shared storage for this cluster")
        root = tempfile.mkdtemp(prefix="sifter-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint lands in the shared checkpoint folder, so a lost executor
    costs a re-read rather than a recomputation of every upstream stage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str = "stage", by: str | None = None) -> DataFrame:
    """Compute ``df`` once into Parquet on the shared scratch storage and read it back.

    Like `materialize`, but columnar: each later reader takes only the columns
    it needs, and only the files for its value of column ``by``. The files stay
    until `release`.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    df.write.partitionBy(*[by] if by else []).parquet(path)
    _stored.append(path)
    return spark.read.schema(df.schema).parquet(path)


def release(spark: SparkSession) -> None:
    """Delete what `store` wrote in this process. Call it once the results are written."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    while _stored:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_stored.pop())
        path.getFileSystem(hadoop).delete(path, True)


#: Whether Spark removes a query's shuffle files when it ends, not when its DataFrame is forgotten.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Free the disk of each query that ends within the block. What it returns should be stored, since nothing of it can be reused."""
    before = spark.conf.get(CLEANUP_CONF, None)
    spark.conf.set(CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.unset(CLEANUP_CONF) if before is None else spark.conf.set(CLEANUP_CONF, before)
