"""Session-level helpers: the shared work folder, and materialisation."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_made: set[str] = set()  # work folders of this process


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any.

    A local-mode session (one machine, as in tests) that names none gets a
    fresh scratch folder; on a cluster the setting must name a shared folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadgate-"))
        return sc.getCheckpointDir()
    return None


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the session's shared checkpoint folder, unique to this call.

    Jobs that must write intermediate tables (targets of a trial load, stream
    state) put them here, so every executor sees them and lost executors can
    recompute from them.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    folder = f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    _made.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a work folder that nothing reads any more. Only folders that this process made are deleted."""
    if folder not in _made:
        raise ValueError(f"{folder} is no work folder of this process")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
    _made.remove(folder)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read back.

    Cuts the lineage, survives lost executors, and lets Spark plan later joins
    with the table's real size.
    """
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder, which must be set on a cluster."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder is None:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
