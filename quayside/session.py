"""Session helpers: a local session for the command line and tests, and the checkpoint root."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "quayside", memory: str = "8g") -> SparkSession:
    """A local Spark session with adaptive execution and no web UI.

    In local mode the driver runs every task, so ``memory`` sizes the heap of
    the whole engine.  It only takes effect when this call starts the JVM.
    """
    parts = shuffle_partitions or cores
    spark = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
             .config("spark.driver.memory", memory)
             .config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", str(parts))
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.session.timeZone", "UTC")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and streaming state.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a private temporary folder;
    on a cluster the setting is required, since executors must share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if spark.conf.get("spark.master", "").startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-checkpoints-"))
        return _context_checkpoint_dir(spark)
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under the checkpoint folder and read again.

    Later steps neither repeat its work nor depend on the executors that did it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/quayside-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The SparkContext's checkpoint folder; a Spark Connect client has no context."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None
