"""Running totals over the ledger and the stock movements as they arrive.

Both tables land as append-only Parquet files with repeated deliveries and
rows that arrive months late.  The jobs read them with Structured Streaming:
``distinct_stream`` keeps every entry id seen in the state store, so a
repeated delivery counts once however late it comes, and a streaming aggregate
keeps the totals.  No watermark is used on purpose: a late row must still
count, so no state can be dropped.  State lives in the RocksDB state store
under a checkpoint in the shared checkpoint folder, so a stopped job restarts
where it left off without losing or double-counting entries.  The state is
split into ``spark.sql.shuffle.partitions`` parts when a job first starts and
that number is kept in the checkpoint, so set it for the final size of the
state before the first run.

Each trigger appends the complete, small result (one row per month or per
item) under its batch id next to the checkpoint; the newest batch is the
answer, and a replayed batch only repeats identical rows.  The functions run
all available input (``availableNow``) and return the result table as a batch
DataFrame.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.money import MONEY_TOTAL
from quayside.session import checkpoint_root
from quayside.sources import ENTRY_KEYS, SCHEMAS, Source, as_tables

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_FILES_PER_TRIGGER = 1000


def read_table_stream(spark: SparkSession, source: Source, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``table`` with its declared schema, from where ``source`` keeps it.

    A table is either a folder of part files, to which new files are appended,
    or a single file, which may lie beside other tables.
    """
    tables = as_tables(spark, source)
    if tables.holds_frame(table):
        raise ValueError(f"streaming jobs read files, but {table!r} was given as a DataFrame")
    path = tables.path(table).rstrip("/")
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def distinct_stream(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row of ``key`` and ``columns`` per key, however many copies a micro-batch holds.

    Copies are first dropped within each part of the input that one task reads,
    told by a number made from the file and its block, and only then across
    parts.  So a key that fills a third of a micro-batch is spread over tasks.
    """
    part = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.file_block_start"), F.lit(1 << 16))
    return (rows.select(key, *columns, part.alias("part")).dropDuplicates([key, "part"])
            .drop("part").dropDuplicates([key]))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that owns it."""
    scheme = urlparse(path).scheme
    if scheme in ("", "file"):
        return os.path.isdir(urlparse(path).path if scheme else path)
    try:
        jvm = spark.sparkContext._jvm
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:  # a Spark Connect client cannot reach the file system
        return path.endswith("/") or not path.endswith(".parquet")
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(hadoop_conf)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large dedupe state in RocksDB unless the session chose a provider itself."""
    current = spark.conf.get(PROVIDER_SETTING, None)
    try:
        chosen = spark.sparkContext.getConf().contains(PROVIDER_SETTING)
    except Exception:  # a Spark Connect client sees only the session settings
        chosen = False
    if not chosen and (current is None or current.endswith("HDFSBackedStateStoreProvider")):
        spark.conf.set(PROVIDER_SETTING, ROCKSDB_PROVIDER)


def run_complete(spark: SparkSession, aggregated: DataFrame, state_dir: str) -> DataFrame:
    """Run a streaming aggregate over all available input and return its result table.

    ``state_dir`` holds the checkpoint and the results; reuse it to resume.
    Each micro-batch appends its complete result under its own ``batch_id``,
    so nothing is ever deleted; the newest batch is the current answer.  A
    batch replayed after a failure writes the same rows again, which the read
    removes.
    """
    results = f"{state_dir}/results"

    def write_result(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(results))

    query = (aggregated.writeStream.outputMode("complete")
             .foreachBatch(write_result)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if not _is_folder(spark, results):
        return spark.createDataFrame([], aggregated.schema)
    schema = T.StructType([*aggregated.schema.fields, T.StructField("batch_id", T.LongType())])
    written = spark.read.schema(schema).parquet(results)
    newest = written.agg(F.max("batch_id")).scalar()
    return written.where(F.col("batch_id") == newest).drop("batch_id").distinct()


def _state_dir(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return state_dir or f"{checkpoint_root(spark)}/quayside-streams/{name}-{uuid.uuid4().hex}"


def streaming_monthly_totals(spark: SparkSession, source: Source, state_dir: str | None = None,
                             max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
                             ) -> DataFrame:
    """Monthly ledger totals over distinct entries, kept current as the ledger streams in.

    One row per year and month holding an entry: exact sum of the amount and
    the count of distinct entry ids.  A backlog is taken at most
    ``max_files_per_trigger`` files per micro-batch, so each batch stays bounded.
    """
    _use_rocksdb(spark)
    key = ENTRY_KEYS["customer_transactions"]
    ledger = read_table_stream(spark, source, "customer_transactions",
                               max_files_per_trigger)
    totals = (distinct_stream(ledger, key, "transaction_date", "transaction_amount")
              .groupBy(F.year("transaction_date").alias("year"),
                       F.month("transaction_date").alias("month"))
              .agg(F.sum("transaction_amount").cast(MONEY_TOTAL).alias("total_amount"),
                   F.count(F.lit(1)).alias("entry_count")))
    return run_complete(spark, totals, _state_dir(spark, "monthly_totals", state_dir))


STREAMING_MONTHLY_TOTALS_SQL = """
SELECT year(transaction_date)::INTEGER AS year, month(transaction_date)::INTEGER AS month,
       sum(transaction_amount)::DECIMAL(28,2) AS total_amount, count(*) AS entry_count
FROM (SELECT DISTINCT * FROM customer_transactions)
GROUP BY 1, 2
"""


def streaming_stock_on_hand(spark: SparkSession, source: Source, state_dir: str | None = None,
                            max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
                            ) -> DataFrame:
    """Net stock per item over distinct movements, kept current as movements stream in."""
    _use_rocksdb(spark)
    key = ENTRY_KEYS["stock_item_transactions"]
    moves = read_table_stream(spark, source, "stock_item_transactions",
                              max_files_per_trigger)
    stock = (distinct_stream(moves, key, "stock_item_id", "quantity", "transaction_occurred_when")
             .groupBy("stock_item_id")
             .agg(F.sum("quantity").cast("decimal(28,3)").alias("quantity_on_hand"),
                  F.count(F.lit(1)).alias("movement_count"),
                  F.max("transaction_occurred_when").alias("last_movement_when")))
    return run_complete(spark, stock, _state_dir(spark, "stock_on_hand", state_dir))


STREAMING_STOCK_ON_HAND_SQL = """
SELECT stock_item_id, sum(quantity)::DECIMAL(28,3) AS quantity_on_hand, count(*) AS movement_count,
       max(transaction_occurred_when) AS last_movement_when
FROM (SELECT DISTINCT * FROM stock_item_transactions)
GROUP BY stock_item_id
"""
