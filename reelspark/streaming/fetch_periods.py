"""Periods in which person fetches kept ending the same way, from landed records read as a stream.

Records can land days after they were fetched, and a late one can lengthen a period
or join two, so periods are never closed.  The stream keeps what can't change: each
distinct record once, as outcome, time and id.  Its state is a hash of every record
seen, which lets a landing file that was written twice count once however late it
comes.  The periods are read off the kept records whenever they are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelspark.operators.timelines import unbroken_periods
from reelspark.streaming.landed_counts import LANDED_SCHEMA, row_hash
from reelspark.streaming.person_lists import ROCKSDB_PROVIDER

_FETCHES = "status string, fetched_at timestamp, id bigint"


def keep_fetches(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = 1,
                 available_now: bool = True) -> StreamingQuery:
    """Start the stream over landing files in ``source``; new records go to ``sink/batch=<id>``.

    A batch that is replayed after a stop overwrites its own folder.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    landed = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    hashed = landed.select("status", "fetched_at", "id", *row_hash())
    new = hashed.dropDuplicates(["row_hash_1", "row_hash_2"]).drop("row_hash_1", "row_hash_2")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = new.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def fetch_periods(spark: SparkSession, sink: str, pause_seconds: int = 3600) -> DataFrame:
    """Per outcome and period without a pause: first and last fetch, records and distinct ids."""
    fetches = spark.read.schema(_FETCHES).parquet(f"{sink}/*")
    return unbroken_periods(fetches, "status", "fetched_at", "id", pause_seconds).select(
        "status", "started_at", "ended_at", F.col("rows").alias("records"), F.col("members").alias("ids"))
