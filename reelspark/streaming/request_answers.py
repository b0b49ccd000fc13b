"""Listed person ids and the fetches that answer them, both read as streams.

A landing answers a listed id if its fetch falls into the days after the list
arrived.  Landings can be written long after the fetch, so two joins run side by
side: an outer one over landings written within those days, which also gives every
id without one as unanswered as soon as its time is over, and an inner one over
those written later, which can still answer it.  Both keep their state only as long
as a row can find a partner.

Time passes only as both streams go on: an id of the last list stays open until a
later list and a later landing have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelspark.functions import parse
from reelspark.functions.text import strip_space
from reelspark.operators.enrich import STATUS_RANK
from reelspark.streaming.landed_counts import LANDED_SCHEMA
from reelspark.streaming.person_lists import PERSON_IDS_SCHEMA, ROCKSDB_PROVIDER

#: One store for each partition of a join instead of four, of which only changes are saved after a batch.
_JOIN_STATE = {"spark.sql.streaming.join.stateFormatVersion": "3",
               "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}
_ANSWERS = "list_file string, id bigint, listed_at timestamp, status string, fetched_at timestamp"


def match_answers(listed: DataFrame, landed: DataFrame, days: int = 7, late_days: int = 180) -> DataFrame:
    """Every answer of every listed id, and a row without answer for ids that have none in time.

    ``listed`` has the columns of the id lists and ``landed`` those of landed
    fetches.  Landings written more than ``late_days`` after an id's time was over no longer count.
    """
    ids = (listed.select("list_file", "listed_at", parse.integer(strip_space(F.col("raw_id")), "bigint").alias("id"))
           .where("id is not null").withWatermark("listed_at", "0 seconds").dropDuplicates(["list_file", "id", "listed_at"]))
    fetches = landed.select(F.col("id").alias("answer_id"), "status", "fetched_at", "written_at").withWatermark("written_at", "0 seconds")
    answers = f"id = answer_id AND fetched_at BETWEEN listed_at AND listed_at + INTERVAL {days} DAYS AND "
    in_time = f"written_at >= listed_at AND written_at <= listed_at + INTERVAL {days} DAYS"
    late = f"written_at > listed_at + INTERVAL {days} DAYS AND written_at <= listed_at + INTERVAL {days + late_days} DAYS"
    columns = ["list_file", "id", "listed_at", "status", "fetched_at"]
    return (ids.join(fetches, F.expr(answers + in_time), "left_outer").select(columns)
            .union(ids.join(fetches, F.expr(answers + late)).select(columns)))


def track_answers(spark: SparkSession, lists: str, landings: str, sink: str, checkpoint: str, days: int = 7, late_days: int = 180,
                  files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over list files and landing files; results go to ``sink/batch=<id>``.

    A batch that is replayed after a stop overwrites its own folder.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass") == ROCKSDB_PROVIDER:
        for key, value in _JOIN_STATE.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    listed, landed = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
                      for schema, folder in ((PERSON_IDS_SCHEMA, lists), (LANDED_SCHEMA, landings)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = (match_answers(listed, landed, days, late_days).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def first_answers(spark: SparkSession, sink: str) -> DataFrame:
    """One row per list and id: when it was first listed, and the earliest answer, null if there is none.

    Among answers fetched at the same time, a success comes before a missing person and an error.
    """
    rank = F.create_map(*[x for s, r in STATUS_RANK.items() for x in (F.lit(s), F.lit(r))])
    found = spark.read.schema(_ANSWERS).parquet(f"{sink}/*").withColumn("rank", F.try_element_at(rank, F.col("status")))
    best = F.min(F.struct("listed_at", F.col("fetched_at").isNull().alias("open"), "fetched_at", "rank", "status")).alias("a")
    return found.groupBy("list_file", "id").agg(best).select("list_file", "id", "a.listed_at", "a.status", "a.fetched_at")
