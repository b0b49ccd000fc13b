"""Turn a folder of documents into balanced training shards.

Five stages follow each other: toxic documents go, one document of each group of
near duplicates stays, documents that hold passages of evaluation items go, the
sources are mixed to their target weights, and what is left is placed in shards.
Every stage works on all rows that the one before it kept.  Between stages the
documents are written to shared storage, so a lost executor costs no earlier stage.
Null texts count as empty, and an empty table passes through every stage.  Rows with
a null id are never dropped as duplicates or for their passages.  The result has the
columns of the documents, with their shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.common import documents, prepare, stored
from reelspark.llm.decontaminate import contamination
from reelspark.llm.mixing import apply_mix
from reelspark.llm.near_dedup import one_per_class
from reelspark.llm.sharding import sharded_rows
from reelspark.llm.toxicity import fit_lexicon, toxicity_score, training_rows


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity; the scorer learns from the ``labels`` table."""
    prepare(spark)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    score = toxicity_score(spark, fit_lexicon(training_rows(docs, labels)))
    return docs.where(score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id."""
    return one_per_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without ten consecutive words of any item of the ``benchmark`` table."""
    items = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    found = stored(contamination(docs, items).where("contaminated").select("doc_id").distinct(), "pipeline/contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return apply_mix(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every row of the mix with its shard and its slot there."""
    return sharded_rows(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``root``."""
    docs = documents(spark, root)
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, root), f"pipeline/stage-{number}")
    return docs
