"""Mix sources to target sizes by entropy balancing.

Each document gets a rate between 0 and ``MAX_COPIES``: the expected number of
times the mix takes it.  Among all rates that meet every source's token target,
the ones closest to uniform in entropy have odds that tilt exponentially with
document size, ``rate / (MAX_COPIES - rate) = exp(tilt * size)``.  The tilts
solve a convex dual by Newton steps; each step is one aggregation over the
sources' size histograms.  Rates are then rounded into copies such that rounding
errors cancel within a source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.common import documents, prepare, stored
from reelspark.operators.ordering import with_global_sequence

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
#: Documents that one rounding group holds on average; a larger source is split into several.
_GROUP_ROWS = 20_000
#: Sums use fixed-point numbers, so that they don't depend on the order of rows.
_POINT = 1 << 20


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MAX_COPIES) -> DataFrame:
    """Token target of each source from ``(source, source_size)``.

    Sources in code point order, null last, get the weights in turn.  Together
    they receive ``share`` times all tokens, but none more than ``most`` times its
    own; what a source can't take goes to the others by weight.  Each round of
    sharing is one aggregation.
    """
    order = sizes.withColumn("_null", F.col("source").isNull())
    ranked = with_global_sequence(order, ["_null", "source"], "rank", 8).drop("_null")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", weight.cast("double").alias("weight")), "mixing/sources")
    cap = F.col("source_size") * float(most)
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # tokens per unit of weight; sources whose cap lies below it are full
    while True:
        full = F.lit(level) * F.col("weight") >= cap
        left, free = ranked.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not free:
            break
        now = (share * total - (left or 0.0)) / free
        if now <= level * (1 + 1e-12):
            break
        level = now
    return ranked.select("source", "source_size", F.least(cap, F.lit(level) * F.col("weight")).alias("target"))


def _exact_sum(value: Column) -> Column:
    return F.sum(F.round(value * _POINT).cast("decimal(28,0)")) / _POINT


def solve_tilts(histogram: DataFrame, targets: DataFrame, most: float = MAX_COPIES, steps: int = 60) -> DataFrame:
    """Tilt of each source, so that the expected tokens of its documents equal its target.

    ``histogram`` holds ``(source, size, n)``.  Sizes are divided by their mean in
    the source.  A source whose target reaches ``most`` times its size keeps an
    infinite tilt.  Newton steps are clipped to the interval that is known to hold
    the solution, so they always converge.
    """
    means = histogram.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    state = (targets.alias("t").join(means.alias("m"), F.expr("t.source <=> m.source"))
             .select("t.source", "target", "source_size", F.greatest("mean", F.lit(1e-9)).alias("mean")))
    # At tilt 0 every document is taken most / 2 times.
    state = stored(state.select("*", F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high"),
                                (F.col("target") >= most * F.col("source_size") * (1 - 1e-9)).alias("all")), "mixing/tilts")
    bins = histogram.where("size > 0")
    for _ in range(steps):
        x = F.col("size") / F.col("mean")
        rate = most / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), F.col("tilt") * x))))
        sums = (bins.alias("b").join(state.where("not all").alias("s"), F.expr("b.source <=> s.source"))
                .groupBy("s.source").agg(_exact_sum(rate * x * F.col("n")).cast("double").alias("got"),
                                         _exact_sum(rate * (1 - rate / most) * x * x * F.col("n")).cast("double").alias("slope")))
        moved = (state.alias("s").join(sums.alias("g"), F.expr("s.source <=> g.source"), "left")
                 .select("s.*", (F.col("got") - F.col("target") / F.col("mean")).alias("over"), "slope"))
        low = F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.col("over") / F.greatest("slope", F.lit(1e-12))
        inside = (newton > low) & (newton < high)
        step = F.when(F.col("over").isNull() | (F.col("over") == 0), F.col("tilt")).when(inside, newton).otherwise((low + high) / 2)
        moved = stored(moved.select("source", "target", "source_size", "mean", step.alias("next"), low.alias("low"),
                                    high.alias("high"), "all", "tilt"), "mixing/tilts")
        change = moved.agg(F.max(F.abs(F.col("next") - F.col("tilt")))).first()[0]
        state = moved.withColumn("tilt", F.col("next")).drop("next")
        if change is None or change < 1e-7:
            break
    return state.select("source", "target", "source_size", "mean", F.round("tilt", 6).alias("tilt"), "all")


def round_copies(sizes: np.ndarray, rates: np.ndarray, most: int = MAX_COPIES) -> np.ndarray:
    """Whole copies per document; the tokens taken so far follow the expected ones as closely as copies allow.

    Documents come largest first, so small ones correct the error of large ones;
    each gets its rate rounded down or up.  What error is left, as in a source of
    a few large documents, is reduced by changing one or two documents by a copy.
    """
    copies = np.floor(rates + 1e-9)
    part = rates - copies
    error = 0.0
    for k in np.flatnonzero(part > 1e-9):
        error += part[k] * sizes[k]
        if error >= sizes[k] / 2:
            copies[k] += 1
            error -= sizes[k]
    for _ in range(4):
        more, fewer = np.flatnonzero(copies < most), np.flatnonzero((copies > 0) & (sizes > 0))
        rows = np.concatenate([more, fewer, [-1]]).astype(np.int64)
        steps = np.concatenate([np.ones(len(more)), -np.ones(len(fewer)), [0]])
        change = np.concatenate([sizes[more], -sizes[fewer], [0.0]])
        order = np.argsort(change, kind="stable")
        rows, steps, change = rows[order], steps[order], change[order]
        partner = np.clip(np.searchsorted(change, error - change), 0, len(change) - 1)
        miss = np.where(rows[partner] == rows, np.inf, np.abs(error - change - change[partner]))
        best = int(miss.argmin())
        if miss[best] >= abs(error) - 1e-6:
            break
        for k in (best, partner[best]):
            if rows[k] >= 0:
                copies[rows[k]] += steps[k]
                error -= change[k]
    return copies.astype(np.int64)


def balanced_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MAX_COPIES) -> DataFrame:
    """One row per input row: size, its source's size and target, its rate, and the copies and tokens taken.

    Null texts and texts of white space have size 0 and are taken 0 times; null
    is a source of its own.  Repeated rows are documents of their own.  An empty
    table gives an empty result.  Reruns over the same rows agree.
    """
    prepare(docs.sparkSession)
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mixing/sizes")
    histogram = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "mixing/histogram")
    totals = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                             F.sum("n").alias("n_docs"))
    targets = source_targets(totals.drop("n_docs"), weights, share, most)
    tilts = solve_tilts(histogram, targets, most)
    known = (tilts.alias("t").join(totals.select("source", "n_docs").alias("n"), F.expr("t.source <=> n.source"))
             .select(F.col("t.source").alias("known"), "target", "source_size", "mean", "tilt", "all",
                     F.greatest(F.lit(1), F.ceil(F.col("n_docs") / _GROUP_ROWS)).alias("groups")))
    tilt = F.greatest(F.lit(-700.0), F.least(F.lit(700.0), F.col("tilt") * F.col("size") / F.col("mean")))
    rate = F.when(F.col("size") == 0, 0.0).when(F.col("all"), float(most)).otherwise(most / (1 + F.exp(-tilt)))
    rated = (sized.join(known, F.expr("source <=> known")).withColumn("rate", rate)
             .withColumn("group", F.pmod(F.xxhash64("id", "size"), F.col("groups"))))

    def take(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["size", "id"], ascending=[False, True], kind="stable")
        copies = round_copies(part["size"].to_numpy(float), part["rate"].to_numpy(float), most)
        return part.assign(copies=copies, taken=copies * part["size"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, source string, size long, source_size long, target double, rate double, copies long, taken long"
    columns = ["id", "source", "size", "source_size", "target", "rate"]
    return (rated.select(*columns, "group").groupBy("source", "group")
            .applyInPandas(lambda part: take(part)[[*columns, "copies", "taken"]], schema)
            .withColumnRenamed("id", id_col))


def apply_mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    Rows that the mix takes 0 times go.  Rows with a null id stay once.  Rows that
    share an id are taken equally often.
    """
    taken = balanced_mix(docs, id_col, **options).where(F.col(id_col).isNotNull())
    taken = stored(taken.groupBy(id_col).agg(F.max("copies").cast("int").alias("copies_taken")), "mixing/copies")
    times = F.coalesce(taken["copies_taken"], F.lit(1))
    # The row travels in one column, so its names can't clash with the copy's number.
    return (docs.join(taken, id_col, "left").where(times > 0)
            .select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.explode(F.sequence(F.lit(1), times)))
            .select("row.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix with source weights 5, 2, 1 takes, at 150% of all tokens."""
    return balanced_mix(documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")
