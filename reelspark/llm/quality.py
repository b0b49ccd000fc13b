"""Score texts for quality by Bradley-Terry ranking.

The model is learnt from preferences: a good text is preferred to a poor one, and
the probability of that is the logistic function of the difference of their scores.
A text's score is a weighted sum of features of its form: repetition, symbols,
capitals, digits, word and text length.  No words are learnt, so the model holds for
languages and subjects that the labels lack.

The threshold is a quantile of the scores: the share of poor texts among the labelled
ones lies below it.  Features are computed from whole texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from reelspark.llm.common import documents, prepare, stored, text_slices
from reelspark.llm.tokens import text_buffer, word_spans, words_from_spans
from reelspark.llm.toxicity import held_out

#: Labelled texts that preferences are drawn among, about.
GROUP_ROWS = 20_000
#: Preferences drawn for each labelled text of the larger class.
PAIRS = 4
#: Score at the threshold.
CUT = 0.3

_UPPER, _DIGIT, _SENTENCE, _SYMBOL, _LINE, _OTHER = range(6)
_BYTE_CLASS = np.array([
    _UPPER if 65 <= b <= 90 else _DIGIT if 48 <= b <= 57 else _SENTENCE if chr(b) in ".,;:?!'\"()-" else
    _LINE if b == 10 else _SYMBOL if 33 <= b <= 126 and not chr(b).isalpha() else _OTHER for b in range(256)], dtype=np.int64)
FEATURES = ("no words", "log words", "short words", "long words", "repeats of the word before", "repeats in the text",
            "capitals", "digits", "sentence marks", "symbols", "line ends")


def features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text, most between 0 and 1; null texts count as empty."""
    out = np.zeros((len(texts), len(FEATURES)))
    for first, part in text_slices(texts):
        data, offsets = text_buffer(part)
        n = len(part)
        rows = np.repeat(np.arange(n), np.diff(offsets))
        kinds = np.bincount(rows * 6 + _BYTE_CLASS[data], minlength=6 * n).reshape(n, 6)
        starts, ends, word_rows, folded = word_spans(data, offsets)
        words = words_from_spans(starts, ends, folded)
        count = np.diff(word_rows)
        of = np.repeat(np.arange(n), count)
        again = np.zeros(len(words), bool)
        again[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
        # Equal words of a text become neighbours once sorted by row and hash.
        order = np.lexsort((words, of))
        copies = np.zeros(len(words), bool)
        copies[1:] = (words[order[1:]] == words[order[:-1]]) & (of[order[1:]] == of[order[:-1]])
        some = np.maximum(count, 1)
        length = np.bincount(of, ends - starts, n) / some
        size = np.maximum(np.diff(offsets), 1)
        repeated = np.bincount(of, again, n) / some
        # Long texts repeat frequent words anyway, so only what exceeds half counts.
        common = np.clip(np.bincount(of[order], copies, n) / some - 0.5, 0, None)
        out[first:first + n] = np.column_stack([
            count == 0, np.log1p(count) / 10, np.clip(3 - length, 0, 3) * (count > 0), np.clip(length - 8, 0, 8) / 8, np.sqrt(repeated), common,
            np.sqrt(np.clip(kinds[:, _UPPER] / size - 0.05, 0, None)), kinds[:, _DIGIT] / size, kinds[:, _SENTENCE] / some / 2,
            np.sqrt(kinds[:, _SYMBOL] / some / 4), kinds[:, _LINE] / some])
    return np.clip(out, 0, 4)


def slope_and_curve(gaps: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """First and second derivatives of the logistic loss at ``weights``: a row, and a matrix below it."""
    miss = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
    return np.vstack([gaps.T @ miss, (gaps * (miss * (1 - miss))[:, None]).T @ gaps])


def rank_weights(better: np.ndarray, worse: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights that minimise the logistic loss on the feature differences of preference pairs (Newton)."""
    gaps = better - worse
    return least_loss(lambda weights: slope_and_curve(gaps, weights), gaps.shape[1], ridge)


def least_loss(derivatives: Callable[[np.ndarray], np.ndarray], size: int, ridge: float = 0.05) -> np.ndarray:
    """Newton's method on the sum of :func:`slope_and_curve` over all preference pairs."""
    weights = np.zeros(size)
    for _ in range(60):
        slope, *curve = derivatives(weights)
        step = np.linalg.solve(np.array(curve) + ridge * np.eye(size), slope - ridge * weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the score quantile that separates poor from good texts."""

    weights: np.ndarray
    threshold: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; :data:`CUT` at the threshold."""
        raw = values @ self.weights - self.threshold + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def preference_gaps(good: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Feature differences of :data:`PAIRS` preferences for each text of the larger class."""
    draw = np.random.default_rng(0)
    sides = [np.flatnonzero(good), np.flatnonzero(~good)]
    if not all(map(len, sides)):
        return np.zeros((0, values.shape[1]))
    better, worse = [np.concatenate([draw.permutation(np.resize(side, max(map(len, sides)))) for _ in range(PAIRS)]) for side in sides]
    return values[better] - values[worse]


def exact_quantile(values: DataFrame, column: str, share: float, rows: int) -> float:
    """The quantile of a column, between neighbours in proportion; only values close to it are sorted."""
    at = share * (rows - 1)
    around = 0.002 + 2 / rows
    low, high = values.approxQuantile(column, [max(0.0, share - around), min(1.0, share + around)], 0.001)
    before = values.where(F.col(column) < low).count()
    near = values.where(F.col(column).between(low, high)).groupBy(column).count().orderBy(column)
    upto = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    ends = near.withColumn("end", F.sum("count").over(upto) + before)
    found = [ends.where(F.col("end") > k).agg(F.min(column)).first()[0] for k in (int(at), min(int(at) + 1, rows - 1))]
    return found[0] + (found[1] - found[0]) * (at - int(at))


def described(rows: DataFrame) -> DataFrame:
    """The rows with a column ``features``, computed from ``text``, in its place."""
    kept = [c for c in rows.columns if c != "text"]

    def describe(batches):
        for batch in batches:
            values = pa.array(features(batch.column("text")).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), values], [*kept, "features"])

    schema = rows.select(kept).schema.add("features", ArrayType(DoubleType()))
    return rows.mapInArrow(describe, schema)


def fit_ranking(labelled: DataFrame, group_rows: int = GROUP_ROWS) -> Ranking:
    """Learn from all rows ``(id, text, good)``."""
    return fit_described(described(labelled.select("id", "good", "text")), group_rows)


def fit_described(labelled: DataFrame, group_rows: int = GROUP_ROWS) -> Ranking:
    """Learn from all rows ``(id, features, good)``.

    Preferences are drawn within groups of about ``group_rows`` rows, dealt by a hash
    of the id.  Each step of the fit adds up what the groups contribute.

    Without both good and poor rows there are no preferences, and every text scores
    just above the threshold, or just below it when all rows are poor.
    """
    rows = stored(labelled.select(F.col("id").cast("string"), F.col("good").cast("int"), "features"), "quality/features")
    n, n_good = rows.agg(F.count("*"), F.coalesce(F.sum("good"), F.lit(0))).first()
    if n_good in (0, n):
        return Ranking(np.zeros(len(FEATURES)), -0.01 if n_good == n else 0.01)
    groups = -(-n // group_rows)

    def pair(table: pa.Table) -> pa.Table:
        ordered = sorted(zip(*(table.column(c).to_pylist() for c in ("id", "features", "good"))))
        gaps = preference_gaps(np.array([r[2] for r in ordered], bool), np.array([r[1] for r in ordered]))
        return pa.table({"part": pa.array([table.column("part")[0].as_py()], pa.int64()), "gaps": pa.array([gaps.tobytes()], pa.binary())})

    pairs = stored(rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups))).groupBy("part")
                   .applyInArrow(pair, "part long, gaps binary"), "quality/pairs")

    def derivatives(weights: np.ndarray) -> np.ndarray:
        def add(batches):
            for batch in batches:
                for part, gaps in zip(batch.column("part").to_pylist(), batch.column("gaps").to_pylist()):
                    sums = slope_and_curve(np.frombuffer(gaps).reshape(-1, len(FEATURES)), weights)
                    yield pa.RecordBatch.from_pydict({"part": [part], "sums": [sums.ravel().tolist()]})

        found = sorted(pairs.mapInArrow(add, "part long, sums array<double>").collect())  # one short row per group
        return np.sum([r.sums for r in found], axis=0).reshape(-1, len(FEATURES))

    weights = least_loss(derivatives, len(FEATURES))
    raw = F.aggregate(F.zip_with("features", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x)
    return Ranking(weights, exact_quantile(rows.select(raw.alias("raw")), "raw", 1 - n_good / n, n))


def quality_score(spark: SparkSession, ranking: Ranking) -> Callable[[Column], Column]:
    """A function from a text column to scores; null texts score like empty ones."""
    prepare(spark)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(ranking.score(features(texts)))

    return score


def training_rows(docs: DataFrame, labels: DataFrame, column: str = "text") -> DataFrame:
    """Labelled texts ``(id, text, good)``, or another column of them, outside the held-out fifth; null labels and ids are left out.

    Of repeated labels the highest counts.
    """
    known = (labels.where("quality in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id")))
             .groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("good")))
    return docs.select(F.col("doc_id").alias("id"), column).join(known, "id")


def training_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows ``(id, features, good)`` of the :func:`training_rows`; only the features of a text travel to its label."""
    texts = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text")
    return training_rows(described(texts), labels, "features")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fifth."""
    docs = documents(spark, root)
    prepare(spark)
    ranking = fit_described(training_features(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")))
    scored = docs.select("doc_id", quality_score(spark, ranking)(F.col("text")).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         F.when(F.col("score") >= CUT, 1).otherwise(0).alias("predicted"))
