"""Quality ranking: held-out accuracy on the given labels, and small texts made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelspark.llm import quality
from tests.conftest import data_dir


def test_held_out_labels(spark):
    root = data_dir("sf0.1")
    scored = quality.document_quality(spark, root)
    rows = (scored.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
            .where("quality is not null").select("score", "predicted", "quality").toPandas())
    good, poor = rows[rows.quality == 1].score.to_numpy(), rows[rows.quality == 0].score.to_numpy()
    assert len(poor) > 50
    assert (good[:, None] > poor[None]).mean() > 0.98
    assert (rows.predicted == rows.quality).mean() > 0.97
    assert ((rows.score >= 0.3) == (rows.predicted == 1)).all()


def test_every_document_once(spark):
    root = data_dir("odd")
    scored = quality.document_quality(spark, root).toPandas()
    assert len(scored) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert scored.score.between(0, 1).all() and scored.score.notna().all()


def test_features_do_not_depend_on_neighbours():
    texts = ["A plain line of words.", None, "", "the the the the", "x" * 100_000, "ÄÖ | $$$ 12", "Long text. " * 300_000]
    together = quality.features(pa.array(texts))
    alone = np.vstack([quality.features(pa.array([t], pa.string())) for t in texts])
    assert np.allclose(together, alone)
    assert together[3, quality.FEATURES.index("repeats of the word before")] == pytest.approx(0.75 ** 0.5)
    assert together[1].tolist() == together[2].tolist() == [1.0] + [0.0] * 10


def test_weights_minimise_the_loss():
    draw = np.random.default_rng(5)
    better, worse = draw.normal(0.4, 1, (500, 3)), draw.normal(0, 1, (500, 3))
    weights = quality.rank_weights(better, worse)

    def loss(w):
        return np.log1p(np.exp(-(better - worse) @ w)).sum() + 0.025 * w @ w

    assert all(loss(weights) < loss(weights + step) for step in np.vstack([np.eye(3), -np.eye(3)]) * 1e-3)


def test_one_class_no_rows_and_extra_columns(spark):
    schema = "id long, text string, good int, features int"
    for rows, predicted in (([(1, "a", 1, 0)], True), ([(1, "a", 0, 0)], False), ([], True)):
        ranking = quality.fit_ranking(spark.createDataFrame(rows, schema))
        scores = ranking.score(quality.features(pa.array(["a", None])))
        assert ((scores >= quality.CUT) == predicted).all()


def test_labels_used(spark):
    docs = spark.createDataFrame([(k, str(k)) for k in range(40)] + [(None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2 if k % 7 else None) for k in range(40)] + [(None, 1), (1, 0)], "doc_id long, quality int")
    used = {r.id: r.good for r in quality.training_rows(docs, labels).collect()}
    held = {r.doc_id for r in docs.where(quality.held_out(F.col("doc_id"))).collect()}
    assert used == {k: k % 2 for k in range(40) if k % 7 and k not in held}


def test_every_labelled_text_counts(spark):
    """Made-up texts in several groups: fitted in parts they give the weights and the quantile of all preferences."""
    texts = [(k, "Plain words of a quiet line." + " more" * (k % 5) if k % 3 else "$$ 99 " * (k % 7 + 1) + "ok", int(k % 3 > 0)) for k in range(300)]
    seen = spark.sparkContext.accumulator(0)
    labelled = spark.createDataFrame(texts, "id long, text string, good int")

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    ranking = quality.fit_ranking(labelled.mapInArrow(count, labelled.schema), group_rows=50)
    assert seen.value == len(texts)
    raw = quality.features(pa.array([t for _, t, _ in texts])) @ ranking.weights
    assert ranking.threshold == pytest.approx(np.quantile(raw, 1 / 3))
    good = np.array([g for *_, g in texts], bool)
    assert raw[good].min() > raw[~good].max()


def test_texts_do_not_travel_to_their_labels(spark):
    docs = spark.createDataFrame([(k, str(k)) for k in range(40)], "doc_id long, text string")
    rows = quality.training_features(docs, spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, quality int"))
    held = {r.doc_id for r in docs.where(quality.held_out(F.col("doc_id"))).collect()}
    assert {r.id: r.good for r in rows.collect()} == {k: k % 2 for k in range(40) if k not in held}
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    assert "features" in plan.output().toString() and "text" not in plan.output().toString()
