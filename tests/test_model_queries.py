"""Scaling, fitting and scoring films."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelspark.operators import scoring
from reelspark.plans import model_queries as q
from tests.conftest import data_dir
from tests.sql_check import assert_same


def auc(df, score, label):
    rows = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("l")).collect()
    pos = sorted(r.s for r in rows if r.l == 1.0)
    neg = sorted(r.s for r in rows if r.l == 0.0)
    wins = 0.0
    import bisect
    for p in pos:
        lo = bisect.bisect_left(neg, p)
        hi = bisect.bisect_right(neg, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scale_features_matches_sql(spark, folder):
    root = data_dir(folder)
    assert_same(q.scale_features(spark, root), q.SCALE_FEATURES_SQL, root)


def test_constant_feature_scales_to_zero(spark):
    # Two rows with the same fractional budget, and one with nulls.
    df = spark.createDataFrame([(1, 3.5, 6.0, 120.0, 250.25), (2, 1.5, 4.0, 80.0, 250.25),
                                (3, None, 5.0, 1.0, 1.0)],
                               "id long, popularity double, vote_average double, runtime double, budget double")
    rows = {r.id: r for r in scoring.scale_features(df, scoring.fit_scaler(df)).collect()}
    assert rows[1].budget_z == 0.0 and rows[2].budget_z == 0.0
    assert abs(rows[1].popularity_z - 0.7071067811865476) < 1e-9
    assert rows[3].popularity_z is None and rows[3].budget_z is None


def test_fit_quality_refit_and_reload(spark, scratch):
    root = data_dir("odd")
    scored = q.fit_success_model(spark, root)
    assert auc(scored, "p_success", "success") >= 0.8
    again = {r.id: r.p_success for r in q.fit_success_model(spark, root).collect()}
    assert all(abs(again[r.id] - r.p_success) < 1e-6 for r in scored.collect())
    path = q.train_bundle(spark, root, f"{scratch}/bundle")
    films = q._films(spark, root)
    first = {r.id: r.y_proba for r in scoring.predict(films, scoring.load_bundle(path)).collect()}
    second = {r.id: r.y_proba for r in scoring.predict(films, scoring.load_bundle(path)).collect()}
    assert first == second


def test_predict_rows(spark):
    root = data_dir("odd")
    out = q.predict_success(spark, root)
    films = spark.read.parquet(f"{root}/films.parquet").select("id").distinct().count()
    rows = out.collect()
    assert len(rows) == films and len({r.id for r in rows}) == films
    for r in rows:
        if r.y_proba is None:
            assert r.y_pred is None
        else:
            assert abs(sum(r.y_proba) - 1.0) < 1e-9
            assert r.y_pred == (1 if r.y_proba[1] > r.y_proba[0] else 0)
    labelled = out.join(spark.read.parquet(f"{root}/films.parquet").select("id", "success").distinct(), "id") \
        .where("y_proba IS NOT NULL AND success IS NOT NULL").select(F.col("y_proba")[1].alias("p"), "success")
    assert auc(labelled, "p", "success") >= 0.8


def test_held_out_accuracy(spark):
    root = data_dir("sf0.01")
    films = q._films(spark, root).where(scoring.complete() & F.col("success").isNotNull())
    train, held = films.randomSplit([0.75, 0.25], seed=11)
    model = scoring.fit_bundle(train)
    scored = scoring.predict(held, model, keep=("id", "success")).select(
        F.col("y_proba")[1].alias("p"), "success")
    assert auc(scored, "p", "success") >= 0.75


def test_roc_area_equals_all_pairs(spark):
    """Scores with many ties, against every pair of a true and a false row."""
    rows = [((k * 7919 % 101) % 23 / 23, (k * 31 % 7) < 3) for k in range(600)]
    true, false = [s for s, y in rows if y], [s for s, y in rows if not y]
    want = sum((a > b) + (a == b) / 2 for a in true for b in false) / (len(true) * len(false))
    scored = spark.createDataFrame(rows, "p_success double, success boolean")
    assert scoring.roc_area(scored) == pytest.approx(want, abs=1e-12)
    assert scoring.roc_area(scored.where("success")) is None
    assert scoring.roc_area(scored.limit(0)) is None


def test_validation_scores(spark):
    scores = q.validate_success_model(spark, data_dir("sf0.1"), min_area=0.8).toPandas()
    train = q.fit_success_model(spark, data_dir("sf0.1")).toPandas()
    assert set(scores.id) == set(train.id) and scores.id.is_unique
    assert (scores.fold == scores.id % 5).all() and scores.p_success.between(0, 1).all()


def test_labels_of_a_fold_do_not_reach_its_scores(spark):
    rows = [(k, float(k % 13), float(k % 7), float(k % 11), float(k % 5), k % 13 + k % 7 > 9) for k in range(300)]
    schema = "id bigint, popularity double, vote_average double, runtime double, budget double, success boolean"

    def fold_two(rows):
        scored = scoring.cross_validate(spark.createDataFrame(rows, schema)).where("fold = 2").collect()
        return {r.id: r.p_success for r in scored}

    turned = [r[:5] + (not r[5],) if r[0] % 5 == 2 else r for r in rows]
    assert fold_two(rows) == pytest.approx(fold_two(turned))


def test_weak_model_is_refused(spark):
    with pytest.raises(q.ModelTooWeak):
        q.validate_success_model(spark, data_dir("sf0.001"), min_area=1.01)
