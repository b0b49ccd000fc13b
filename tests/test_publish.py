"""Publishing the valid part of a catalogue."""

from __future__ import annotations

import pytest

from reelspark.operators import publish, quality
from reelspark.plans import quality_queries as q
from reelspark.schema import INSERT_ORDER, SPECS
from reelspark.sources.catalog import read_table, table_path
from tests.conftest import data_dir
from tests.sql_check import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_set_aside_rows_match_sql(spark, folder):
    assert assert_same(q.publish_valid_catalog(spark, data_dir(folder)), q.PUBLISH_VALID_CATALOG_SQL, data_dir(folder)) > 0


def test_published_tables_are_valid_and_stay_so(spark, scratch):
    root = data_dir("odd")
    assert publish.published_root(spark, scratch) is None
    first = publish.publish_valid(spark, root, scratch)
    assert publish.published_root(spark, scratch) == first.root
    aside = {r.table_name: r["count"] for r in first.set_aside.groupBy("table_name").count().collect()}
    for name in INSERT_ORDER:
        kept = read_table(spark, first.root, name).count()
        assert kept + aside.get(name, 0) == read_table(spark, root, name).distinct().count()
    second = publish.publish_valid(spark, first.root, scratch)
    assert second.set_aside.count() == 0
    assert publish.published_root(spark, scratch) == second.root


def catalogue(spark, root, **rows):
    """A small made-up catalogue; tables that aren't given are empty."""
    for name in INSERT_ORDER:
        spark.createDataFrame(rows.get(name, []), SPECS[name].ddl()).write.parquet(table_path(root, name))


def film(key, title="T", runtime=90):
    return key, title, None, None, runtime, None, None, None, None, None


def test_faults_by_hand(spark, scratch):
    catalogue(spark, f"{scratch}/in", films=[film(1), film(2, None, -5), film(3), film(3)],
              people=[(1, "A", 200, "x", None), (2, "B", 20, None, None)], genre_names=[(1, "Drama"), (2, "Drama"), (3, "drama")],
              film_cast=[(1, 1), (1, 2), (2, 1), (9, 2), (1, 2)], film_genre=[(1, 1), (1, 2), (3, 3), (2, 2)])
    done = publish.publish_valid(spark, f"{scratch}/in", f"{scratch}/out")
    assert {(r.table_name, r.row_key, tuple(r.failed)) for r in done.set_aside.collect()} == {
        ("films", "2", ("title", "runtime")), ("people", "1", ("age", "gender")), ("genre_names", "2", ("name",)),
        ("film_cast", "1,1", ("actor_id",)), ("film_cast", "2,1", ("movie_id", "actor_id")), ("film_cast", "9,2", ("movie_id",)),
        ("film_genre", "1,2", ("genre_id",)), ("film_genre", "2,2", ("movie_id", "genre_id"))}


def test_failed_validation_publishes_nothing(spark, scratch):
    """Two different films with one id can't be told apart by row rules, so the release is refused."""
    catalogue(spark, f"{scratch}/in", films=[film(1), film(1, "Other")])
    with pytest.raises(quality.CatalogInvalid):
        publish.publish_valid(spark, f"{scratch}/in", f"{scratch}/out")
    assert publish.published_root(spark, f"{scratch}/out") is None
