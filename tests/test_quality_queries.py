"""Integrity checks, updates and deletes against SQL, and their laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelspark.operators import quality, tables
from reelspark.plans import quality_queries as q
from reelspark.schema import FILMS_SPEC, PEOPLE_SPEC
from tests.conftest import data_dir
from tests.sql_check import assert_same

CASES = [
    (q.check_not_null, q.CHECK_NOT_NULL_SQL),
    (q.check_rules, q.CHECK_RULES_SQL),
    (q.check_unique, q.CHECK_UNIQUE_SQL),
    (q.check_foreign_keys, q.CHECK_FOREIGN_KEYS_SQL),
    (q.catalog_integrity_report, q.CATALOG_INTEGRITY_REPORT_SQL),
    (q.update_where, q.UPDATE_WHERE_SQL),
    (q.delete_cascade, q.DELETE_CASCADE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    root = data_dir(folder)
    assert_same(query(spark, root), sql, root)


def test_rule_edges(spark):
    people = spark.createDataFrame(
        [(1, "a", None, None), (2, "b", 150, "Female"), (3, "c", 151, "Male"), (4, "d", 20, "female")],
        "id long, name string, age smallint, gender string")
    got = {r.id: list(r.failed) for r in quality.rule_failures(people, PEOPLE_SPEC).collect()}
    assert got == {3: ["age"], 4: ["gender"]}


def test_validation_fails_on_violations(spark):
    report = q.catalog_integrity_report(spark, data_dir("odd"))
    with pytest.raises(quality.CatalogInvalid):
        quality.validate_catalog(report)
    clean = report.where("violations = 0")
    quality.validate_catalog(clean)


def test_delete_leaves_no_orphan_and_null_condition_keeps_rows(spark, scratch):
    films = spark.createDataFrame([(1, None), (2, 5), (3, 0)], "id long, runtime smallint")
    links = {"film_cast": spark.createDataFrame([(1, 9), (2, 9), (3, 9)], "movie_id long, actor_id long")}
    kept, kept_links = tables.delete_cascade(films, links, F.col("runtime") == 0)
    assert sorted(r.id for r in kept.collect()) == [1, 2]
    assert sorted(r.movie_id for r in kept_links["film_cast"].collect()) == [1, 2]


def test_update_reads_old_values_and_refuses_rule_breaks(spark, scratch):
    films = spark.createDataFrame([(1, 0, 2.0), (2, 5, 3.0), (3, None, 1.0)],
                                  "id long, runtime smallint, popularity float")
    out = tables.update_where(films, F.col("runtime") == 0,
                              {"runtime": F.col("popularity") + F.col("runtime"), "popularity": F.col("runtime")})
    rows = {r.id: r for r in out.collect()}
    assert (rows[1].runtime, rows[1].popularity, rows[1].updated) == (2, 0.0, True)
    assert (rows[3].runtime, rows[3].updated) == (None, False)
    full = spark.read.parquet(os.path.join(data_dir("sf0.001"), "films.parquet"))
    with pytest.raises(tables.InsertError):
        tables.apply_update(spark, full, F.col("runtime") > 0, {"runtime": F.lit(-5)}, FILMS_SPEC,
                            os.path.join(scratch, "bad"))
    assert not os.path.exists(os.path.join(scratch, "bad"))


def test_plain_insert_parents_first_and_errors(spark, scratch):
    from reelspark.operators.tables import create_tables, insert_rows
    from reelspark.sources.catalog import table_path
    root = os.path.join(scratch, "catalog")
    create_tables(spark, root)
    films = spark.createDataFrame([(1, "One"), (2, "Two")], "id long, title string")
    people = spark.createDataFrame([(10, "Ten")], "id long, name string")
    cast = spark.createDataFrame([(1, 10), (2, 10)], "movie_id long, actor_id long")
    counts = insert_rows(spark, root, {"film_cast": cast, "films": films, "people": people})
    assert counts == {"film_cast": 2, "films": 2, "people": 1}
    with pytest.raises(tables.InsertError, match="stored key"):
        insert_rows(spark, root, {"films": films.limit(1)})
    orphan = spark.createDataFrame([(3, 10)], "movie_id long, actor_id long")
    with pytest.raises(tables.InsertError, match="movie_id without parent"):
        insert_rows(spark, root, {"film_cast": orphan})
    repeated = spark.createDataFrame([(5, "A"), (5, "B")], "id long, title string")
    with pytest.raises(tables.InsertError, match="repeated key"):
        insert_rows(spark, root, {"films": repeated})
    assert spark.read.parquet(table_path(root, "films")).count() == 2
    assert spark.read.parquet(table_path(root, "film_cast")).count() == 2


def test_create_and_describe_tables(spark, scratch):
    from reelspark.operators.tables import create_tables, describe_tables
    root = os.path.join(scratch, "catalog")
    assert create_tables(spark, root) == ["films", "people", "genre_names", "film_cast", "film_genre"]
    assert create_tables(spark, root) == []
    rows = describe_tables(spark, root).collect()
    films = [(r.position, r.column_name, r.nullable) for r in rows if r.table_name == "films"]
    assert films[:3] == [(1, "id", False), (2, "title", False), (3, "popularity", True)]
    assert len(rows) == 10 + 5 + 2 + 2 + 2
    assert [(r.position, r.column_name, r.data_type, r.nullable) for r in rows if r.table_name == "people"] == [
        (1, "id", "bigint", False), (2, "name", "string", False), (3, "age", "smallint", True),
        (4, "gender", "string", True), (5, "popularity", "float", True)]
    stored = q.describe_catalog(spark, data_dir("sf0.001")).collect()
    assert stored == rows
