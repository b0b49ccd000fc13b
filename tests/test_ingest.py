"""Incoming movie and link rows: cleaning, checks, typing, loads and CSV files."""

from __future__ import annotations

import datetime as dt
import decimal
import gzip
import os

import pytest
from pyspark.sql import functions as F

from reelspark.functions.text import clean_text
from reelspark.operators import loads
from reelspark.operators.keyed_table import create_keyed
from reelspark.operators.tables import create_tables
from reelspark.plans import ingest_queries as q
from reelspark.sources.catalog import table_path
from reelspark.sources.csv_files import scan_csv
from tests.conftest import data_dir
from tests.sql_check import assert_same

CASES = [
    (q.clean_movie_text, q.CLEAN_MOVIE_TEXT_SQL),
    (q.stage_movie_rows, q.STAGE_MOVIE_ROWS_SQL),
    (q.quarantine_bad_movie_rows, q.QUARANTINE_BAD_MOVIE_ROWS_SQL),
    (q.cast_movie_rows, q.CAST_MOVIE_ROWS_SQL),
    (q.load_movie_csv, q.LOAD_MOVIE_CSV_SQL),
    (q.movie_load_report, q.MOVIE_LOAD_REPORT_SQL),
    (q.load_cast_links, q.LOAD_CAST_LINKS_SQL),
    (q.load_genre_links, q.LOAD_GENRE_LINKS_SQL),
    (q.cast_link_load_report, q.CAST_LINK_LOAD_REPORT_SQL),
    (q.genre_link_load_report, q.GENRE_LINK_LOAD_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    root = data_dir(folder)
    assert_same(query(spark, root), sql, root)


def test_cleaning_laws(spark):
    cleaned = q.clean_movie_text(spark, data_dir("odd"))
    cols = loads.VALUE_COLUMNS
    again = cleaned.select("src_file", "line_no", *[clean_text(F.col(c)).alias(c) for c in cols])
    assert cleaned.exceptAll(again).count() == 0
    bad = F.lit(False)
    for c in cols:
        v = F.col(c)
        bad = bad | v.isNull() | v.rlike(r"(?U)^\s|\s$") | v.rlike("[\\x{0000}-\\x{0008}\\x{000B}-\\x{001F}]")
    assert cleaned.where(bad).count() == 0


def test_report_sums_to_inserted(spark):
    root = data_dir("odd")
    report = q.movie_load_report(spark, root)
    total = report.agg(F.sum("inserted")).first()[0]
    assert total == q.load_movie_csv(spark, root).count()
    assert report.agg(F.sum("rows_in_csv")).first()[0] == spark.read.parquet(f"{root}/movie_csv.parquet").count()


# Made-up CSV content for the test, with dirty cells on purpose.
DIRTY = ('id, title ,vote_average,runtime,release_date,success\n'
         '1,"  Two\r\nlines ",7.25,98,2000-01-31,True\n'
         '2,Short\n'
         '3,Long,5.0,0,2000-02-29,f,extra,extra\n'
         '1,Duplicate,1.0,1,2000-03-01,t\n'
         ',No id,1.0,1,2000-03-01,t\n'
         '4,"","","","",""\n'
         '5,"a\x00b c ",10.04,120,1999-12-31,on\n')


def _movie_rows(spark, folder):
    return q.movie_rows_from_csv(spark, folder)


@pytest.mark.parametrize("gz", [False, True])
def test_dirty_csv_loads_expected_rows_once(spark, scratch, gz):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    name = os.path.join(incoming, "a.csv.gz" if gz else "a.csv")
    data = DIRTY.encode("utf-8")
    with open(name, "wb") as fh:
        fh.write(gzip.compress(data) if gz else data)
    root = os.path.join(scratch, "catalog")
    create_tables(spark, root)
    rows = _movie_rows(spark, incoming)
    report = q.load_movie_files(spark, rows, table_path(root, "films")).report.collect()
    assert [(r.ok, r.inserted) for r in report] == [(True, 5)]
    films = {r.id: r for r in spark.read.parquet(table_path(root, "films")).collect()}
    assert sorted(films) == [1, 2, 3, 4, 5]
    assert films[1].title == "Two\nlines" and films[1].vote_average == decimal.Decimal("7.3")
    assert films[1].runtime == 98 and films[1].success is True and films[1].overview == ""
    assert films[2].vote_average is None and films[2].success is False
    assert films[3].release_date == dt.date(2000, 2, 29) and films[3].success is False
    assert films[4].title == "" and films[4].runtime is None
    assert films[5].title == "a b c" and films[5].vote_average == decimal.Decimal("10.0")
    assert films[5].success is True
    again = q.load_movie_files(spark, rows, table_path(root, "films")).report.collect()
    assert [r.inserted for r in again] == [0]
    assert spark.read.parquet(table_path(root, "films")).count() == 5


@pytest.mark.parametrize("bad_line", ["6,X,10.1,1,2000-01-01,t", "6,X,1,-1,2000-01-01,t", "6,X,1,98.0,2000-01-01,t",
                                      "6,X,1,40000,2000-01-01,t", "6,X,1,1,2001-02-29,t",
                                      "3000000000,X,1,1,2000-01-01,t", "6,X,1,1,20200102,t",
                                      "6,X,1,1,2000-01-01,maybe"])
def test_one_bad_value_rejects_the_file(spark, scratch, bad_line):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    with open(os.path.join(incoming, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("id,title,vote_average,runtime,release_date,success\n7,Fine,1,1,2000-01-01,t\n" + bad_line + "\n")
    root = os.path.join(scratch, "catalog")
    create_tables(spark, root)
    report = q.load_movie_files(spark, _movie_rows(spark, incoming), table_path(root, "films"),
                                os.path.join(scratch, "quarantine")).report.collect()
    assert [(r.ok, r.inserted) for r in report] == [(False, 0)]
    assert spark.read.parquet(table_path(root, "films")).count() == 0
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == 1


def test_csv_without_header_or_id_fails(spark, scratch):
    empty = os.path.join(scratch, "empty.csv")
    open(empty, "w").close()
    with pytest.raises(Exception):
        scan_csv(spark, empty)
    from reelspark.operators.clean import align_columns
    no_id = os.path.join(scratch, "noid.csv")
    with open(no_id, "w") as fh:
        fh.write("title\nx\n")
    with pytest.raises(ValueError):
        align_columns(scan_csv(spark, no_id), loads.VALUE_COLUMNS)


def test_lines_carry_only_the_cells_of_their_headers(spark, scratch):
    for name, text in (("a.csv", "id, b\n1,x\n2\n"), ("b.csv", "c,,id\n5,6,3,9,9\n")):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(text)
    lines = scan_csv(spark, scratch)
    assert {(r.id, r.b, r.c, r.line_no) for r in lines.collect()} == {("1", "x", None, 2), ("2", None, None, 3), ("3", None, "5", 2)}
    scan = lines._jdf.queryExecution().sparkPlan().collectLeaves().apply(0)
    assert scan.output().size() < 10


def test_link_load_rules(spark, scratch):
    root = os.path.join(scratch, "catalog")
    create_tables(spark, root)
    spark.createDataFrame([(1, "One")], "id long, title string").write.mode("append").parquet(table_path(root, "films"))
    spark.createDataFrame([(10, "Ten")], "id long, name string").write.mode("append").parquet(table_path(root, "people"))
    good = [("f1", 2, "movie_actors", "1", "10"), ("f1", 3, "movie_actors", " 1 ", "10"),
            ("f1", 4, "movie_actors", "2", ""), ("f1", 5, "movie_actors", None, "11")]
    orphan = [("f2", 2, "movie_actors", "1", "10"), ("f2", 3, "movie_actors", "999", "10")]
    rows = spark.createDataFrame(good + orphan, "src_file string, line_no long, target string, first_id string, second_id string")
    report = {r.src_file: (r.ok, r.inserted) for r in q.load_link_files(
        spark, rows, "movie_actors", table_path(root, "film_cast"), table_path(root, "films"),
        table_path(root, "people")).report.collect()}
    assert report == {"f1": (True, 1), "f2": (False, 0)}
    assert [tuple(r) for r in spark.read.parquet(table_path(root, "film_cast")).collect()] == [(1, 10)]
    again = q.load_link_files(spark, rows.where("src_file = 'f1'"), "movie_actors", table_path(root, "film_cast"),
                              table_path(root, "films"), table_path(root, "people")).report.collect()
    assert [r.inserted for r in again] == [0]


def test_csv_roundtrip_keeps_cleaned_cells(spark):
    root = data_dir("odd")
    back = q.csv_roundtrip(spark, root)
    cleaned = q.clean_movie_text(spark, root)
    expected = cleaned.select("src_file", "line_no", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in loads.VALUE_COLUMNS])
    assert back.count() == cleaned.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_csv_files_are_read_by_their_own_headers(spark, scratch):
    for name, text in (("a.csv", "id, title ,runtime\n1,One,90\n"), ("b.csv", "title,id,budget\nTwo,2,500,surplus\nThree,3\n")):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(text)
    rows = {r.id: r for r in q.movie_rows_from_csv(spark, scratch).collect()}
    assert [(rows[k].title, rows[k].runtime, rows[k].budget, rows[k].line_no) for k in "123"] == [
        ("One", "90", None, 2), ("Two", None, "500", 2), ("Three", None, None, 3)]


def test_loads_accept_stored_ids_above_32_bits(spark):
    row = [("f", 2, "5", "Five")]
    rows = spark.createDataFrame([(*r, *[None] * 8) for r in row], "src_file string, line_no long, " + ", ".join(
        f"{c} string" for c in loads.VALUE_COLUMNS))
    plan = loads.plan_movie_load(rows, spark.createDataFrame([(3_000_000_000,)], "id long"))
    assert [r.id for r in plan.inserted.collect()] == [5]


def test_folder_load_reports_the_columns_of_each_file(spark, scratch):
    incoming, root = os.path.join(scratch, "incoming"), os.path.join(scratch, "catalog")
    os.makedirs(incoming)
    for name, text in (("a.csv", " title,remark,id\nOne,x,1\nTwo,,2,surplus\n"), ("b.csv", "id,runtime\n3,-1\n4\n"), ("c.csv", "id,title\n2,Late\n")):
        with open(os.path.join(incoming, name), "w") as fh:
            fh.write(text)
    create_tables(spark, root)
    done = q.load_movie_folder(spark, incoming, table_path(root, "films"), os.path.join(scratch, "quarantine"))
    report = {r.src_file[-5:]: (r.ok, r.rows_in_csv, r.inserted, r.csv_cols) for r in done.report.collect()}
    assert report == {"a.csv": (True, 2, 2, ["id", "title"]), "b.csv": (False, 2, 0, ["id", "runtime"]), "c.csv": (True, 1, 0, ["id", "title"])}
    assert {(r.id, r.title) for r in spark.read.parquet(table_path(root, "films")).collect()} == {(1, "One"), (2, "Two")}


def test_refresh_loads_parents_before_links(spark, scratch):
    """New links refer to a film and a person that the same run adds; made-up rows."""
    create_tables(spark, scratch)
    people = "id bigint, name string, age smallint, gender string, popularity float"
    create_keyed(spark.createDataFrame([(1, "Old", 9, "Male", 1.0)], people), f"{scratch}/people")
    films = spark.createDataFrame([("f.csv", 2, "5", "Five")], "src_file string, line_no long, id string, title string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in loads.VALUE_COLUMNS if c not in ("id", "title")])
    landed = spark.createDataFrame([(k, "ok", f'{{"name": "P{k}"}}', "p") for k in (1, 2)], "id bigint, status string, payload string, part_file string")
    landed = landed.withColumns({c: F.lit("2026-01-01").cast("timestamp") for c in ("fetched_at", "written_at")})
    links = spark.createDataFrame([("l.csv", 2, "movie_actors", "5", "2"), ("m.csv", 2, "movie_actors", "5", "77")],
                                  "src_file string, line_no long, target string, first_id string, second_id string")
    runs = [{r.table_name: tuple(r)[1:] for r in q.refresh_catalog(spark, films, landed, links, scratch).collect()} for _ in range(2)]
    assert runs[0] == {"films": (0, 1, 0, 0, 1), "people": (1, 1, 1, 0, 2), "film_cast": (0, 1, 0, 1, 1), "film_genre": (0, 0, 0, 0, 0)}
    assert runs[1] == {"films": (1, 0, 0, 0, 1), "people": (2, 0, 0, 0, 2), "film_cast": (1, 0, 0, 1, 1), "film_genre": (0, 0, 0, 0, 0)}
