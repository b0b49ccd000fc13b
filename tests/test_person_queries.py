"""Person id lists and landed fetches against SQL, plus fetch and resume behaviour."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelspark.operators import enrich
from reelspark.plans import person_queries as q
from tests.conftest import data_dir
from tests.sql_check import assert_same

CASES = [
    (q.scan_id_list, q.SCAN_ID_LIST_SQL),
    (q.dedupe_person_ids, q.DEDUPE_PERSON_IDS_SQL),
    (q.resume_person_fetch, q.RESUME_PERSON_FETCH_SQL),
    (q.parse_person_payloads, q.PARSE_PERSON_PAYLOADS_SQL),
    (q.decode_gender, q.DECODE_GENDER_SQL),
    (q.latest_person_records, q.LATEST_PERSON_RECORDS_SQL),
    (q.landed_status_summary, q.LANDED_STATUS_SUMMARY_SQL),
    (q.land_person_parts, q.LAND_PERSON_PARTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    root = data_dir(folder)
    assert_same(query(spark, root), sql, root)


def test_id_list_order_and_failing_list(spark):
    rows = [("a", 0, "3"), ("a", 1, None), ("a", 2, "1"), ("a", 3, "3"), ("a", 4, " 7"),
            ("b", 0, "5"), ("b", 1, "x5")]
    df = spark.createDataFrame(rows, "list_file string, pos long, raw_id string").withColumn(
        "listed_at", F.lit("2026-10-01").cast("timestamp"))
    entries = enrich.list_entries(df)
    assert [tuple(r) for r in entries.orderBy("list_file", "pos").select("list_file", "pos", "id").collect()] == [
        ("a", 0, 3), ("a", 2, 1), ("a", 3, 3), ("a", 4, 7)]
    seq = enrich.sequenced_ids(entries).orderBy("seq").collect()
    assert [(r.id, r.seq) for r in seq] == [(3, 1), (1, 2), (7, 3)]


def test_global_sequence_matches_row_number(spark):
    from reelspark.operators.ordering import with_global_sequence
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    got = with_global_sequence(df, ["k"], "seq", num_partitions=7).orderBy("k").collect()
    assert [r.seq for r in got] == list(range(1, 5001))


def make_stand_in():
    """A made-up detail service for the test, keyed on the id's last digit.

    Built as a closure so Spark ships it to Python workers by value.
    """
    calls = {}

    def stand_in(person_id: int):
        calls[person_id] = calls.get(person_id, 0) + 1
        digit = person_id % 10
        if digit == 0:
            return 404, None
        if digit == 1 and calls[person_id] <= 2:
            return 429, None
        if digit == 2:
            return 503, None
        if digit == 3:
            return 401, None
        return 200, '{"id": %d, "name": "P%d", "gender": 2, "popularity": 1.5}' % (person_id, person_id)

    return stand_in


def test_fetch_one_retries_and_outcomes():
    stand_in = make_stand_in()
    policy = enrich.FetchPolicy(backoff=0)
    assert enrich.fetch_one(stand_in, 10, policy)[1:4] == ("missing", 1, None)
    assert enrich.fetch_one(stand_in, 11, policy)[1:3] == ("ok", 3)
    assert enrich.fetch_one(stand_in, 12, policy)[1:4] == ("error", 7, "HTTP 503")
    assert enrich.fetch_one(stand_in, 13, policy)[1:3] == ("error", 1)
    assert enrich.fetch_one(stand_in, 14, policy)[1:3] == ("ok", 1)


def test_fetch_land_and_resume(spark, scratch):
    stand_in = make_stand_in()
    ids = spark.range(10, 40).select(F.col("id").cast("bigint").alias("id"))
    policy = enrich.FetchPolicy(backoff=0, workers=4)
    landed_path = os.path.join(scratch, "landed")
    first_half = ids.where("id < 25")
    assert enrich.land_parts(enrich.fetch_details(first_half, stand_in, policy, partitions=3)
                             .select(*enrich.LANDED_COLUMNS), landed_path, rows_per_file=4)
    entries = ids.select("id", F.lit("l").alias("list_file"), F.col("id").alias("pos"),
                         F.lit("2026-10-01").cast("timestamp").alias("listed_at"))
    landed = spark.read.parquet(landed_path)
    todo = enrich.ids_to_fetch(entries, landed)
    assert sorted(r.id for r in todo.collect()) == list(range(25, 40))
    enrich.land_parts(enrich.fetch_details(todo, stand_in, policy).select(*enrich.LANDED_COLUMNS), landed_path)
    landed = spark.read.parquet(landed_path)
    assert landed.count() == 30 and landed.select("id").distinct().count() == 30
    assert enrich.ids_to_fetch(entries, landed).count() == 0
    assert enrich.ids_to_fetch(entries, landed, retry_errors=True).count() == 6
    assert not enrich.land_parts(todo.limit(0), os.path.join(scratch, "empty"))
    assert not os.path.exists(os.path.join(scratch, "empty"))


def test_id_list_files(spark, scratch):
    from reelspark.sources.id_lists import read_id_lists
    path = os.path.join(scratch, "ids.json")
    with open(path, "w") as fh:
        fh.write('[3, null, 1, 3, "7"]')
    entries = enrich.list_entries(read_id_lists(spark, path).withColumn("listed_at", F.current_timestamp()))
    assert [r.id for r in entries.orderBy("pos").collect()] == [3, 1, 3, 7]
    firsts = enrich.sequenced_ids(entries).orderBy("seq").collect()
    assert [r.id for r in firsts] == [3, 1, 7]
    pq = os.path.join(scratch, "ids.parquet")
    spark.createDataFrame([(5, "x"), (None, "y"), (6, "z"), (5, "w")], "pid long, other string") \
        .coalesce(1).write.parquet(pq)
    from reelspark.sources.id_lists import parquet_id_lists
    got = parquet_id_lists(spark, pq).orderBy("pos").collect()
    assert [r.raw_id for r in got] == ["5", None, "6", "5"]
    assert [r.raw_id for r in read_id_lists(spark, [4, "9"]).orderBy("pos").collect()] == ["4", "9"]
    with pytest.raises(ValueError):
        read_id_lists(spark, [])
    bad = os.path.join(scratch, "bad.json")
    with open(bad, "w") as fh:
        fh.write('{"ids": [1]}')
    with pytest.raises(Exception):
        read_id_lists(spark, bad).collect()


def test_each_id_is_requested_once(spark, scratch):
    log = os.path.join(scratch, "requests")

    def transport(person_id):
        with open(log, "a") as fh:
            fh.write(f"{person_id}\n")
        return 200, "{}"

    results = enrich.fetch_details(spark.range(50).select("id"), transport, enrich.FetchPolicy(backoff=0, workers=2), partitions=3)
    assert enrich.land_parts(results, os.path.join(scratch, "landed"))
    with open(log) as fh:
        assert sorted(int(line) for line in fh) == list(range(50))
