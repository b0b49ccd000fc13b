"""Merging landings into people: hand-worked rows, upserts, and the service client."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from reelspark.operators import enrich
from reelspark.operators.keyed_table import UpsertResult, create_keyed, read_keyed, upsert
from reelspark.plans import person_queries as q
from reelspark.sources.person_service import PersonService, PersonSession
from tests.conftest import data_dir
from tests.sql_check import assert_same

LANDED = "id bigint, status string, error string, payload string, fetched_at timestamp, written_at timestamp, part_file string"
PEOPLE = "id bigint, name string, age smallint, gender string, popularity float"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(q.person_enrichment_merge, q.PERSON_ENRICHMENT_MERGE_SQL),
                                       (q.person_history, q.PERSON_HISTORY_SQL)], ids=["merge", "history"])
def test_query_matches_sql(spark, folder, query, sql):
    assert assert_same(query(spark, data_dir(folder)), sql, data_dir(folder)) > 0


def landed(spark, rows):
    """Made-up landings (id, status, payload, day fetched, day written)."""
    return spark.createDataFrame(rows, "id bigint, status string, payload string, fetched int, written int").select(
        "id", "status", F.lit(None).cast("string").alias("error"), "payload",
        F.timestamp_seconds(F.col("fetched") * 86400).alias("fetched_at"),
        F.timestamp_seconds(F.col("written") * 86400).alias("written_at"), F.lit("f").alias("part_file"))


def test_merge_by_hand(spark):
    rows = landed(spark, [
        (1, "ok", '{"name": "Old", "gender": 1}', 1, 1), (1, "ok", '{"name": "New", "gender": "2"}', 2, 9), (1, "error", None, 3, 3),
        (2, "ok", '{"name": 5, "gender": 3, "popularity": 2}', 1, 1), (3, "ok", "{broken", 1, 1), (4, "ok", None, 1, 1),
        (5, "ok", '{"name": "Late"}', 1, 2), (5, "ok", '{"name": "Early"}', 1, 1), (6, "missing", None, 1, 1)])
    people = spark.createDataFrame([(1, "Stored", 40, "male ", 1.5), (1, "Stored", 40, "male ", 1.5), (2, "Two", None, "Male", None),
                                    (4, "Four", 1, "Female", 0.5)], PEOPLE)
    merged = enrich.merge_people(rows.union(rows), people).drop("part_file")
    assert {tuple(r) for r in merged.collect()} == {
        (1, "New", None, 1.5, False), (2, "Two", "Non-binary", 2.0, False), (4, "Four", "Female", 0.5, False),
        (5, "Early", None, None, True)}


def test_history_by_hand(spark):
    rows = landed(spark, [(1, "ok", f'{{"name": "{n}"}}', day, 9 - day) for n, day in (("A", 1), ("A", 2), ("B", 3), ("A", 5))]
                  + [(1, "error", None, 4, 4), (2, "ok", None, 1, 1), (2, "ok", "{}", 2, 2)])
    days = [(r.id, r.valid_from.day, r.valid_to and r.valid_to.day, r.name, r.landings)
            for r in enrich.person_versions(rows.union(rows)).orderBy("id", "valid_from").collect()]
    assert days == [(1, 2, 4, "A", 2), (1, 4, 6, "B", 1), (1, 6, None, "A", 1), (2, 2, None, None, 2)]


def test_upsert_writes_only_what_changes(spark, scratch):
    path = f"{scratch}/people"
    stored = spark.createDataFrame([(k, f"P{k}", k % 90, "Male", float(k)) for k in range(200)], PEOPLE)
    create_keyed(stored, path, buckets=10)
    same = stored.select("id", "name")
    assert upsert(same, path) == UpsertResult(0, 0, 0)
    changes = spark.createDataFrame([(5, None), (7, "P7"), (500, "New")], "id int, name string")
    done = upsert(changes, path)
    assert (done.inserted, done.updated) == (1, 1) and done.buckets_written <= 2
    assert upsert(changes, path) == UpsertResult(0, 0, 0)
    after = {r.id: tuple(r)[1:] for r in read_keyed(spark, path).collect()}
    assert len(after) == 201 and after[5] == (None, 5, "Male", 5.0) and after[500] == ("New", None, None, None)
    assert read_keyed(spark, path).schema.names == stored.columns


def test_upsert_into_empty_table(spark, scratch):
    create_keyed(spark.createDataFrame([], PEOPLE), f"{scratch}/t")
    assert read_keyed(spark, f"{scratch}/t").count() == 0
    rows = spark.createDataFrame([(1, "A", None, None, None)], PEOPLE)
    assert upsert(rows, f"{scratch}/t") == UpsertResult(1, 0, 1)
    assert [r.name for r in read_keyed(spark, f"{scratch}/t").collect()] == ["A"]


def test_refresh_requests_each_unlanded_id_once(spark, scratch):
    landed(spark, [(1, "ok", '{"name": "One"}', 1, 1), (2, "error", None, 1, 1)]).write.parquet(f"{scratch}/landed")
    create_keyed(spark.createDataFrame([(1, "Old", 30, "Male", 1.0), (9, "Nine", 9, "Male", 9.0)], PEOPLE), f"{scratch}/people")
    entries = spark.createDataFrame([(i, "l", p) for p, i in enumerate([1, 2, 3, 3, 4])], "id bigint, list_file string, pos bigint")
    entries = entries.withColumn("listed_at", F.current_timestamp())

    def service(person_id):  # a made-up service that knows only person 3
        return (200, '{"name": "Three", "gender": 1}') if person_id == 3 else (404, None)

    first = enrich.refresh_people(entries, f"{scratch}/landed", f"{scratch}/people", service)
    assert {tuple(r) for r in first.people.collect()} == {
        (1, "One", 30, "Male", 1.0, "landed"), (3, "Three", None, "Female", None, "fetched"), (9, "Nine", 9, "Male", 9.0, "stored")}
    assert spark.read.parquet(f"{scratch}/landed").count() == 4
    again = enrich.refresh_people(entries, f"{scratch}/landed", f"{scratch}/people", service)
    assert not again.fetched and again.change == UpsertResult(0, 0, 0)


class Answer:
    status = 200

    def read(self):
        return b'{"id": 1}'


class Line:
    """Stands in for a connection; made up for the test."""

    def __init__(self):
        self.asked, self.closed = [], 0

    def request(self, method, path, headers):
        self.asked.append((method, path, headers))
        if path.endswith("/13"):
            raise ConnectionResetError("lost")

    def getresponse(self):
        return Answer()

    def close(self):
        self.closed += 1


def test_service_session_keeps_one_connection_per_thread():
    lines = []

    class Session(PersonSession):
        def connect(self):
            lines.append(Line())
            return lines[-1]

    with Session(PersonService("https://people.example/v3/", token="made-up")) as session:
        assert [session(1), session(2)] == [(200, '{"id": 1}')] * 2
        other = threading.Thread(target=session, args=(3,))
        other.start()
        other.join()
        with pytest.raises(ConnectionResetError):
            session(13)
    assert [len(line.asked) for line in lines] == [3, 1]
    assert lines[0].asked[0] == ("GET", "/v3/person/1", {"Accept": "application/json", "Authorization": "Bearer made-up"})
    assert all(line.closed for line in lines)
    real = PersonService("https://people.example").open().connect()
    assert (real.timeout, real.host) == (30.0, "people.example")


def test_lost_connections_are_retried():
    calls = []

    def flaky(person_id):
        calls.append(person_id)
        if len(calls) <= 3:
            raise ConnectionResetError("lost")
        return 200, "{}"

    policy = enrich.FetchPolicy(backoff=0)
    assert enrich.fetch_one(flaky, 1, policy) == (1, "ok", 4, None, "{}")
    calls.clear()
    assert enrich.fetch_one(lambda i: calls.append(i) or 1 / 0, 1, policy)[1:3] == ("error", 1)


def test_one_limit_for_the_whole_job(spark):
    ids = spark.range(100)
    tasks = enrich.fetch_details(ids, lambda i: (404, None), enrich.FetchPolicy(workers=5, max_requests=12), partitions=50)
    assert tasks.rdd.getNumPartitions() == 2 and tasks.count() == 100
