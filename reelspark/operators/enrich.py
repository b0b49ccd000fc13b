"""Person enrichment: id lists, fetching details from a service, landed records.

The fetch is the only place Python runs on executors: ids are partitioned,
and each task works through its ids with a bounded thread pool.  The number of
tasks is chosen so that the whole job stays within one limit of requests at a time.  Results are landed
once as Parquet and read back, because a retried task or a repeated action
would otherwise call the service again.  Everything else -- id parsing,
de-duplication, resume, JSON parsing, merging repeated landings -- is plain
DataFrame work.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass
from http.client import HTTPException

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.functions import parse
from reelspark.functions.text import strip_space
from reelspark.operators.clean import decode_enum
from reelspark.operators.keyed_table import UpsertResult, read_keyed, upsert
from reelspark.operators.ordering import first_by_key, with_global_sequence
from reelspark.schema import GENDER_LABELS
from reelspark.session import checkpoint_root, ship_package, work_path
from reelspark.sources.catalog import distinct_by_key

ID_ORDER = ["listed_at", "list_file", "pos"]
LANDED_COLUMNS = ["id", "status", "error", "payload"]
# Status codes a request is retried on.
RETRY_STATUS = (429, 500, 502, 503, 504)
STATUS_RANK = {"ok": 0, "missing": 1, "error": 2}


# --- id lists ---------------------------------------------------------------

def list_entries(person_ids: DataFrame) -> DataFrame:
    """Id list entries as integers, in list order; lists holding a non-integer give no rows.

    Input rows are (list_file, pos, raw_id[, listed_at]).  NULL ids are
    dropped, other values trimmed and read as 64-bit integers.  A list is
    checked as a whole with one grouped aggregate and a semi-join.
    """
    entries = person_ids.where(F.col("raw_id").isNotNull()).withColumn(
        "id", parse.integer(strip_space(F.col("raw_id")), "bigint"))
    failed = entries.where(F.col("id").isNull()).select("list_file").distinct()
    return entries.join(failed, "list_file", "left_anti").drop("raw_id")


def first_occurrences(entries: DataFrame) -> DataFrame:
    """Each distinct id once, at its first occurrence by (listed_at, list_file, pos)."""
    return first_by_key(entries, ["id"], ID_ORDER, keep=ID_ORDER)


def sequenced_ids(entries: DataFrame) -> DataFrame:
    """Distinct ids with list_file, pos and ``seq``: the rank of their first occurrence."""
    firsts = first_occurrences(entries)
    return with_global_sequence(firsts, ID_ORDER, "seq").select("id", "list_file", "pos", "seq")


def ids_to_fetch(entries: DataFrame, landed: DataFrame, retry_errors: bool = False) -> DataFrame:
    """Listed ids that still need fetching: not landed as ok or missing (or error, unless retried)."""
    done = landed if not retry_errors else landed.where(F.col("status").isin("ok", "missing"))
    return first_occurrences(entries).join(done.select("id").distinct(), "id", "left_anti")


# --- fetching ---------------------------------------------------------------

Transport = Callable[[int], tuple[int, str | None]]


@dataclass(frozen=True)
class FetchPolicy:
    """How requests are made: retries with backoff, threads per task, and requests at a time in the whole job."""
    max_retries: int = 6
    max_connection_retries: int = 3
    backoff: float = 0.6
    workers: int = 12
    max_requests: int = 96


def fetch_one(transport: Transport, person_id: int, policy: FetchPolicy) -> tuple:
    """Request one id; returns (id, status, attempts, error, payload)."""
    attempts = lost = 0
    while True:
        attempts += 1
        broken = False
        try:
            code, body = transport(person_id)
        except Exception as exc:
            code, body = None, f"{type(exc).__name__}: {exc}"
            broken = isinstance(exc, (OSError, HTTPException))
            lost += broken
        if (code in RETRY_STATUS or broken and lost <= policy.max_connection_retries) and attempts <= policy.max_retries:
            if policy.backoff:
                time.sleep(policy.backoff * (2 ** (attempts - 1)))
            continue
        break
    if code == 200:
        return person_id, "ok", attempts, None, body
    if code == 404:
        return person_id, "missing", attempts, None, None
    message = f"HTTP {code}" if code is not None else (body or "request failed")
    return person_id, "error", attempts, message, None


FETCH_SCHEMA = "id bigint, status string, attempts int, error string, payload string"


def fetch_details(ids: DataFrame, transport: Transport, policy: FetchPolicy = FetchPolicy(),
                  partitions: int | None = None) -> DataFrame:
    """One result row per id: id, status (ok, missing, error), attempts, error, payload.

    ``transport(id)`` returns (HTTP status, body text).  A transport with a method
    ``open`` gives each task a session of its own, which is closed at the end.  Ids
    are spread over ``partitions`` tasks, or as many as ``policy.max_requests``
    allows; each task runs a pool of ``policy.workers`` threads.  Land the result
    (:func:`land_parts`) before using it twice.
    """
    ship_package(ids.sparkSession)
    workers = min(policy.workers, policy.max_requests)
    tasks = policy.max_requests // workers
    ids = ids.select(F.col("id").cast("bigint").alias("id")).repartition(min(partitions or tasks, tasks))

    def run(batches: Iterator) -> Iterator:
        import pandas as pd
        session = transport.open() if hasattr(transport, "open") else nullcontext(transport)
        with session as request, ThreadPoolExecutor(max_workers=workers) as pool:
            for batch in batches:
                rows = list(pool.map(lambda i: fetch_one(request, int(i), policy), batch["id"].tolist()))
                yield pd.DataFrame(rows, columns=["id", "status", "attempts", "error", "payload"]).astype(
                    {"id": "int64", "attempts": "int32"})

    return ids.mapInPandas(run, FETCH_SCHEMA)


def land_parts(df: DataFrame, path: str, rows_per_file: int = 5000) -> bool:
    """Append ``df`` under ``path`` as Snappy Parquet files of at most ``rows_per_file`` rows.

    ``df`` is evaluated once, into the shared work folder, so a lazy fetch
    requests each id once.  An empty input writes no file under ``path`` (Spark
    would otherwise write an empty part).  Returns whether anything was written.
    """
    spark = df.sparkSession
    fetched = work_path(spark, "landing")
    df.write.parquet(fetched)
    rows = spark.read.schema(df.schema).parquet(fetched)
    if rows.isEmpty():
        return False
    (rows.write.option("maxRecordsPerFile", rows_per_file).option("compression", "snappy")
         .mode("append").parquet(path))
    return True


def resume_fetch(entries: DataFrame, landed_path: str, transport: Transport, policy: FetchPolicy = FetchPolicy(),
                 retry_errors: bool = False, partitions: int | None = None, part_file: str = "resumed") -> bool:
    """Fetch the listed ids that ``landed_path`` lacks and append their results there, marked with ``part_file``.

    Returns whether anything was fetched; a second run finds nothing left to do.
    """
    landed = entries.sparkSession.read.parquet(landed_path)
    results = fetch_details(ids_to_fetch(entries, landed, retry_errors), transport, policy, partitions)
    now = F.current_timestamp()
    made = {"fetched_at": now, "written_at": now, "part_file": F.lit(part_file)}
    columns = [F.col(f.name) if f.name in results.columns else made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
               for f in landed.schema]
    return land_parts(results.select(*columns), landed_path)


# --- landed records ---------------------------------------------------------

def _json_field(v: Column, field: str) -> tuple[Column, Column]:
    value = F.try_variant_get(v, f"$.{field}", "variant")
    return value, F.schema_of_variant(value)


def payload_fields(payload: Column) -> dict[str, Column]:
    """Typed person fields of a JSON body.

    A field that is absent, JSON null or of another JSON type is NULL; other
    fields of the same body are unaffected; unknown fields are ignored.
    Bodies are parsed once into Spark's VARIANT type, whose per-value type
    tells a JSON integer from a string.
    """
    v = F.try_parse_json(payload)
    out = {}
    for name, want in (("name", "string"), ("known_for_department", "string"), ("biography", "string")):
        value, kind = _json_field(v, name)
        out[name] = F.when(kind == "STRING", F.try_variant_get(value, "$", want))
    value, kind = _json_field(v, "gender")
    out["gender"] = F.when(kind == "BIGINT", F.try_variant_get(value, "$", "int"))
    value, kind = _json_field(v, "popularity")
    out["popularity"] = F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"), F.try_variant_get(value, "$", "double"))
    value, kind = _json_field(v, "birthday")
    out["birthday"] = F.when(kind == "STRING", parse.iso_date(F.try_variant_get(value, "$", "string")))
    value, kind = _json_field(v, "also_known_as")
    out["also_known_as"] = F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"),
                                  F.try_variant_get(value, "$", "array<string>"))
    return out


def parse_payloads(landed: DataFrame) -> DataFrame:
    """Typed person fields from JSON bodies (see :func:`payload_fields`), keeping status and error."""
    out = payload_fields(F.col("payload"))
    return landed.select(
        "id", "status", "error", "fetched_at",
        out["name"].alias("name"), out["gender"].alias("gender"), out["popularity"].alias("popularity"),
        out["birthday"].alias("birthday"), out["known_for_department"].alias("known_for_department"),
        out["also_known_as"].alias("also_known_as"), out["biography"].alias("biography"))


def decode_genders(landed: DataFrame) -> DataFrame:
    """Successful records whose gender is a JSON integer, with its label (codes 0-3; others NULL)."""
    parsed = parse_payloads(landed.where(F.col("status") == "ok"))
    coded = parsed.where(F.col("gender").isNotNull()).select("id", "fetched_at", F.col("gender").alias("gender_code"))
    return decode_enum(coded, "gender_code", dict(enumerate(GENDER_LABELS)), "gender")


def latest_records(landed: DataFrame) -> DataFrame:
    """One current record per id from at-least-once landings.

    Exact repeats count once.  The latest fetched_at wins; among equal times
    ok beats missing beats error, then the earliest written_at.  ``landings``
    is the number of distinct rows for the id.  One partial aggregate per id.
    """
    rank = F.create_map(*[x for k, r in STATUS_RANK.items() for x in (F.lit(k), F.lit(r))])
    distinct = landed.distinct()
    keyed = distinct.select(
        "*",
        (-F.unix_micros("fetched_at")).alias("_newest"),
        F.coalesce(F.try_element_at(rank, F.col("status")), F.lit(len(STATUS_RANK))).alias("_status"),
        F.unix_micros("written_at").alias("_written"))
    order = ["_newest", "_status", "_written", "part_file", "payload", "error"]
    firsts = first_by_key(keyed, ["id"], order, keep=order + ["status", "fetched_at"])
    counts = distinct.groupBy("id").agg(F.count(F.lit(1)).alias("landings"))
    return firsts.join(counts, "id").select("id", "status", "error", "payload", "fetched_at", "landings")


def status_summary(landed: DataFrame) -> DataFrame:
    """Per status (ok, missing, error): rows, distinct ids, and ids never landed as ok."""
    per_id = landed.groupBy("id").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in STATUS_RANK])
    rows = []
    for s in STATUS_RANK:
        rows.append(F.struct(F.lit(s).alias("status"), F.sum(s).alias("rows"),
                             F.count_if(F.col(s) > 0).alias("distinct_ids"),
                             F.count_if((F.col(s) > 0) & (F.col("ok") == 0)).alias("open_ids")))
    return per_id.agg(F.array(*rows).alias("_r")).select(F.inline("_r")).select(
        "status", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "distinct_ids", "open_ids")


# --- people brought up to date ----------------------------------------------

def _person_values(payload: Column) -> list[Column]:
    """name, gender label and popularity of a JSON body."""
    fields = payload_fields(payload)
    labels = F.create_map(*[x for code, label in enumerate(GENDER_LABELS) for x in (F.lit(code), F.lit(label))])
    return [fields["name"].alias("name"), F.try_element_at(labels, fields["gender"]).alias("gender"),
            fields["popularity"].cast("float").alias("popularity")]


def merge_people(landed: DataFrame, people: DataFrame) -> DataFrame:
    """Each person's name, gender and popularity as of the latest successful landing.

    Of landings fetched at the same time the first written counts, then the smallest
    body.  A field that the landing lacks keeps the stored value, if people may hold
    it.  People without any name are left out.  ``is_new`` tells that people lacks the
    id, and ``part_file`` where the landing came from.  One row per id.
    """
    found = landed.where("status = 'ok'").select(
        "id", (-F.unix_micros("fetched_at")).alias("newest"), "written_at", F.col("payload").isNull().alias("bare"), "payload", "part_file")
    current = first_by_key(found, ["id"], ["newest", "written_at", "bare", "payload", "part_file"])
    current = current.select("id", "part_file", F.struct(*_person_values(F.col("payload"))).alias("new"))
    stored = distinct_by_key(people.select("id", "name", "gender", "popularity")).select("id", F.struct(
        "name", F.when(F.col("gender").isin(*GENDER_LABELS), F.col("gender")).alias("gender"), "popularity").alias("old"))
    merged = current.join(stored, "id", "left")
    return merged.select("id", *[F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in ("name", "gender", "popularity")],
                         F.col("old").isNull().alias("is_new"), "part_file").where(F.col("name").isNotNull())


@dataclass
class PeopleRefresh:
    """Everyone after a refresh, with ``source`` (fetched, landed or stored), and what the refresh did."""
    people: DataFrame
    fetched: bool
    change: UpsertResult


def refresh_people(entries: DataFrame, landed_path: str, people_path: str, transport: Transport,
                   policy: FetchPolicy = FetchPolicy()) -> PeopleRefresh:
    """Fetch the listed ids that never landed, then merge all landings into the people table.

    ``people_path`` is a table of :mod:`reelspark.operators.keyed_table`; only the
    buckets that hold changed people are written.  A second run requests nothing
    and writes nothing.
    """
    spark = entries.sparkSession
    checkpoint_root(spark)
    run = f"fetched-{uuid.uuid4().hex}"
    fetched = resume_fetch(entries, landed_path, transport, policy, part_file=run)
    merged = merge_people(spark.read.parquet(landed_path), read_keyed(spark, people_path)).checkpoint()
    change = upsert(merged.select("id", "name", "gender", "popularity"), people_path)
    source = merged.select("id", F.when(F.col("part_file") == run, "fetched").otherwise("landed").alias("source"))
    people = distinct_by_key(read_keyed(spark, people_path)).join(source, "id", "left").select(
        "id", "name", "age", "gender", "popularity", F.coalesce("source", F.lit("stored")).alias("source"))
    return PeopleRefresh(people, fetched, change)


def person_versions(landed: DataFrame) -> DataFrame:
    """Every version of each person's details with the period in which it was current.

    Landings count in the order they were fetched, however late they were written;
    neighbours with the same name, gender and popularity form one version.  The last
    version of a person has no end.  Of landings fetched at the same time the first
    written counts, then the smallest body.
    """
    found = landed.where("status = 'ok'").select(
        "id", "fetched_at", "written_at", F.col("payload").isNull().alias("bare"), "payload")
    single = first_by_key(found, ["id", "fetched_at"], ["written_at", "bare", "payload"])
    values = single.select("id", "fetched_at", F.struct(*_person_values(F.col("payload"))).alias("now"))
    person = Window.partitionBy("id").orderBy("fetched_at")
    # The first landing has no neighbour; a struct of nulls isn't null itself.
    starts = values.withColumn("before", F.lag("now").over(person)).withColumn(
        "starts", F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    numbered = starts.withColumn("version", F.count_if("starts").over(person))
    versions = numbered.groupBy("id", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.min("now").alias("now"), F.count("*").alias("landings"))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "valid_from", following.alias("valid_to"), "now.*", "landings")
