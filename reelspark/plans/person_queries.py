"""Person id lists and landed person fetches.

``person_ids`` holds id lists handed to the person fetch (one list per
``list_file``); ``person_landed`` holds landed fetch results, possibly with
repeats and re-fetches.  ``*_SQL`` constants state the same results in plain
SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelspark.operators import enrich
from reelspark.session import work_path
from reelspark.sources.catalog import read_table


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return enrich.list_entries(read_table(spark, root, "person_ids"))


def scan_id_list(spark: SparkSession, root: str) -> DataFrame:
    """Id list entries as integers in list order, repeats kept; a list with a non-integer gives nothing."""
    return _entries(spark, root).select("list_file", "pos", "id")


def dedupe_person_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each listed id once, at its first occurrence, with its rank among first occurrences."""
    return enrich.sequenced_ids(_entries(spark, root))


def resume_person_fetch(spark: SparkSession, root: str, retry_errors: bool = False) -> DataFrame:
    """Listed ids not yet landed, at their first occurrence: what a resumed fetch requests."""
    todo = enrich.ids_to_fetch(_entries(spark, root), read_table(spark, root, "person_landed"), retry_errors)
    return todo.select("id", "list_file", "pos")


def parse_person_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed rows with their JSON bodies turned into typed person fields."""
    return enrich.parse_payloads(read_table(spark, root, "person_landed").distinct())


def decode_gender(spark: SparkSession, root: str) -> DataFrame:
    """Gender codes of distinct successful landings mapped to the catalogue's labels."""
    return enrich.decode_genders(read_table(spark, root, "person_landed").distinct())


def latest_person_records(spark: SparkSession, root: str) -> DataFrame:
    """One current record per person id, written as a table and read back.

    The merge is deterministic, so a rerun on the same landings writes the
    same table.
    """
    merged = enrich.latest_records(read_table(spark, root, "person_landed"))
    out = work_path(spark, "latest_person_records")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def landed_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct ids and still-open ids per fetch outcome."""
    return enrich.status_summary(read_table(spark, root, "person_landed"))


def land_person_parts(spark: SparkSession, root: str) -> DataFrame:
    """Landed person records written as Snappy Parquet parts of at most 5,000 rows, read back."""
    records = read_table(spark, root, "person_landed").select(*enrich.LANDED_COLUMNS, "fetched_at")
    out = work_path(spark, "land_person_parts")
    if not enrich.land_parts(records, out):
        return spark.createDataFrame([], records.schema)
    return spark.read.parquet(out)


def person_enrichment_merge(spark: SparkSession, root: str) -> DataFrame:
    """People as their latest successful landing describes them, ready to upsert into people."""
    merged = enrich.merge_people(read_table(spark, root, "person_landed"), read_table(spark, root, "people"))
    return merged.drop("part_file")


def person_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each person's fetched details and when it was current, written as a table."""
    out = work_path(spark, "person_history")
    enrich.person_versions(read_table(spark, root, "person_landed")).write.parquet(out)
    return spark.read.parquet(out)


_WS = r"[\s\x0B\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_ENTRIES = f"""
WITH e AS (SELECT list_file, pos, listed_at, regexp_replace(raw_id, '^{_WS}+|{_WS}+$', '', 'g') AS v
           FROM person_ids WHERE raw_id IS NOT NULL),
p AS (SELECT list_file, pos, listed_at,
             CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN try_cast(v AS BIGINT) END AS id FROM e),
entries AS (SELECT * FROM p WHERE list_file NOT IN (SELECT list_file FROM p WHERE id IS NULL)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY listed_at, list_file, pos) AS k
                          FROM entries) WHERE k = 1)
"""

SCAN_ID_LIST_SQL = _ENTRIES + "SELECT list_file, pos, id FROM entries"
DEDUPE_PERSON_IDS_SQL = _ENTRIES + """
SELECT id, list_file, pos, row_number() OVER (ORDER BY listed_at, list_file, pos) AS seq FROM firsts
"""
RESUME_PERSON_FETCH_SQL = _ENTRIES + """
SELECT id, list_file, pos FROM firsts WHERE id NOT IN (SELECT id FROM person_landed)
"""

_FIELD = "json_type(payload, '$.{f}')"
PARSE_PERSON_PAYLOADS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM person_landed)
SELECT id, status, error, fetched_at,
  CASE WHEN {_FIELD.format(f='name')} = 'VARCHAR' THEN json_extract_string(payload, '$.name') END AS name,
  CASE WHEN {_FIELD.format(f='gender')} IN ('UBIGINT', 'BIGINT')
       THEN try_cast(json_extract(payload, '$.gender') AS INTEGER) END AS gender,
  CASE WHEN {_FIELD.format(f='popularity')} IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(json_extract(payload, '$.popularity') AS DOUBLE) END AS popularity,
  CASE WHEN {_FIELD.format(f='birthday')} = 'VARCHAR'
        AND regexp_full_match(json_extract_string(payload, '$.birthday'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN CAST(try_strptime(json_extract_string(payload, '$.birthday'), '%Y-%m-%d') AS DATE) END AS birthday,
  CASE WHEN {_FIELD.format(f='known_for_department')} = 'VARCHAR'
       THEN json_extract_string(payload, '$.known_for_department') END AS known_for_department,
  CASE WHEN {_FIELD.format(f='also_known_as')} = 'ARRAY'
       THEN CAST(json_extract(payload, '$.also_known_as') AS VARCHAR[]) END AS also_known_as,
  CASE WHEN {_FIELD.format(f='biography')} = 'VARCHAR' THEN json_extract_string(payload, '$.biography') END AS biography
FROM d
"""

DECODE_GENDER_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM person_landed WHERE status = 'ok'),
g AS (SELECT id, fetched_at, try_cast(json_extract(payload, '$.gender') AS INTEGER) AS gender_code FROM d
      WHERE {_FIELD.format(f='gender')} IN ('UBIGINT', 'BIGINT'))
SELECT id, fetched_at, gender_code,
       CASE gender_code WHEN 0 THEN 'Not set' WHEN 1 THEN 'Female' WHEN 2 THEN 'Male'
                        WHEN 3 THEN 'Non-binary' END AS gender
FROM g WHERE gender_code IS NOT NULL
"""

LATEST_PERSON_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM person_landed),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC,
                 CASE status WHEN 'ok' THEN 0 WHEN 'missing' THEN 1 WHEN 'error' THEN 2 ELSE 3 END,
                 written_at, part_file, payload, error) AS k,
             count(*) OVER (PARTITION BY id) AS landings FROM d)
SELECT id, status, error, payload, fetched_at, landings FROM r WHERE k = 1
"""

LANDED_STATUS_SUMMARY_SQL = """
WITH per AS (SELECT id, status, count(*) AS n FROM person_landed GROUP BY 1, 2),
ok AS (SELECT DISTINCT id FROM person_landed WHERE status = 'ok'),
s(status) AS (VALUES ('ok'), ('missing'), ('error'))
SELECT s.status, CAST(coalesce(sum(per.n), 0) AS BIGINT) AS rows, count(per.id) AS distinct_ids,
       count(per.id) FILTER (WHERE per.id NOT IN (SELECT id FROM ok)) AS open_ids
FROM s LEFT JOIN per ON per.status = s.status GROUP BY s.status
"""

LAND_PERSON_PARTS_SQL = "SELECT id, status, error, payload, fetched_at FROM person_landed"

# Name, gender label and popularity of a successful landing, one per id and fetch time.
_VALUES = f"""
WITH ok AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, fetched_at ORDER BY written_at, payload NULLS LAST) AS k
                           FROM person_landed WHERE status = 'ok') WHERE k = 1),
v AS (SELECT id, fetched_at,
  CASE WHEN {_FIELD.format(f='name')} = 'VARCHAR' THEN json_extract_string(payload, '$.name') END AS name,
  CASE WHEN {_FIELD.format(f='gender')} IN ('UBIGINT', 'BIGINT')
       THEN CASE try_cast(json_extract(payload, '$.gender') AS INTEGER) WHEN 0 THEN 'Not set' WHEN 1 THEN 'Female'
                 WHEN 2 THEN 'Male' WHEN 3 THEN 'Non-binary' END END AS gender,
  CASE WHEN {_FIELD.format(f='popularity')} IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(CAST(json_extract(payload, '$.popularity') AS DOUBLE) AS FLOAT) END AS popularity FROM ok)
"""

PERSON_ENRICHMENT_MERGE_SQL = _VALUES + """,
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS k FROM v) WHERE k = 1),
p AS (SELECT DISTINCT id, name, popularity,
             CASE WHEN gender IN ('Not set', 'Female', 'Male', 'Non-binary') THEN gender END AS gender FROM people)
SELECT c.id, coalesce(c.name, p.name) AS name, coalesce(c.gender, p.gender) AS gender,
       coalesce(c.popularity, p.popularity) AS popularity, p.id IS NULL AS is_new
FROM c LEFT JOIN p ON p.id = c.id WHERE coalesce(c.name, p.name) IS NOT NULL
"""

PERSON_HISTORY_SQL = _VALUES + """,
s AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
                       OR gender IS DISTINCT FROM lag(gender) OVER w OR popularity IS DISTINCT FROM lag(popularity) OVER w
                     THEN 1 ELSE 0 END AS starts FROM v WINDOW w AS (PARTITION BY id ORDER BY fetched_at)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY fetched_at) AS version FROM s),
g AS (SELECT id, version, min(fetched_at) AS valid_from, any_value(name) AS name, any_value(gender) AS gender,
             any_value(popularity) AS popularity, count(*) AS landings FROM n GROUP BY id, version)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, name, gender, popularity, landings
FROM g
"""
