"""Roster loads: delimited and JSON-lines student rosters into typed tables,
snapshots, catalog and database tables."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from relayline.functions.numbers import parse_double, parse_int, parse_long
from relayline.jobs.common import (
    ROSTER_JSON_SCHEMA,
    ROSTER_SCHEMA,
    RUN_TS,
    local_database,
    table,
    work_dir,
)
from relayline.operators.audit import count_rows
from relayline.operators.columns import cast_columns, field_count, reference_order, select_columns, split_fields, strict_failures
from relayline.plans.config import run_load_tree, validate_load_tree
from relayline.plans.fan_out import fan_out
from relayline.plans.steps import Step, apply_steps
from relayline.session import unique_name
from relayline.sinks.base import CatalogSink, JdbcSink, SnapshotSink
from relayline.sinks.catalog import create_table, insert_into_table
from relayline.sinks.countlog import append_counts
from relayline.sinks.jdbc import write_jdbc
from relayline.sinks.snapshot import write_snapshot
from relayline.sources.jdbc import read_jdbc
from relayline.sources.json import infer_json_schema, load_json_lines, parse_json_lines
from relayline.sources.text import parse_delimited
from relayline.streaming.database import append_stream_once
from relayline.streaming.sources import read_event_stream

ROSTER_TYPES = {"id": "bigint", "age": "int", "score": "double"}
ROSTER_COLUMNS = ["id", "name", "age", "score"]


def roster_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "roster_lines")


def lenient_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, line_no, id, name, age, score``: one row per line, bad numbers NULL."""
    return parse_delimited(
        roster_lines(spark, data_dir), ROSTER_SCHEMA, ",", keep=["file_name", "line_no"]
    )


def read_delimited_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster text typed with the declared schema, tolerating bad fields."""
    return lenient_roster(spark, data_dir)


def parse_roster_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster text typed strictly: the job fails if any present number is bad."""
    return parse_delimited(roster_lines(spark, data_dir), ROSTER_SCHEMA, ",", strict=True)


def _field_flags(lines: DataFrame) -> DataFrame:
    split = split_fields(lines.withColumn("_l", F.col("line")), "_l", ",", ROSTER_COLUMNS)

    def bad(c: str, parser):
        return F.col(c).isNotNull() & parser(F.col(c)).isNull()

    return split.select(
        "file_name", "line_no",
        field_count("line", ",").cast("int").alias("fields"),
        bad("id", parse_long).alias("bad_id"),
        bad("age", parse_int).alias("bad_age"),
        bad("score", parse_double).alias("bad_score"),
    )


def roster_validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: field count, which typed fields fail to parse, and ok."""
    flags = _field_flags(roster_lines(spark, data_dir))
    return flags.withColumn(
        "ok", (F.col("fields") == 4) & ~F.col("bad_id") & ~F.col("bad_age") & ~F.col("bad_score")
    )


def roster_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, lines that type cleanly, lines with problems."""
    checked = roster_validate_lines(spark, data_dir)
    return checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("ok").alias("ok_lines"),
    ).select("file_name", "lines", "ok_lines", (F.col("lines") - F.col("ok_lines")).alias("problem_lines"))


def _snapshot_back(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder).select(F.col("value").alias("line"))


def roster_text_to_snapshot(
    spark: SparkSession, data_dir: str, path: str | None = None, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Roster text typed leniently and written as a timestamped snapshot."""
    rows = select_columns(lenient_roster(spark, data_dir), ROSTER_COLUMNS)
    folder = write_snapshot(rows, path or work_dir(spark, "roster_snapshot"), run_ts)
    return _snapshot_back(spark, folder)


def roster_snapshot_reference_order(
    spark: SparkSession, data_dir: str, path: str | None = None, run_ts: datetime = RUN_TS
) -> DataFrame:
    """The roster snapshot with string columns first, then the typed ones."""
    rows = reference_order(select_columns(lenient_roster(spark, data_dir), ROSTER_COLUMNS), list(ROSTER_TYPES))
    folder = write_snapshot(rows, path or work_dir(spark, "roster_snapshot_ref"), run_ts)
    return _snapshot_back(spark, folder)


def roster_text_to_catalog(
    spark: SparkSession, data_dir: str, table_name: str | None = None, reject_path: str | None = None
) -> DataFrame:
    """Strictly typed roster lines appended by position to a catalog table;
    lines that fail typing go to a reject table. Returns the rows appended."""
    root = work_dir(spark, "roster_catalog")
    name = table_name or unique_name("roster_students")
    create_table(spark, name, ROSTER_SCHEMA, None if table_name else f"{root}/table")
    lines = roster_lines(spark, data_dir)
    split = split_fields(lines.withColumn("_l", F.col("line")), "_l", ",", ROSTER_COLUMNS)
    flagged = split.withColumn("_bad", strict_failures(split, ROSTER_TYPES)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = flagged.where("_bad").select("file_name", "line_no", "line")
        rejects.write.mode("errorifexists").parquet(reject_path or f"{root}/rejects")
        accepted = cast_columns(flagged.where(~F.col("_bad")).select(*ROSTER_COLUMNS), ROSTER_TYPES)
        insert_into_table(accepted, name, ROSTER_COLUMNS)
    finally:
        flagged.unpersist()
    return accepted


def roster_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "roster_json")


def infer_roster_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schema the JSON roster implies, one row per dotted field path."""
    return infer_json_schema(roster_json(spark, data_dir))


def parsed_roster_json(spark: SparkSession, data_dir: str, with_rejects: bool = False):
    return parse_json_lines(
        roster_json(spark, data_dir), ROSTER_JSON_SCHEMA, keep=["file_name", "line_no"],
        with_rejects=with_rejects,
    )


def roster_json_load(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    target: str = "roster_students",
    reject_path: str | None = None,
) -> DataFrame:
    """JSON roster lines appended to a database table; other lines, with their place, to a reject table.

    Databases store flat columns, so the nested ``address`` goes to
    ``address_city`` / ``address_zip`` and ``tags`` to its JSON text. Returns
    the rows appended, nested as parsed.
    """
    if url is None:
        url, properties = local_database(spark)
    root = work_dir(spark, "roster_json_load")
    parsed = roster_json(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted, rejected = parse_json_lines(
            parsed, ROSTER_JSON_SCHEMA, keep=["file_name", "line_no"], with_rejects=True
        )
        rejected.write.mode("errorifexists").parquet(reject_path or f"{root}/rejects")
        flat = accepted.select(
            "file_name", "line_no", "id", "name", "age", "score",
            F.col("address.city").alias("address_city"),
            F.col("address.zip").alias("address_zip"),
            F.to_json("tags").alias("tags"),
        )
        write_jdbc(flat, url, target, properties, mode="append")
    finally:
        parsed.unpersist()
    return accepted


def load_new_rosters(
    spark: SparkSession,
    text_folder: str,
    json_folder: str,
    url: str,
    target: str,
    checkpoint: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Append the rosters that arrived since the last run to a database table; returns the table.

    The folders hold Parquet files of ``file_name, line_no, line``, delimited
    text in one and JSON lines in the other. The checkpoint remembers which
    files were loaded, so a run reads only new ones, and a run that is
    repeated after a failure adds no second copy. Keep the checkpoint as long
    as the table. JSON lines that are not one object are left out.
    """
    lines = "file_name STRING, line_no BIGINT, line STRING"
    place = ["file_name", "line_no"]
    text = parse_delimited(read_event_stream(spark, text_folder, schema=lines), ROSTER_SCHEMA, ",", keep=place)
    objects = parse_json_lines(read_event_stream(spark, json_folder, schema=lines), ROSTER_SCHEMA, keep=place)
    append_stream_once(text.unionByName(objects), url, target, checkpoint, properties)
    return read_jdbc(spark, url, target, properties)


def roster_json_inferred_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """JSON roster lines loaded into a new catalog table whose columns and types come from the lines.

    Returns the students in the table read back: ids and scores as numbers,
    ages as text, since some lines quote them. Fields that no line has are NULL.
    """
    name = target or unique_name("roster_inferred")
    load_json_lines(roster_json(spark, data_dir), keep=["file_name", "line_no"]).write.format("parquet").saveAsTable(name)
    stored = spark.table(name)

    def field(column: str, kind: str, inside: str | None = None) -> Column:
        found = {f.name: f.dataType for f in stored.schema.fields}.get(column)
        if found is None or inside and not (isinstance(found, StructType) and inside in found.names):
            return F.lit(None).cast(kind)
        return (F.col(column)[inside] if inside else F.col(column)).try_cast(kind)

    return stored.select(
        "file_name",
        "line_no",
        field("id", "bigint").alias("id"),
        field("name", "string").alias("name"),
        field("age", "string").alias("age"),
        field("score", "double").alias("score"),
        field("address", "string", "city").alias("city"),
    )


def roster_json_to_snapshot(
    spark: SparkSession, data_dir: str, path: str | None = None, run_ts: datetime = RUN_TS
) -> DataFrame:
    """JSON roster lines written as a timestamped snapshot, nested fields included."""
    rows = parsed_roster_json(spark, data_dir).drop("file_name", "line_no")
    folder = write_snapshot(rows, path or work_dir(spark, "roster_json_snapshot"), run_ts)
    return _snapshot_back(spark, folder)


def roster_multi_sink_load(
    spark: SparkSession,
    data_dir: str,
    run_id: int = 1,
    run_ts: datetime = RUN_TS,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    count_log: str | None = None,
) -> DataFrame:
    """Roster text loaded once and delivered to a snapshot, a catalog table and
    a database table; the source row count goes to the count log."""
    root = work_dir(spark, "roster_multi_sink")
    if url is None:
        url, properties = local_database(spark)
    catalog_table = unique_name("roster_catalog")
    create_table(spark, catalog_table, "id BIGINT, name STRING, age INT", f"{root}/catalog")
    rows = select_columns(lenient_roster(spark, data_dir), ROSTER_COLUMNS)
    report, source_rows = fan_out(
        rows,
        [
            SnapshotSink(f"{root}/snapshot", run_ts),
            CatalogSink(catalog_table, ["id", "name", "age"]),
            JdbcSink(url, "roster_students", dict(properties or {}), ROSTER_COLUMNS, "overwrite"),
        ],
    )
    counts = spark.createDataFrame([("roster_lines", source_rows)], "source string, amount bigint")
    append_counts(counts, count_log or f"{root}/count_log", run_id)
    return report


def configured_load_tree(lines_table: str, root: str, catalog_table: str, run_ts: datetime = RUN_TS) -> str:
    """The roster load as a JSON step tree: delimited text feeding a snapshot
    sink and a catalog sink."""
    return json.dumps(
        {
            "step": "delimited_text",
            "args": {
                "lines_table": lines_table,
                "line_column": "line",
                "sep": ",",
                "columns": "id name age score",
                "types": "bigint string int double",
            },
            "children": [
                {"step": "snapshot", "args": {"path": f"{root}/snapshot", "run_ts": run_ts.isoformat()}},
                {"step": "catalog", "args": {"table": catalog_table, "columns": ["id", "name", "age"]}},
            ],
        }
    )


def configured_load_from_json(
    spark: SparkSession, data_dir: str, run_id: int = 1, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Run the roster load from its JSON step tree; returns rows per sink."""
    root = work_dir(spark, "configured_load")
    catalog_table = unique_name("configured_catalog")
    tree = validate_load_tree(
        configured_load_tree(f"{data_dir.rstrip('/')}/roster_lines.parquet", root, catalog_table, run_ts)
    )
    create_table(spark, catalog_table, "id BIGINT, name STRING, age INT", f"{root}/catalog")
    return run_load_tree(spark, tree, count_log=f"{root}/count_log", run_id=run_id)


def keep_adults(df: DataFrame, min_age: int) -> DataFrame:
    """A user-written step: rows whose age is at least ``min_age``."""
    return df.where(F.col("age") >= min_age)


def apply_step_chain(spark: SparkSession, data_dir: str, min_age: int = 18) -> DataFrame:
    """Roster text through a chain of built-in and user-written steps."""
    return apply_steps(
        lenient_roster(spark, data_dir),
        [
            Step(keep_adults, {"min_age": min_age}),
            Step("cast_columns", {"types": {"score": "int"}}),
            Step("select_columns", {"columns": ["id", "name", "score"]}),
        ],
    )


def roster_upsert_students(
    spark: SparkSession, data_dir: str, path: str | None = None, run_ts: datetime = RUN_TS
) -> DataFrame:
    """The students table after merging roster text by id: a roster's last line
    for an id replaces that student's fields, new ids are inserted. Written as
    a new table version."""
    roster = lenient_roster(spark, data_dir).where(F.col("id").isNotNull())
    last = roster.groupBy("id").agg(
        F.max(F.struct("file_name", "line_no", "name", "age", "score")).alias("r")
    ).select("id", "r.name", "r.age", "r.score")
    students = table(spark, data_dir, "student_db")
    s, r = students.alias("s"), last.alias("r")
    merged = s.join(r, F.col("s.id") == F.col("r.id"), "full_outer")
    hit = F.col("r.id").isNotNull()
    out = merged.select(
        F.coalesce(F.col("r.id"), F.col("s.id")).alias("id"),
        F.when(hit, F.col("r.name")).otherwise(F.col("s.name")).alias("name"),
        F.when(hit, F.col("r.age")).otherwise(F.col("s.age")).alias("age"),
        F.when(hit, F.col("r.score")).otherwise(F.col("s.score")).alias("score"),
        F.when(hit, F.lit(run_ts).cast("timestamp")).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )
    target = path or work_dir(spark, "students_version")
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def count_source_rows(
    spark: SparkSession, data_dir: str, run_id: int = 1, count_log: str | None = None
) -> DataFrame:
    """Rows per source of a roster load, appended to the count log."""
    sources = {
        "roster_lines": lenient_roster(spark, data_dir),
        "roster_json": parsed_roster_json(spark, data_dir),
        "student_db": table(spark, data_dir, "student_db"),
    }
    log = count_log or f"{work_dir(spark, 'count_sources')}/count_log"
    append_counts(count_rows(sources), log, run_id)
    return spark.read.parquet(log).where(F.col("run_id") == run_id).select("source", "amount")


# Reference SQL (DuckDB) over the input tables, an independent statement of
# what the roster jobs return; the tests compare the jobs with it.
LENIENT_ROSTER_SQL = r"""
WITH s AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM roster_lines)
SELECT file_name, line_no,
  CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS id,
  f[2] AS name,
  CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS age,
  CASE WHEN regexp_full_match(trim(f[4]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity')
       THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS score
FROM s
"""
ROSTER_VALIDATE_LINES_SQL = r"""
WITH s AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM roster_lines),
t AS (
  SELECT file_name, line_no, len(f) AS fields,
    coalesce(f[1] IS NOT NULL AND NOT (regexp_full_match(trim(f[1]), '[+-]?[0-9]+')
             AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL), false) AS bad_id,
    coalesce(f[3] IS NOT NULL AND NOT (regexp_full_match(trim(f[3]), '[+-]?[0-9]+')
             AND TRY_CAST(trim(f[3]) AS INTEGER) IS NOT NULL), false) AS bad_age,
    coalesce(f[4] IS NOT NULL AND NOT regexp_full_match(trim(f[4]),
             '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity'), false) AS bad_score
  FROM s)
SELECT *, fields = 4 AND NOT bad_id AND NOT bad_age AND NOT bad_score AS ok FROM t
"""
ROSTER_FILE_AUDIT_SQL = (
    "WITH v AS (" + ROSTER_VALIDATE_LINES_SQL + ") "
    "SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE ok) AS ok_lines, "
    "count(*) FILTER (WHERE NOT ok) AS problem_lines FROM v GROUP BY file_name"
)
_DOUBLE_TEXT_SQL = (
    "CASE WHEN {x} IS NULL THEN 'null' WHEN isnan({x}) THEN 'NaN' "
    "WHEN {x} = 'inf'::DOUBLE THEN 'Infinity' WHEN {x} = '-inf'::DOUBLE THEN '-Infinity' "
    "ELSE CAST({x} AS VARCHAR) END"
)
ROSTER_TEXT_TO_SNAPSHOT_SQL = (
    "WITH r AS (" + LENIENT_ROSTER_SQL + ") SELECT '2026-03-29-12:00:00:[' || "
    "coalesce(CAST(id AS VARCHAR), 'null') || ',' || coalesce(name, 'null') || ',' || "
    "coalesce(CAST(age AS VARCHAR), 'null') || ',' || " + _DOUBLE_TEXT_SQL.format(x="score") + " || ']' AS line FROM r"
)
ROSTER_SNAPSHOT_REFERENCE_ORDER_SQL = (
    "WITH r AS (" + LENIENT_ROSTER_SQL + ") SELECT '2026-03-29-12:00:00:[' || "
    "coalesce(name, 'null') || ',' || coalesce(CAST(id AS VARCHAR), 'null') || ',' || "
    "coalesce(CAST(age AS VARCHAR), 'null') || ',' || " + _DOUBLE_TEXT_SQL.format(x="score") + " || ']' AS line FROM r"
)
READ_DELIMITED_ROSTER_SQL = LENIENT_ROSTER_SQL
ROSTER_TEXT_TO_CATALOG_SQL = (
    "WITH v AS (" + ROSTER_VALIDATE_LINES_SQL + "), r AS (" + LENIENT_ROSTER_SQL + ") "
    "SELECT r.id, r.name, r.age, r.score FROM r JOIN v USING (file_name, line_no) "
    "WHERE NOT v.bad_id AND NOT v.bad_age AND NOT v.bad_score"
)
APPLY_STEP_CHAIN_SQL = (
    "WITH r AS (" + LENIENT_ROSTER_SQL + ") SELECT id, name, "
    "CASE WHEN isnan(score) OR isinf(score) OR trunc(score) NOT BETWEEN -2147483648 AND 2147483647 THEN NULL "
    "ELSE CAST(trunc(score) AS INTEGER) END AS score FROM r WHERE age >= 18"
)
ROSTER_UPSERT_STUDENTS_SQL = (
    "WITH r AS (" + LENIENT_ROSTER_SQL + "), "
    "w AS (SELECT id, arg_max(struct_pack(name := name, age := age, score := score), "
    "struct_pack(f := file_name, l := line_no)) AS v FROM r WHERE id IS NOT NULL GROUP BY id) "
    "SELECT coalesce(w.id, s.id) AS id, "
    "CASE WHEN w.id IS NULL THEN s.name ELSE w.v.name END AS name, "
    "CASE WHEN w.id IS NULL THEN s.age ELSE w.v.age END AS age, "
    "CASE WHEN w.id IS NULL THEN s.score ELSE w.v.score END AS score, "
    "CASE WHEN w.id IS NULL THEN s.updated_at ELSE TIMESTAMPTZ '2026-03-29 12:00:00+00' END AS updated_at "
    "FROM student_db s FULL OUTER JOIN w ON s.id = w.id"
)
ROSTER_JSON_INFERRED_LOAD_SQL = r"""
SELECT file_name, line_no, TRY_CAST(json_extract_string(line, '$.id') AS BIGINT) AS id, json_extract_string(line, '$.name') AS name,
  json_extract_string(line, '$.age') AS age, TRY_CAST(json_extract_string(line, '$.score') AS DOUBLE) AS score,
  json_extract_string(line, '$.address.city') AS city
FROM roster_json WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND regexp_matches(line, '^\s*\{')
"""
ROSTER_JSON_LOAD_SQL = r"""
WITH o AS (
  SELECT file_name, line_no, line FROM roster_json
  WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND regexp_matches(line, '^\s*\{'))
SELECT file_name, line_no,
  CASE WHEN json_type(line, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(line, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END AS name,
  CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(line, '$.age') AS BIGINT) END AS age,
  CASE WHEN json_type(line, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(line, '$.score') AS DOUBLE) END AS score,
  CASE WHEN json_type(line, '$.address') = 'OBJECT' THEN struct_pack(
      city := CASE WHEN json_type(line, '$.address.city') = 'VARCHAR' THEN json_extract_string(line, '$.address.city') END,
      zip := CASE WHEN json_type(line, '$.address.zip') = 'VARCHAR' THEN json_extract_string(line, '$.address.zip') END) END AS address,
  CASE WHEN json_type(line, '$.tags') = 'ARRAY' THEN CAST(json_extract(line, '$.tags') AS VARCHAR[]) END AS tags
FROM o
"""
LOAD_NEW_ROSTERS_SQL = (
    "WITH r AS (" + LENIENT_ROSTER_SQL + " UNION ALL SELECT file_name, line_no, id, name, TRY_CAST(age AS INTEGER), score FROM ("
    + ROSTER_JSON_LOAD_SQL + ")) SELECT file_name, line_no, id, name, age, CASE WHEN isfinite(score) THEN score END AS score FROM r"
)
COUNT_SOURCE_ROWS_SQL = r"""
SELECT 'roster_lines' AS source, count(*) AS amount FROM roster_lines
UNION ALL SELECT 'roster_json', count(*) FROM roster_json
  WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND regexp_matches(line, '^\s*\{')
UNION ALL SELECT 'student_db', count(*) FROM student_db
"""
ROSTER_MULTI_SINK_LOAD_SQL = (
    "SELECT t.target, (SELECT count(*) FROM roster_lines) AS rows "
    "FROM (VALUES ('snapshot'), ('catalog'), ('database')) t(target)"
)
CONFIGURED_LOAD_FROM_JSON_SQL = (
    "SELECT t.target, (SELECT count(*) FROM roster_lines) AS rows "
    "FROM (VALUES ('snapshot'), ('catalog')) t(target)"
)
