"""Loads described as a JSON step tree.

A node is ``{"step": kind, "args": {...}, "children": [node, ...]}``. The root
is a source; inner nodes are transforms; every leaf is a sink, and sinks are
always leaves. A node with several children fans out: each child receives the
node's output. Argument values are ordinary JSON, so escapes decode normally;
a separator is a regular expression.

The whole tree is checked before anything is read or written. Running it
reads the source once (persisted at the fork), counts it into the count log
and writes the sinks depth first, in order. The tree is turned into a
``fan_out`` call; Spark plans each branch.

Source kinds: ``delimited_text`` (``path`` of text files, or ``lines_table``,
a Parquet table with a ``line_column``; ``sep``, ``columns``, ``types``, both
space separated), ``json_lines`` (``path`` or ``lines_table``;
``schema``, inferred if left out),
``table`` (``name``), ``parquet`` (``path``).
Transform kinds: the built-in steps of ``relayline.plans.steps``.
Sink kinds: ``snapshot`` (``path``, ``run_ts``), ``catalog`` (``table``,
``columns``), ``jdbc`` (``url``, ``table``, ``properties``, ``columns``, ``mode``).
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from relayline.functions.credentials import strip_credentials_text
from relayline.plans.fan_out import Branch, fan_out
from relayline.plans.steps import BUILT_IN_STEPS, Step
from relayline.sinks.base import CatalogSink, JdbcSink, Sink, SnapshotSink
from relayline.sinks.countlog import append_counts
from relayline.sources.json import inferred_schema, parse_json_lines
from relayline.sources.text import parse_delimited, read_lines

SOURCE_KINDS = {
    "delimited_text": {"sep", "columns", "types"},
    "json_lines": set(),
    "table": {"name"},
    "parquet": {"path"},
}
SINK_KINDS = {
    "snapshot": {"path", "run_ts"},
    "catalog": {"table"},
    "jdbc": {"url", "table"},
}


class LoadTreeError(ValueError):
    """The tree is not a valid load; nothing has been read or written."""


def _node(value: Any, where: str) -> dict:
    if not isinstance(value, dict):
        raise LoadTreeError(f"{where}: a step must be a JSON object")
    unknown = set(value) - {"step", "args", "children"}
    if unknown:
        raise LoadTreeError(f"{where}: unknown keys {sorted(unknown)}")
    if not isinstance(value.get("step"), str):
        raise LoadTreeError(f"{where}: 'step' must name a step kind")
    if not isinstance(value.get("args", {}), dict):
        raise LoadTreeError(f"{where}: 'args' must be an object")
    if not isinstance(value.get("children", []), list):
        raise LoadTreeError(f"{where}: 'children' must be a list")
    return value


def _require(kind: str, args: dict, needed: set[str], where: str) -> None:
    missing = needed - set(args)
    if missing:
        raise LoadTreeError(f"{where}: {kind} needs {sorted(missing)}")


def validate_load_tree(tree: dict | str) -> dict:
    """Check a tree and return it decoded; raise ``LoadTreeError`` when invalid."""
    if isinstance(tree, str):
        try:
            tree = json.loads(tree)
        except json.JSONDecodeError as exc:
            raise LoadTreeError(f"not JSON: {exc}") from exc
    root = _node(tree, "root")
    kind, args = root["step"], root.get("args", {})
    if kind not in SOURCE_KINDS:
        raise LoadTreeError(f"root: the root must be a source, not {kind!r}")
    _require(kind, args, SOURCE_KINDS[kind], "root")
    if kind in ("delimited_text", "json_lines") and not ({"path", "lines_table"} & set(args)):
        raise LoadTreeError(f"root: {kind} needs 'path' or 'lines_table'")
    if not root.get("children"):
        raise LoadTreeError("root: a load needs at least one sink")

    def walk(node: dict, where: str) -> None:
        for i, child in enumerate(node.get("children", [])):
            here = f"{where}.children[{i}]"
            child = _node(child, here)
            ck, ca = child["step"], child.get("args", {})
            if ck in SINK_KINDS:
                _require(ck, ca, SINK_KINDS[ck], here)
                if ck == "jdbc" and ca.get("mode", "overwrite") not in ("overwrite", "append"):
                    raise LoadTreeError(f"{here}: a jdbc sink overwrites or appends, not {ca['mode']!r}")
                if child.get("children"):
                    raise LoadTreeError(f"{here}: sink {ck!r} cannot have children")
            elif ck in BUILT_IN_STEPS:
                if not child.get("children"):
                    raise LoadTreeError(f"{here}: leaf {ck!r} is not a sink")
                walk(child, here)
            elif ck in SOURCE_KINDS:
                raise LoadTreeError(f"{here}: a source can only be the root")
            else:
                raise LoadTreeError(f"{here}: unknown step kind {ck!r}")

    walk(root, "root")
    return root


def _words(value: str | list[str]) -> list[str]:
    return value.split() if isinstance(value, str) else list(value)


def _source(spark: SparkSession, kind: str, args: dict) -> tuple[DataFrame, str]:
    if kind in ("delimited_text", "json_lines"):
        if "lines_table" in args:
            column = args.get("line_column", "line")
            lines = spark.read.parquet(args["lines_table"]).select(column)
            label = args["lines_table"]
        else:
            column = "line"
            lines = read_lines(spark, args["path"]).select(column)
            label = args["path"]
        if kind == "delimited_text":
            names, types = _words(args["columns"]), _words(args["types"])
            if len(names) != len(types):
                raise LoadTreeError("root: columns and types differ in length")
            ddl = ", ".join(f"`{n}` {t}" for n, t in zip(names, types))
            return parse_delimited(lines, ddl, args["sep"], line_column=column), label
        schema = args.get("schema") or inferred_schema(lines, column)
        return parse_json_lines(lines, schema, line_column=column), label
    if kind == "table":
        return spark.table(args["name"]), args["name"]
    return spark.read.parquet(args["path"]), args["path"]


def _sink(kind: str, args: dict) -> Sink:
    if kind == "snapshot":
        return SnapshotSink(args["path"], args["run_ts"], args.get("columns"))
    if kind == "catalog":
        return CatalogSink(args["table"], args.get("columns"))
    return JdbcSink(
        args["url"], args["table"], dict(args.get("properties", {})), args.get("columns"),
        args.get("mode", "overwrite"),
    )


def _branches(node: dict, steps: list[Step]) -> list[Branch]:
    out = []
    for child in node.get("children", []):
        kind, args = child["step"], child.get("args", {})
        if kind in SINK_KINDS:
            out.append(Branch(_sink(kind, args), list(steps)))
        else:
            out.extend(_branches(child, steps + [Step(kind, args)]))
    return out


def run_load_tree(
    spark: SparkSession,
    tree: dict | str,
    count_log: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Validate and run a load tree; returns ``(target, rows)`` per sink.

    When ``count_log`` is given, ``(run_id, source, amount)`` is appended to it.
    """
    root = validate_load_tree(tree)
    df, label = _source(spark, root["step"], root.get("args", {}))
    report, source_rows = fan_out(df, _branches(root, []))
    if count_log is not None:
        counts = spark.createDataFrame(
            [(strip_credentials_text(label), source_rows)], "source string, amount bigint"
        )
        append_counts(counts, count_log, run_id if run_id is not None else 0)
    return report
