"""Sinks, step chains, multi-sink fan-out and JSON load trees."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime

import pytest

from relayline.plans.config import LoadTreeError, run_load_tree, validate_load_tree
from relayline.session import unique_name

RUN_TS = datetime(2024, 1, 2, 3, 4, 5)
DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def students(spark):
    return spark.createDataFrame(
        [(1, "spark", 15, 69.2), (3, "cy", None, None), (4, "", 30, float("nan"))],
        "id int, name string, age int, score double",
    )


def tree(lines_table, root, catalog):
    return {
        "step": "delimited_text",
        "args": {"lines_table": lines_table, "sep": "\\|", "columns": "id name age", "types": "int string int"},
        "children": [
            {"step": "snapshot", "args": {"path": f"{root}/snap", "run_ts": "2024-01-02T03:04:05"}},
            {"step": "cast_columns", "args": {"types": {"age": "double"}},
             "children": [{"step": "catalog", "args": {"table": catalog, "columns": ["id", "name", "age"]}}]},
        ],
    }


@pytest.mark.parametrize(
    "broken",
    [
        lambda t: t.update(step="snapshot"),
        lambda t: t["children"].append({"step": "cast_columns", "args": {"types": {}}}),
        lambda t: t["children"].append({"step": "mystery"}),
        lambda t: t["children"][0].update(children=[{"step": "catalog", "args": {"table": "x"}}]),
        lambda t: t["children"].append({"step": "delimited_text", "args": {}}),
        lambda t: t["args"].pop("sep"),
        lambda t: t.update(children=[]),
    ],
)
def test_invalid_trees_are_rejected_before_any_write(spark, broken):
    root = scratch()
    t = tree(f"{root}/missing_lines", root, "never_created")
    broken(t)
    with pytest.raises(LoadTreeError):
        validate_load_tree(json.dumps(t))
    with pytest.raises(LoadTreeError):
        run_load_tree(spark, t, count_log=f"{root}/log")
    assert not spark.catalog.tableExists("never_created")


def test_jdbc_sink_with_an_unknown_mode_is_rejected_before_any_write():
    sink = {"step": "jdbc", "args": {"url": "jdbc:derby:memory:x", "table": "t", "mode": "upsert"}}
    with pytest.raises(LoadTreeError, match="upsert"):
        validate_load_tree({"step": "parquet", "args": {"path": "in"}, "children": [sink]})


def test_rejected_json_lines_are_kept_with_their_place(spark, sf01):
    from relayline.jobs.roster import roster_json_load

    rejects = f"{tempfile.mkdtemp()}/rejects"
    loaded = roster_json_load(spark, sf01, target=unique_name("roster"), reject_path=rejects).count()
    kept = spark.read.parquet(rejects)
    assert set(kept.columns) == {"file_name", "line_no", "line"}
    assert kept.count() > 0 and kept.count() + loaded == spark.read.parquet(f"{sf01}/roster_json.parquet").count()
