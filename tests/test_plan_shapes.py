"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from relayline.jobs import goods
from relayline.operators.changes import latest_changes, valid_changes
from relayline.operators.feeds import heavy_keys


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_per_key_reductions_aggregate_before_the_shuffle(spark, sf01):
    changes = valid_changes(spark.read.parquet(f"{sf01}/goods_feed.parquet"))
    for df in (latest_changes(changes), heavy_keys(changes.select("goods_id"), "goods_id")):
        plan = plan_of(df)
        head = plan.split("\n\n")[0]
        # a partial aggregate sits below the exchange on the key
        assert head.count("Aggregate") >= 2
        assert head.index("Exchange") < head.rindex("Aggregate")


def test_filters_and_columns_reach_the_scan(spark, sf01):
    plan = plan_of(goods.goods_stock_sync_until(spark, sf01))
    assert "PushedFilters: [IsNotNull(recv_ts), LessThan(recv_ts," in plan
    assert "ReadSchema: struct<recv_ts:timestamp,body:string>" in plan


def test_json_parse_runs_after_the_spread(spark, sf01):
    plan = plan_of(goods.goods_feed_rejects(spark, sf01))
    # node details are listed from the scan upwards: spread first, then one parse
    assert plan.count("parseJson") == 1
    assert plan.index("RoundRobinPartitioning") < plan.index("parseJson")
