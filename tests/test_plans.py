"""Physical plans: what the jobs must and must not do at scale."""

from __future__ import annotations

import contextlib
import io
import re

from fxmart.operators import marts, merge
from fxmart.plans import fx, indicators, quality
from fxmart.plans.warehouse import Warehouse
from fxmart.schemas import RAW_FX_COLUMNS
from fxmart.sources.tables import TableFolder


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans_of(text: str, table: str) -> int:
    return len(re.findall(rf"Location: InMemoryFileIndex \[[^\]]*/{table}\.parquet\]", text))


def test_lookup_is_broadcast_and_columns_pruned(spark, sf001):
    p = plan(fx.fct_usd_avg(spark, sf001))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    read = re.findall(r"ReadSchema: (struct<[^\n]*>)", p)
    raw_schema = [r for r in read if "usd_exchange_rate" in r][0]
    assert "date_timestamp" not in raw_schema and "source" not in raw_schema
    assert "country_name" not in raw_schema


def test_all_checks_in_one_scan(spark, sf001):
    p = plan(quality.staging_check_run(spark, sf001))
    assert scans_of(p, "exchange_rate_raw") == 1


def test_no_python_in_parsing_and_loading(spark, sf001):
    for df in (
        fx.fx_rates_explode(spark, sf001),
        indicators.indicator_rows_flatten(spark, sf001),
        indicators.indicator_dedup_latest(spark, sf001),
        fx.currency_cross_rates(spark, sf001),
    ):
        p = plan(df)
        assert "Python" not in p and "MapInPandas" not in p and "ArrowEval" not in p


def test_upsert_never_hash_shuffles_the_target(spark, sf001):
    t = TableFolder(spark, sf001)
    wh = Warehouse(spark)
    merged, _ = merge.keyed_upsert(
        t.read("exchange_rate_raw").select(*RAW_FX_COLUMNS), t.read("fx_batch_rows"), stage=wh.materialize
    )
    p = plan(merged)
    # The target's full rows reach the join without a hash exchange: the batch side is broadcast.
    # Only its two key columns are shuffled, after a map-side distinct.
    assert "BroadcastHashJoin" in p
    hashed_inputs = re.findall(r"Exchange\nInput \[\d+\]: \[([^\n]*)\]\nArguments: hashpartitioning", p)
    assert hashed_inputs
    assert not any("usd_exchange_rate" in cols for cols in hashed_inputs)


def test_yearly_average_combines_map_side(spark, sf001):
    t = TableFolder(spark, sf001)
    stg = fx.stg_exchange_rate(spark, sf001)
    p = plan(marts.fct_usd_avg(stg))
    assert "partial_sum" in p and "partial_count" in p
    assert t.read("exchange_rate_raw") is not None


def test_current_values_aggregate_not_window(spark, sf001):
    p = plan(indicators.indicator_dedup_latest(spark, sf001))
    assert "Window" not in p
    assert "partial_min_by" in p
