"""Staging views follow later raw loads; loads are idempotent where promised."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fxmart.operators import staging
from fxmart.plans import fx, indicators
from fxmart.plans.warehouse import Warehouse
from fxmart.schemas import RAW_FX_SCHEMA, RAW_INDICATOR_SCHEMA
from fxmart.sources.tables import TableFolder
from tests.compare import bag, spark_rows
from tests.conftest import data_root


def test_sql_views_equal_dataframe_staging(spark):
    for folder in ("sf0.01", "odd"):
        src = os.path.join(data_root(), folder)
        t = TableFolder(spark, src)
        wh = Warehouse(spark)
        wh.create_raw("exchange_rate", RAW_FX_SCHEMA, seed=t.read("exchange_rate_raw"))
        view = fx.publish_fx_staging(wh, t.lookup("currency_lookup"))
        direct = staging.stg_exchange_rate(t.read("exchange_rate_raw"), t.lookup("currency_lookup"))
        assert bag(spark_rows(view)) == bag(spark_rows(direct))
        wh.create_raw("world_bank_raw", RAW_INDICATOR_SCHEMA, seed=t.read("indicator_raw"))
        wview = indicators.publish_indicator_staging(wh, t.lookup("name_rules"))
        wdirect = staging.stg_worldbank(t.read("indicator_raw"), t.lookup("name_rules"))
        assert bag(spark_rows(wview)) == bag(spark_rows(wdirect))


def test_view_reflects_append_and_new_version(spark, tiny):
    t = TableFolder(spark, tiny)
    wh = Warehouse(spark)
    raw = t.read("exchange_rate_raw")
    n = raw.count()
    wh.create_raw("exchange_rate", RAW_FX_SCHEMA, seed=raw)
    view = fx.publish_fx_staging(wh, t.lookup("currency_lookup"))
    assert view.count() == n
    wh.append("exchange_rate", raw.limit(7))
    assert spark.table(wh.view_name("stg_exchange_rate")).count() == n + 7
    wh.write_version("exchange_rate", raw.limit(5))
    assert spark.table(wh.view_name("stg_exchange_rate")).count() == 5


def test_append_twice_adds_batches_twice(spark, tiny):
    t = TableFolder(spark, tiny)
    wh = Warehouse(spark)
    once = fx.append_load(spark, tiny, warehouse=wh).count()
    before = set(wh.raw("exchange_rate").inputFiles())
    again = fx.append_load(spark, tiny, warehouse=wh)
    assert again.count() == once + t.read("fx_batch_rows").count()
    assert before <= set(wh.raw("exchange_rate").inputFiles())


def test_loads_go_on_in_a_reopened_warehouse(spark, tiny):
    name = f"reopened_{os.getpid()}"
    first = bag(spark_rows(fx.fx_monthly_load(spark, tiny, warehouse=Warehouse(spark, name=name))))
    raw = bag(spark_rows(fx.fx_raw(Warehouse(spark, name=name))))
    fact = indicators.indicator_yearly_load(spark, tiny, warehouse=Warehouse(spark, name=name)).count()
    other = spark.newSession()
    wh = Warehouse(other, name=name)
    assert bag(spark_rows(fx.fx_monthly_load(other, tiny, warehouse=wh))) == first
    assert bag(spark_rows(fx.fx_raw(wh))) == raw
    again = indicators.indicator_yearly_load(other, tiny, warehouse=wh).count()
    landed = TableFolder(spark, tiny).read("indicator_raw").count()
    assert again - fact == fact - landed > 0
    assert other.table(wh.view_name("stg_worldbank")).count() == again
    keyed = bag(spark_rows(indicators.indicator_keyed_load(spark, tiny, warehouse=Warehouse(spark, name=name))))
    assert bag(spark_rows(indicators.indicator_keyed_load(other, tiny, warehouse=wh))) == keyed


def test_refresh_reads_the_warehouse_table(spark, tiny):
    wh = Warehouse(spark)
    fx.create_fx_raw(wh, seed=TableFolder(spark, tiny).read("exchange_rate_raw"))
    row = spark.createDataFrame([("New Land", "NWL", "1.5", "0", "2024-01-01", "test")], RAW_FX_SCHEMA)
    wh.append("exchange_rate", row)
    assert fx.fx_marts_refresh(spark, tiny, warehouse=wh).where("country_name = 'New Land'").count() == 1


def test_monthly_load_rerun_changes_nothing(spark, tiny):
    t = TableFolder(spark, tiny)
    wh = Warehouse(spark)
    fx.fx_monthly_load(spark, tiny, warehouse=wh)
    first = bag(spark_rows(fx.fx_raw(wh)))
    again = fx.upsert_payloads(fx.fx_raw(wh), fx._payload_batches(t), wh)
    assert bag(spark_rows(again)) == first
    fx.upsert_into_fx_raw(wh, fx._payload_batches(t), **fx.PAYLOAD_ORDER)
    assert bag(spark_rows(fx.fx_raw(wh))) == first


def test_partitioned_upsert_rewrites_only_touched_years(spark, tiny):
    t = TableFolder(spark, tiny)
    wh = Warehouse(spark)
    fx.create_fx_raw(wh, seed=t.read("exchange_rate_raw"))
    name = wh.table_name("raw", "exchange_rate")

    def locations():
        rows = spark.sql(f"SHOW PARTITIONS {name}").collect()
        out = {}
        for r in rows:
            spec = r[0]
            value = spec.split("=", 1)[1]
            desc = spark.sql(f"DESCRIBE FORMATTED {name} PARTITION (date_year = '{value}')").collect()
            out[value] = [d[1] for d in desc if d[0] == "Location"][0]
        return out

    before = locations()
    batch = t.read("fx_batch_rows").where("date LIKE '2003-%'")
    fx.upsert_into_fx_raw(wh, batch)
    after = locations()
    changed = {k for k in after if after[k] != before.get(k)}
    assert changed == {"2003"}


def test_keyed_indicator_load_is_idempotent_in_any_split(spark, tiny):
    t = TableFolder(spark, tiny)
    payloads = t.read("indicator_payloads")
    good, _ = indicators.keyed_observations(payloads)
    wh = Warehouse(spark)
    cols = [*indicators.KEYED_COLUMNS, "fetched_at", "obs_index"]
    empty = wh.create_raw("world_bank_keyed", good.select(*cols).schema)
    whole = indicators.merge_keyed_observations(empty, good)
    halves = good.withColumn("_h", F.col("payload_id") % 2)
    first = wh.materialize(indicators.merge_keyed_observations(empty, halves.where("_h = 1").drop("_h")), "half")
    second = indicators.merge_keyed_observations(first.select(*cols), halves.where("_h = 0").drop("_h"))
    again = indicators.merge_keyed_observations(wh.materialize(whole, "whole").select(*cols), good)
    key = bag(spark_rows(whole.select(*cols)))
    assert bag(spark_rows(second.select(*cols))) == key
    assert bag(spark_rows(again.select(*cols))) == key


def test_view_follows_rules_that_come_later(spark, odd):
    t = TableFolder(spark, odd)
    wh = Warehouse(spark)
    wh.create_raw("world_bank_raw", RAW_INDICATOR_SCHEMA, seed=t.read("indicator_raw"))
    view = indicators.publish_indicator_staging(wh, t.lookup("name_rules"))
    rules = {r["prefix"]: r["canonical_name"] for r in t.lookup("name_rules").collect()}

    def expected():
        names = [r["country_name"] for r in t.read("indicator_raw").collect()]
        fits = lambda n: max((p for p in rules if n.startswith(p)), key=len, default=None)
        return bag([(n if n is None or fits(n) is None else rules[fits(n)],) for n in names])

    assert bag(spark_rows(view.select("country_name"))) == expected()
    name = t.read("indicator_raw").where("country_name is not null").first()["country_name"]
    rules[name] = "Renamed"
    wh.register_lookup("name_rules", spark.createDataFrame(list(rules.items()), "prefix string, canonical_name string"))
    later = spark.newSession().table(wh.view_name("stg_worldbank"))
    assert bag(spark_rows(later.select("country_name"))) == expected()
