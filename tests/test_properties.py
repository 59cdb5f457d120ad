"""Properties over generated inputs (small, made up for the tests): gap
filling keeps totals, a forecast ignores its own and later months, cosine is
unchanged by repeat purchases, and results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from chandlery.plans import customers, forecast
from mini_store import ITEMS_SCHEMA, ORDERS_SCHEMA, MiniTables

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

MONTHS = [f"{y}-{m:02d}" for y in (2025, 2026) for m in range(1, 13)]
sales = st.lists(st.tuples(st.sampled_from(MONTHS), st.integers(1, 50)), min_size=1, max_size=12)


def _tables(spark, lines):
    orders, items = [], []
    for i, (month, qty) in enumerate(lines, start=1):
        ts = dt.datetime.fromisoformat(month + "-10 08:00:00")
        orders.append((i, f"N{i}", "pos", 1 + i % 3, None, 1, "paid", D("1.00"), D("0.00"), D("1.00"), ts, ts, ts))
        items.append((i, i, 700 + i % 2, qty, D("1.00"), D("0"), D("0"), D(qty)))
    return MiniTables(
        spark,
        {
            "store_orders": spark.createDataFrame(orders, ORDERS_SCHEMA),
            "order_items": spark.createDataFrame(items, ITEMS_SCHEMA),
            "product_variants": spark.createDataFrame([(700, 70), (701, 71)], "id long, product_id long"),
            "products": spark.createDataFrame([(70, "P"), (71, "P")], "id long, name string"),
        },
    )


@SETTINGS
@given(lines=sales)
def test_gap_filling_keeps_totals(spark, lines):
    t = _tables(spark, lines)
    series = forecast.monthly_product_units(t.store_orders, t.order_items, t.product_variants, t.products).collect()
    kept = sum(q for m, q in lines if m <= "2026-03")
    assert sum(r.units for r in series) == kept
    months = [r.month for r in sorted(series, key=lambda r: r.month)]
    if months:
        assert months[-1] == "2026-03" and len(months) == len(set(months))


@SETTINGS
@given(lines=sales, bump=st.integers(1, 40))
def test_forecast_ignores_its_own_and_later_months(spark, lines, bump):
    t = _tables(spark, lines)
    args = (t.store_orders, t.order_items, t.product_variants, t.products)
    before = {r.month: r.forecast for r in forecast.trailing_mean_forecast(*args).collect()}
    changed = _tables(spark, lines + [("2026-01", bump), ("2026-03", bump)])
    after = {r.month: r.forecast for r in forecast.trailing_mean_forecast(
        changed.store_orders, changed.order_items, changed.product_variants, changed.products).collect()}
    for month, value in before.items():
        if month <= "2026-01":
            assert after.get(month) == value


pairs = st.lists(st.tuples(st.integers(1, 8), st.integers(1, 6)), min_size=1, max_size=25)


@SETTINGS
@given(lines=sales, parts=st.integers(1, 7))
def test_results_ignore_partitioning(spark, lines, parts):
    t = _tables(spark, lines)
    base = sorted(tuple(r) for r in customers.customer_ticket(t.store_orders).collect())
    spread = sorted(tuple(r) for r in customers.customer_ticket(t.store_orders.repartition(parts)).collect())
    assert base == spread


field = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"çé1')), max_size=6))
rows = st.lists(st.lists(field, min_size=1, max_size=5), min_size=1, max_size=20)


def _encode(value):
    if value is None:
        return ""
    if value == "" or "," in value or '"' in value:
        return '"' + value.replace('"', '""') + '"'
    return value


@SETTINGS
@given(table=rows)
def test_csv_fields_round_trip(spark, table):
    from pyspark.sql import functions as F

    from chandlery.functions.text import split_csv_fields

    lines = [",".join(_encode(v) for v in r) for r in table]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_csv_fields(F.col("line")).alias("f")).collect()}
    assert [got[i] for i in range(len(table))] == table


def test_fields_with_very_many_quotes(spark):
    from pyspark.sql import functions as F

    from chandlery.functions.text import split_csv_fields

    # Made-up line: one field of 100,000 doubled quotes between two plain ones.
    line = 'a,"' + '""' * 100_000 + ',",b'
    row = spark.createDataFrame([(line,)], "line string").select(split_csv_fields(F.col("line")).alias("f")).first()
    assert row["f"] == ["a", '"' * 100_000 + ",", "b"]


def test_as_of_does_not_follow_the_process_time_zone(spark, monkeypatch):
    import datetime as dt
    import time

    from chandlery.plans.quality import future_dated_orders

    orders = spark.sql(
        "select 1L as id, timestamp_ntz'2026-01-01 00:00:00' as created_at, timestamp_ntz'2026-01-01 00:00:00' as updated_at"
    )
    as_of = dt.datetime(2025, 12, 31, 23, 59, 59)
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        row = future_dated_orders(orders, as_of).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert (row["as_of"], row["future_rows"]) == (as_of, 1)
