"""The sales line mart: its rows and what a refresh writes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chandlery.plans import line_mart
from chandlery.sources.publish import current_version
from chandlery.sources.tables import Tables
from conftest import data_root
from oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(line_mart.sales_line_mart_job(spark, data_dir), data_dir, line_mart.SALES_LINE_MART_SQL)


def test_refresh_writes_changed_months_only(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    target = os.path.join(scratch_dir, "mart")

    def lines(returns=t.return_items):
        return line_mart.sales_lines(t.store_orders, t.order_items, t.product_variants, t.products, returns)

    before = lines().cache()
    months = {r["month"] or line_mart.NO_MONTH for r in before.select("month").distinct().collect()}
    assert set(line_mart.refresh_mart(lines(), target)) == months
    version = current_version(spark, target)
    assert line_mart.refresh_mart(lines(), target) == []
    assert current_version(spark, target) == version

    changed = before.where("month is not null").orderBy("order_item_id").first()
    new = t.return_items.limit(1).withColumns({"id": F.lit(-1).cast("long"), "order_item_id": F.lit(changed["order_item_id"]), "quantity": F.lit(1).cast("decimal(10,3)")})
    with_return = lines(t.return_items.union(new))
    assert line_mart.refresh_mart(with_return, target) == [changed["month"]]
    assert line_mart.read_mart(spark, target).exceptAll(with_return).isEmpty()
    assert line_mart.read_mart(spark, target).count() == before.count()
    assert line_mart.read_mart(spark, target, [changed["month"]]).select("month").distinct().count() == 1
