"""Hand-checked figures of the mini store, one test per rule."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from chandlery.plans import customers, recommend, sales
from mini_store import mini_store


@pytest.fixture(scope="module")
def t(spark):
    return mini_store(spark)


def test_kpis_count_every_status(t):
    r = sales.sales_kpis(t.store_orders, t.customers).first()
    assert (r.revenue, r.orders, r.customers, r.average_order) == (D("345.00"), 4, 4, D("86.25"))
    assert (r.pos_orders, r.ecommerce_orders) == (3, 1)


def test_kpis_can_exclude_statuses(t):
    r = sales.sales_kpis(t.store_orders, t.customers, exclude_statuses=["cancelled"]).first()
    assert (r.revenue, r.orders) == (D("295.00"), 3)


def test_category_sales(t):
    got = {r.category_name: (r.revenue, r.quantity) for r in
           sales.category_sales(t.order_items, t.product_variants, t.products, t.categories).collect()}
    assert got == {"Cat One": (D("190.00"), 19), "Cat Two": (D("155.00"), 7)}


def test_return_loss_merges_namesakes(t):
    got = [(r.product_name, r.loss) for r in
           sales.return_loss_by_product(t.return_items, t.order_items, t.product_variants, t.products).collect()]
    assert got == [("A", D("40.00")), ("B", D("10.00"))]


def test_profit_uses_current_cost(t):
    got = {r.customer_id: r.profit for r in
           customers.customer_profit(t.store_orders, t.order_items, t.product_variants).collect()}
    assert got == {1: D("77.00"), 2: D("56.00"), 3: D("41.00")}


def test_loyal_ties_break_on_id(t):
    got = [(r.customer_id, r.average_ticket) for r in customers.loyal_customers(
        t.store_orders, t.order_items, t.product_variants, t.products, min_diversity=2, top=2).collect()]
    assert got == [(2, D("120.00")), (1, D("75.00"))]
    mix = {r.category_id: r.units for r in customers.loyal_category_mix(
        t.store_orders, t.order_items, t.product_variants, t.products, t.categories, min_diversity=2, top=2).collect()}
    assert mix == {1: 13, 2: 6}


def test_interaction_density_and_cosine(t):
    pairs = recommend.customer_product_interactions(t.store_orders, t.order_items, t.product_variants)
    d = recommend.interaction_density(pairs).first()
    assert (d.customers, d.products, d.interactions) == (3, 3, 6)
    assert d.density == pytest.approx(6 / 9)
    cos = {(r.product_a, r.product_b): r.cosine for r in recommend.item_cosine_similarity(pairs).collect()}
    assert cos[(10, 11)] == pytest.approx(0.8165, abs=1e-4)
    assert cos[(10, 12)] == pytest.approx(0.5774, abs=1e-4)
    assert cos[(11, 10)] == cos[(10, 11)]


def test_similar_products_fill_with_zero(t):
    pairs = recommend.customer_product_interactions(t.store_orders, t.order_items, t.product_variants)
    got = [(r.product_id, round(r.cosine, 4)) for r in recommend.similar_products(pairs, t.products, "B").collect()]
    assert got == [(10, 0.8165), (12, 0.0)]
    anchor = recommend.similar_products(pairs, t.products, "A").first().anchor_id
    assert anchor == 10
    with pytest.raises(ValueError):
        recommend.similar_products(pairs, t.products, "C")
    with pytest.raises(ValueError):
        recommend.similar_products(pairs, t.products, "no such product")


def test_all_anchors_equal_single_anchor(t):
    pairs = recommend.customer_product_interactions(t.store_orders, t.order_items, t.product_variants)
    every = recommend.similar_products_all_anchors(pairs, t.products).collect()
    for anchor in (10, 11, 12):
        one = recommend.similar_products_by_id(pairs, t.products, anchor).collect()
        mine = sorted((r.rank, r.product_id, round(r.cosine, 9)) for r in every if r.anchor_id == anchor)
        assert mine == [(r.rank, r.product_id, round(r.cosine, 9)) for r in one]


def test_dashboard_sections_round_trip(t, tmp_path):
    import glob
    import json

    from chandlery.plans import report

    out = str(tmp_path / "dashboard")
    row = report.sales_dashboard_report(t, output_path=out, product_name="A", anchor_name="B").first()
    assert row.kpis.revenue == D("345.00") and row.kpis.orders == 4
    assert row.weekday_sales.days[0] == "Monday" and row.weekday_sales.means[:2] == [75.0, 60.0]
    assert row.top_categories.names == ["Cat One", "Cat Two"]
    assert row.return_loss_by_product.products == ["A", "B"]
    assert row.recommendation.neighbours == ["A", "A"] and row.recommendation.similarities == [0.8165, 0.0]
    doc = json.loads(open(glob.glob(out + "/*.json")[0], encoding="utf-8").read())
    assert len(doc) == 9
    assert doc["kpis"]["revenue"] == 345.0 and doc["most_profitable_customers"]["profit"] == [77.0, 56.0, 41.0]


def test_dashboard_keeps_its_other_sections_without_the_anchor(t):
    from chandlery.plans import report

    known = report.sales_dashboard_report(t, product_name="A", anchor_name="B").first()
    row = report.sales_dashboard_report(t, product_name="A", anchor_name="no such product").first()
    assert (row.recommendation.anchor, row.recommendation.neighbours, row.recommendation.similarities) == ("no such product", [], [])
    assert row[:-1] == known[:-1]
    with pytest.raises(ValueError):
        recommend.similar_products(
            recommend.customer_product_interactions(t.store_orders, t.order_items, t.product_variants), t.products, "no such product"
        )
