"""Purchasing: loading the purchasing files, supplier performance, references and proposals.

The purchasing system exports whole CSV files, several for each table, whose
quoted fields may hold line breaks. Cut into records they have the same layout
as the ERP export's lines, so the same schema inference, checks and
all-or-nothing publication apply to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.functions.dates import month_from_label, month_start, seconds_between
from chandlery.operators.orders import distinct_lines, order_lines
from chandlery.plans.export_load import LoadRejected, export_load_validated
from chandlery.plans.stock import movements
from chandlery.session import job_folder, materialize
from chandlery.sources.export import csv_records, data_lines, headers, raw_cells, table_name_of
from chandlery.sources.tables import Tables

PROPOSAL_MONTH, PROPOSAL_WINDOW = "2026-04", 3
SUPPLIERS_FILE = "product_suppliers.csv"


def table_of_part(file_name: Column) -> Column:
    """The table a file belongs to: its name up to the first hyphen."""
    return table_name_of(F.substring_index(file_name, "-", 1))


# ---------------------------------------------------------------- load


def _joined_parts(records: DataFrame, files: DataFrame) -> DataFrame:
    """Put the files of each table end to end, as one file named after the
    table with a single header; files without one, or with another one, are rejected."""
    parts = headers(records).select("file_name", "header_no", "columns", table_of_part(F.col("file_name")).alias("table"))
    without = files.join(parts, "file_name", "left_anti").select("file_name").collect()
    if without:
        raise LoadRejected(f"files without a header: {sorted(r['file_name'] for r in without)}")
    unlike = parts.groupBy("table").agg(F.count_distinct("columns").alias("n")).where("n > 1").collect()
    if unlike:
        raise LoadRejected(f"tables whose files differ in their header: {sorted(r['table'] for r in unlike)}")
    place = F.row_number().over(Window.partitionBy("table").orderBy("file_name"))
    in_header = F.col("line_no") == F.col("header_no")
    # One short row per file; a file has fewer than 2**40 records.
    return (
        records.join(F.broadcast(parts.withColumn("place", place)), "file_name")
        .where(~in_header | (F.col("place") == 1))
        .select(
            F.concat("table", F.lit(".csv")).alias("file_name"),
            F.when(in_header, 0).otherwise(F.shiftleft(F.col("place").cast("long"), 40) + F.col("line_no")).alias("line_no"),
            "line",
        )
    )


def purchasing_folder_load(files: DataFrame, target: str, reset: bool = False) -> DataFrame:
    """Load whole CSV files (``file_name``, ``content``) into typed tables under ``target``, all or none.

    Files whose names agree up to the first hyphen form one table. Types, keys and
    references are inferred over all files of a table together, stored beside
    ``target`` and enforced as ``export_load_validated`` does. A file without a header
    or with another one than its table's also rejects the load. A rejected load
    leaves the version published before readable.

    Returns ``table_name``, ``files``, ``rows``, ``null_cells`` (empty fields without
    quotes) and ``multiline_cells`` (values that hold a line break).
    """
    # The texts are cut once; records of a large file then spread over the tasks.
    records = materialize(csv_records(files).repartition("file_name", "line_no"))
    lines = _joined_parts(records, files)
    loaded = export_load_validated(lines, target, reset=reset)
    counts = files.groupBy(table_of_part(F.col("file_name")).alias("table_name")).agg(F.count(F.lit(1)).alias("files"))
    cells = raw_cells(lines).groupBy(table_name_of(F.col("file_name")).alias("table_name")).agg(
        F.count_if(F.col("value").isNull()).alias("null_cells"),
        F.count_if(F.col("value").rlike("[\r\n]")).alias("multiline_cells"),
    )
    filled = loaded.join(counts, "table_name").join(cells, "table_name", "left")
    return filled.fillna(0).select("table_name", "files", "rows", "null_cells", "multiline_cells")


# ---------------------------------------------------------------- tables read by name


def _columns_by_name(lines: DataFrame, types: dict[str, str]) -> DataFrame:
    """Columns of CSV lines, found by their header and cast; a value that does not fit its type is null."""
    value = {c: F.get("fields", F.array_position("columns", c).cast("int") - 1) for c in types}
    return data_lines(lines).select(*[value[c].try_cast(t).alias(c) for c, t in types.items()])


def purchasing_table(files: DataFrame, table: str, **types: str) -> DataFrame:
    """Some columns of one table of the purchasing files, with their Spark types."""
    return _columns_by_name(csv_records(files.where(table_of_part(F.col("file_name")) == table)), types)


# ---------------------------------------------------------------- suppliers


def supplier_delivery_performance(files: DataFrame) -> DataFrame:
    """Per supplier: orders, those delivered and delivered late, mean days from
    order to first receipt, and units ordered and received on delivered orders.

    Receipts and items are summed up per order first, so an order in several receipts counts once.
    """
    orders = purchasing_table(
        files, "purchase_orders", id="long", supplier_id="long", placed_at="timestamp_ntz", expected_delivery_at="date"
    )
    receipts = purchasing_table(files, "goods_receipts", purchase_order_id="long", received_at="timestamp_ntz")
    items = purchasing_table(
        files, "purchase_order_items", id="long", purchase_order_id="long", quantity_ordered="decimal(12,3)"
    )
    received = purchasing_table(
        files, "goods_receipt_items", purchase_order_item_id="long", quantity_received="decimal(12,3)"
    )
    first = receipts.groupBy(F.col("purchase_order_id").alias("id")).agg(F.min("received_at").alias("first_at"))
    of_item = received.groupBy(F.col("purchase_order_item_id").alias("id")).agg(F.sum("quantity_received").alias("came"))
    units = items.join(of_item, "id", "left").groupBy(F.col("purchase_order_id").alias("id"))
    units = units.agg(F.sum("quantity_ordered").alias("ordered"), F.sum("came").alias("came"))
    delivered = F.col("first_at").isNotNull()
    sums = (
        orders.join(first, "id", "left")
        .join(units, "id", "left")
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("first_at").alias("delivered_orders"),
            F.count_if(F.to_date("first_at") > F.col("expected_delivery_at")).alias("late_orders"),
            (F.avg(seconds_between(F.col("placed_at"), F.col("first_at")).cast("double")) / 86400).alias("mean_lead_days"),
            F.coalesce(F.sum(F.when(delivered, F.col("ordered"))), F.lit(0)).cast("bigint").alias("units_ordered"),
            F.coalesce(F.sum(F.when(delivered, F.col("came"))), F.lit(0)).cast("decimal(22,3)").alias("units_received"),
        )
    )
    rate = F.try_divide(F.col("units_received").cast("double"), F.col("units_ordered").cast("double"))
    return sums.withColumn("fill_rate", rate)


def purchase_proposal(
    lines: DataFrame, orders: DataFrame, items: DataFrame, month: str = PROPOSAL_MONTH, window: int = PROPOSAL_WINDOW
) -> DataFrame:
    """What to buy for ``month``: the variants whose stock falls short of the forecast.

    The forecast is the mean units sold over the ``window`` months before, without
    those before a variant's first sale. The supplier is the preferred one with the
    lowest quoted cost.
    """
    start = month_from_label(F.lit(month))
    sold = order_lines(orders, items, ["placed_at"], ["product_variant_id", "quantity"]).where(F.col("placed_at") < start)
    sales = sold.groupBy("product_variant_id").agg(
        F.min(month_start("placed_at")).alias("first_month"),
        F.coalesce(F.sum(F.when(F.col("placed_at") >= F.add_months(start, -window), F.col("quantity"))), F.lit(0)).alias("units"),
    )
    months = F.least(F.lit(window), F.months_between(start, F.col("first_month")).cast("int"))
    moved = movements(lines, ["product_variant_id", "quantity", "occurred_at"]).where(F.col("occurred_at") < start)
    stock = moved.groupBy("product_variant_id").agg(F.sum("quantity").alias("on_hand"))
    missing = F.col("units") - F.greatest("on_hand", F.lit(0)) * F.col("months")
    needed = (
        sales.withColumn("months", months)
        .join(stock, "product_variant_id", "left")
        .withColumn("on_hand", F.coalesce("on_hand", F.lit(0)).cast("decimal(22,3)"))
        .withColumn("to_buy", F.ceil(missing / F.col("months")).cast("bigint"))
        .where("to_buy > 0")
    )
    offers = _columns_by_name(
        lines.where(F.col("file_name") == SUPPLIERS_FILE),
        {
            "product_variant_id": "long",
            "supplier_id": "long",
            "last_quoted_cost": "decimal(12,2)",
            "lead_time_days": "int",
            "is_preferred": "string",
        },
    )
    cost = F.col("last_quoted_cost")
    not_preferred = F.coalesce(F.lower("is_preferred") != "true", F.lit(True))
    order = F.struct(not_preferred.alias("other"), cost.isNull().alias("no_cost"), cost, "supplier_id")
    chosen = offers.groupBy("product_variant_id").agg(F.min_by(F.struct("supplier_id", cost, "lead_time_days"), order).alias("s"))
    return needed.join(chosen, "product_variant_id", "left").select(
        "product_variant_id",
        (F.col("units") / F.col("months")).cast("double").alias("forecast"),
        "on_hand",
        "to_buy",
        F.col("s.supplier_id").alias("supplier_id"),
        F.col("s.last_quoted_cost").alias("unit_cost"),
        F.col("s.lead_time_days").alias("lead_time_days"),
    )


# ---------------------------------------------------------------- references of stock movements


def _referred_to(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``column`` is among the single column of ``ids``. Only the
    ids are held in memory; the rows, which may be many more, stream past them."""
    ids = ids.toDF(column).distinct()
    return rows.join(ids.hint("shuffle_hash"), column, "left_semi")


def stock_movement_reference_check(
    lines: DataFrame, files: DataFrame, orders: DataFrame, items: DataFrame, return_items: DataFrame
) -> DataFrame:
    """Per table that stock movements refer to: movements, those without an id,
    those whose id exists or does not, and those that exist but concern other
    variants. Unknown tables have only the first two counts.

    Equal references are counted once before any join, so those without an id never meet
    in one task. The other tables are first cut down to the rows that movements refer to.
    """
    reference = ["reference_table", "reference_id"]
    moved = materialize(movements(lines, [*reference, "product_variant_id"]).groupBy(*reference, "product_variant_id").count())

    def wanted(table: str) -> DataFrame:
        return moved.where(F.col("reference_table") == table).select(F.col("reference_id").alias("id"))

    bought = purchasing_table(files, "purchase_order_items", id="long", product_variant_id="long")
    received = purchasing_table(files, "goods_receipt_items", id="long", purchase_order_item_id="long")
    received = _referred_to(received, "id", wanted("goods_receipt_items"))
    returned = _referred_to(return_items, "id", wanted("return_items"))
    returned = returned.select(F.col("id").alias("return_id"), F.col("order_item_id").alias("id"))
    sold = distinct_lines(
        _referred_to(items, "id", wanted("order_items").union(returned.select("id"))), ["product_variant_id"], by="id"
    )
    sold_in_orders = distinct_lines(_referred_to(items, "order_id", wanted("orders")), ["product_variant_id"])
    known = {
        "orders": (
            _referred_to(orders, "id", wanted("orders")),
            sold_in_orders.select(F.col("order_id").alias("id"), "product_variant_id"),
        ),
        "order_items": (sold, sold.select("id", "product_variant_id")),
        "return_items": (
            returned.select(F.col("return_id").alias("id")),
            returned.join(sold, "id").select(F.col("return_id").alias("id"), "product_variant_id"),
        ),
        "goods_receipt_items": (
            received,
            received.select(F.col("id").alias("receipt_id"), F.col("purchase_order_item_id").alias("id"))
            .join(_referred_to(bought, "id", received.select("purchase_order_item_id")), "id")
            .select(F.col("receipt_id").alias("id"), "product_variant_id"),
        ),
    }
    ids, variants = None, None
    for table, (rows, behind) in known.items():
        name = F.lit(table).alias("reference_table")
        own_ids = rows.select(name, F.col("id").alias("reference_id"), F.lit(True).alias("exists"))
        own_variants = behind.select(name, F.col("id").alias("reference_id"), "product_variant_id", F.lit(True).alias("same"))
        ids = own_ids if ids is None else ids.union(own_ids)
        variants = own_variants if variants is None else variants.union(own_variants)

    checked = moved.join(ids.distinct(), reference, "left").join(
        variants.distinct(), [*reference, "product_variant_id"], "left"
    )

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    def if_known(counted: Column) -> Column:
        return F.when(F.col("reference_table").isin(*known), counted)

    has_id, exists = F.col("reference_id").isNotNull(), F.col("exists").isNotNull()
    return checked.groupBy("reference_table").agg(
        F.sum("count").alias("movements"),
        total(~has_id).alias("without_id"),
        if_known(total(exists)).alias("found"),
        if_known(total(has_id & ~exists)).alias("orphans"),
        if_known(total(exists & F.col("same").isNull())).alias("wrong_variant"),
    )


# ---------------------------------------------------------------- jobs


def purchasing_folder_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchasing files under the session's output folder, replacing an earlier publication."""
    target = job_folder(spark, "purchasing_tables", data_dir)
    return purchasing_folder_load(Tables(spark, data_dir).purchasing_files, target, reset=True)


def supplier_delivery_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return supplier_delivery_performance(Tables(spark, data_dir).purchasing_files)


def purchase_proposal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchase_proposal(t.export_lines, t.store_orders, t.order_items)


def stock_movement_reference_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock_movement_reference_check(t.export_lines, t.purchasing_files, t.store_orders, t.order_items, t.return_items)
