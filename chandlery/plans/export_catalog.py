"""Schema inference, reference resolution and constraint checks of the raw export.

The catalog is inferred from a full scan in one aggregation per column:
every shape test is a ``count_if`` of failures and every width a ``max``, so
partial results combine across partitions and no sample or per-file process
is needed. The catalog (one row per column) is the only thing that reaches
the driver, when a typed load builds its casts from it.

Type rules, first fit over all stripped non-blank values:

* no value: ``NUMERIC(12,2)`` if the name holds a money/quantity word, else ``TEXT``
* name holds a code word (tax id, phone, postal code, barcode, sku, ...): text rule
* all ``true``/``false`` in any case: ``BOOLEAN``
* ``dddd-dd-dd``: ``DATE``; with `` ``/``T`` and ``dd:dd:dd``: ``TIMESTAMP``
* ``-?digits``: ``INTEGER`` (32 bits), ``BIGINT`` (64 bits), else ``NUMERIC(digits,0)``
* ``-?digits(.digits)?``: ``NUMERIC(i+s+2, s)``
* text: ``VARCHAR(n)`` with the smallest size bucket holding the longest value, else ``TEXT``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chandlery.functions.text import (
    BOOLEAN_WORDS,
    DATE_SHAPE,
    DECIMAL_POINT_SHAPE,
    INTEGER_SHAPE,
    NUMBER_SHAPE,
    TIMESTAMP_SHAPE,
    contains_any,
    is_blank,
    strip,
)
from chandlery.session import job_folder
from chandlery.sources.export import csv_lines, data_lines, headers, raw_cells, table_lines
from chandlery.sources.publish import current_version, new_version, publish, read_published, version_path
from chandlery.sources.tables import Tables

# Column-name words that keep a column as text whatever its values look like.
CODE_WORDS = ("cpf", "cnpj", "tax_id", "phone", "cep", "postal_code", "zip", "barcode", "access_key", "ncm_code", "sku")
# Column-name words that make an empty column NUMERIC(12,2) instead of TEXT.
NUMERIC_WORDS = ("amount", "price", "cost", "rate", "total", "quantity", "point", "weight", "subtotal")
# VARCHAR size buckets.
VARCHAR_SIZES = (10, 20, 30, 50, 100, 150, 255, 500)
# Reference aliases: a column base name that points at a differently named table.
REFERENCE_ALIASES = (("salesperson", "employees"), ("buyer", "employees"), ("variant", "product_variants"))


def _varchar(max_len: F.Column) -> F.Column:
    rule = F.lit("TEXT")
    for size in reversed(VARCHAR_SIZES):
        rule = F.when(max_len <= size, F.lit(f"VARCHAR({size})")).otherwise(rule)
    return rule


def column_profile(lines: DataFrame) -> DataFrame:
    """Per CSV column: header info plus every flag and width the rules need."""
    c = csv_lines(lines)
    h = headers(c)
    cells = raw_cells(c)
    v = F.col("value")
    s = strip(v)
    nb = ~is_blank(v)
    is_int = s.rlike(INTEGER_SHAPE)
    is_num = s.rlike(NUMBER_SHAPE)
    stats = cells.groupBy("file_name", "position").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(nb).alias("n_nonblank"),
        F.count_if(nb & ~F.lower(s).isin(*BOOLEAN_WORDS)).alias("bad_bool"),
        F.count_if(nb & ~s.rlike(DATE_SHAPE)).alias("bad_date"),
        F.count_if(nb & ~s.rlike(TIMESTAMP_SHAPE)).alias("bad_ts"),
        F.count_if(nb & ~is_int).alias("bad_int"),
        F.count_if(nb & ~is_num).alias("bad_num"),
        F.count_if(nb & is_int & (s).try_cast("int").isNull()).alias("not_int32"),
        F.count_if(nb & is_int & (s).try_cast("bigint").isNull()).alias("not_int64"),
        F.max(F.when(nb & is_int, F.length(F.regexp_replace(s, "^-", "")))).alias("int_digits"),
        F.max(F.when(nb & is_num, F.length(F.regexp_extract(s, r"^-?([0-9]+)", 1)))).alias("whole_digits"),
        F.max(F.when(nb & is_num, F.length(F.regexp_extract(s, r"\.([0-9]+)$", 1)))).alias("frac_digits"),
        F.max(F.when(nb, F.length(s))).alias("max_len"),
    )
    cols = h.select("file_name", "table_name", F.posexplode("columns").alias("pos", "column_name")).select(
        "file_name", "table_name", (F.col("pos") + 1).cast("int").alias("position"), "column_name"
    )
    return cols.join(stats, ["file_name", "position"], "left").fillna(0, subset=["n_values", "n_nonblank"])


def export_schema_inference(lines: DataFrame) -> DataFrame:
    """The column catalog: ``table_name, position, column_name, sql_type,
    nullable, is_key`` for every column of every CSV file."""
    p = column_profile(lines)
    name = F.col("column_name")
    text_rule = _varchar(F.col("max_len"))
    int_rule = (
        F.when(F.col("not_int32") == 0, F.lit("INTEGER"))
        .when(F.col("not_int64") == 0, F.lit("BIGINT"))
        .otherwise(F.format_string("NUMERIC(%d,0)", F.col("int_digits")))
    )
    num_rule = F.format_string(
        "NUMERIC(%d,%d)", F.col("whole_digits") + F.col("frac_digits") + 2, F.col("frac_digits")
    )
    sql_type = (
        F.when(F.col("n_nonblank") == 0, F.when(contains_any(name, NUMERIC_WORDS), "NUMERIC(12,2)").otherwise("TEXT"))
        .when(contains_any(name, CODE_WORDS), text_rule)
        .when(F.col("bad_bool") == 0, "BOOLEAN")
        .when(F.col("bad_date") == 0, "DATE")
        .when(F.col("bad_ts") == 0, "TIMESTAMP")
        .when(F.col("bad_int") == 0, int_rule)
        .when(F.col("bad_num") == 0, num_rule)
        .otherwise(text_rule)
    )
    has_id = F.max((name == "id").cast("int")).over(Window.partitionBy("file_name")) == 1
    is_key = F.when(has_id, name == "id").otherwise(name.endswith("_id"))
    blank_or_none = (F.col("n_nonblank") < F.col("n_values")) | (F.col("n_values") == 0)
    return p.select(
        "table_name",
        "position",
        "column_name",
        sql_type.alias("sql_type"),
        (blank_or_none & ~is_key).alias("nullable"),
        is_key.alias("is_key"),
    )


def _singular(t: F.Column) -> F.Column:
    """English singular of a table name: -sses/-ches/-shes/-xes drop ``es``,
    -ies becomes -y, else a final ``s`` is dropped."""
    return (
        F.when(t.rlike("(sses|ches|shes|xes)$"), F.expr("substring(t, 1, length(t) - 2)"))
        .when(t.endswith("ies"), F.concat(F.expr("substring(t, 1, length(t) - 3)"), F.lit("y")))
        .when(t.endswith("s"), F.expr("substring(t, 1, length(t) - 1)"))
        .otherwise(t)
    )


def export_infer_foreign_keys(lines: DataFrame) -> DataFrame:
    """Parent table of every ``*_id`` column (other than ``id``), by name rules:
    a table whose singular is the base name; an alias of the base name; the
    longest table singular the base ends with (after ``_``); an alias the base
    ends with. Unresolved columns have null parent table and column."""
    c = csv_lines(lines)
    h = headers(c)
    tables = h.select(F.col("table_name").alias("t")).distinct()
    singulars = tables.select(_singular(F.col("t")).alias("singular"), F.col("t").alias("parent"))
    cols = (
        h.select("table_name", F.explode("columns").alias("column_name"))
        .where(F.col("column_name").endswith("_id") & (F.col("column_name") != "id"))
        .distinct()
        .withColumn("base", F.expr("substring(column_name, 1, length(column_name) - 3)"))
    )
    tokens = F.split(F.col("base"), "_")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(tokens)),
        lambda k: F.struct(
            k.alias("k"), F.array_join(F.slice(tokens, k, F.size(tokens) - k + 1), "_").alias("suffix")
        ),
    )
    candidates = (
        cols.select("table_name", "column_name", F.explode(suffixes).alias("s"))
        .select("table_name", "column_name", "s.k", "s.suffix")
        .join(singulars, F.col("suffix") == F.col("singular"), "inner")
        .groupBy("table_name", "column_name")
        .agg(
            F.min(F.when(F.col("k") == 1, F.col("parent"))).alias("exact"),
            F.min_by(F.when(F.col("k") > 1, F.col("parent")), F.when(F.col("k") > 1, F.col("k"))).alias("suffix"),
        )
    )
    alias_exact = F.lit(None).cast("string")
    alias_suffix = F.lit(None).cast("string")
    for alias, target in reversed(REFERENCE_ALIASES):
        alias_exact = F.when(F.col("base") == alias, F.lit(target)).otherwise(alias_exact)
        alias_suffix = F.when(F.col("base").endswith("_" + alias), F.lit(target)).otherwise(alias_suffix)
    parent = F.coalesce(F.col("exact"), alias_exact, F.col("suffix"), alias_suffix)
    return cols.join(candidates, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        parent.alias("parent_table"),
        F.when(parent.isNotNull(), F.lit("id")).alias("parent_column"),
    )


def mixed_number_formats(lines: DataFrame) -> DataFrame:
    """Columns holding both plain integers and numbers with a decimal point."""
    cells = raw_cells(lines)
    s = strip(F.col("value"))
    nb = ~is_blank(F.col("value"))
    return (
        cells.groupBy("file_name", "column_name")
        .agg(
            F.count_if(nb & s.rlike(INTEGER_SHAPE)).alias("integer_values"),
            F.count_if(nb & s.rlike(DECIMAL_POINT_SHAPE)).alias("decimal_values"),
        )
        .where((F.col("integer_values") > 0) & (F.col("decimal_values") > 0))
    )


def value_casts(value: F.Column, sql_type: F.Column) -> F.Column:
    """True when a value, as written, is a valid value of ``sql_type``:
    shape first, then calendar and range validity."""
    v = value
    precision = F.regexp_extract(sql_type, r"^NUMERIC\((\d+),", 1).cast("int")
    scale = F.regexp_extract(sql_type, r",(\d+)\)$", 1).cast("int")
    whole = F.regexp_replace(F.regexp_extract(v, r"^-?([0-9]+)", 1), "^0+", "")
    frac = F.regexp_extract(v, r"\.([0-9]+)$", 1)
    return (
        F.when(sql_type == "BOOLEAN", F.lower(v).isin(*BOOLEAN_WORDS))
        .when(sql_type == "DATE", v.rlike(DATE_SHAPE) & (v).try_cast("date").isNotNull())
        .when(
            sql_type == "TIMESTAMP",
            v.rlike(TIMESTAMP_SHAPE) & (F.regexp_replace(v, "T", " ")).try_cast("timestamp_ntz").isNotNull(),
        )
        .when(sql_type == "INTEGER", v.rlike(INTEGER_SHAPE) & (v).try_cast("int").isNotNull())
        .when(sql_type == "BIGINT", v.rlike(INTEGER_SHAPE) & (v).try_cast("bigint").isNotNull())
        .when(
            sql_type.startswith("NUMERIC"),
            v.rlike(NUMBER_SHAPE) & (F.length(whole) <= precision - scale) & (F.length(frac) <= scale),
        )
        .otherwise(F.lit(True))
    )


def constraint_violations(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cells breaking the catalog, counted per table, column and check
    (``required``, ``cast``, ``length``). The catalog has one row per column,
    so Spark broadcasts it into the join with the cells."""
    cat = catalog.select("table_name", "position", "sql_type", "nullable")
    j = cells.withColumn("table_name", F.regexp_replace("file_name", r"\.[^.]*$", "")).join(
        cat, ["table_name", "position"], "inner"
    )
    v = F.col("value")
    blank = is_blank(v)
    size = F.regexp_extract(F.col("sql_type"), r"^VARCHAR\((\d+)\)$", 1)
    checks = F.array(
        F.when(~F.col("nullable") & blank, F.lit("required")),
        F.when(~blank & ~value_casts(v, F.col("sql_type")), F.lit("cast")),
        F.when((size != "") & (F.length(v) > size.cast("int")), F.lit("length")),
    )
    return (
        j.select("table_name", "column_name", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("check"))
        .groupBy("table_name", "column_name", "check")
        .agg(F.count(F.lit(1)).alias("violations"))
    )


def column_constraint_violations(lines: DataFrame) -> DataFrame:
    """Per export column and check, the cells breaking the inferred catalog."""
    c = csv_lines(lines)
    return constraint_violations(raw_cells(c), export_schema_inference(c))


# ---------------------------------------------------------------- strict load by position into a fixed layout

_SHAPES = {
    "int": INTEGER_SHAPE,
    "bigint": INTEGER_SHAPE,
    "date": DATE_SHAPE,
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
}

# Fixed layout of the stock movements file: (column, Spark type).
STOCK_MOVEMENT_LAYOUT = (
    ("id", "bigint"),
    ("product_variant_id", "bigint"),
    ("location_id", "bigint"),
    ("movement_type", "string"),
    ("quantity", "decimal(12,3)"),
    ("reference_table", "string"),
    ("reference_id", "bigint"),
    ("employee_id", "bigint"),
    ("notes", "string"),
    ("occurred_at", "timestamp_ntz"),
    ("created_at", "timestamp_ntz"),
)
STOCK_MOVEMENT_COLUMNS = tuple(name for name, _t in STOCK_MOVEMENT_LAYOUT)


def layout_columns(fields: F.Column, layout) -> tuple[F.Column, list]:
    """Validity flag and typed columns of one split line for a positional
    layout of ``(name, spark type)``. A line is well formed with exactly as
    many fields as the layout and every non-null value of the right shape and
    range: integers and timestamps (``yyyy-MM-dd HH:mm:ss``) by shape and
    cast, decimals by shape and precision, booleans as true or false in any
    case; text is kept unchanged."""
    ok = F.size(fields) == len(layout)
    typed = []
    for i, (name, spark_type) in enumerate(layout):
        raw = F.get(fields, i)
        if spark_type == "string":
            typed.append(raw.alias(name))
            continue
        if spark_type == "boolean":
            valid = F.lower(raw).isin(*BOOLEAN_WORDS)
            value = F.lower(raw) == "true"
        else:
            shape = NUMBER_SHAPE if spark_type.startswith("decimal") else _SHAPES.get(spark_type, ".*")
            value = raw.try_cast(spark_type)
            valid = raw.rlike(shape) & value.isNotNull()
        ok = ok & (raw.isNull() | valid)
        typed.append(F.when(raw.isNotNull(), value).alias(name))
    return ok, typed


def stock_movement_columns(fields: F.Column) -> tuple[F.Column, list]:
    """``layout_columns`` for the stock movements layout."""
    return layout_columns(fields, STOCK_MOVEMENT_LAYOUT)


def typed_by_layout(file_lines: DataFrame, layout) -> DataFrame:
    """Split and cast a file's data lines by position, keeping validity:
    ``file_name, line_no, line, well_formed`` plus the typed columns."""
    d = data_lines(file_lines)
    ok, typed = layout_columns(F.col("fields"), layout)
    return d.select("file_name", "line_no", "line", ok.alias("well_formed"), *typed)


def typed_stock_movements(file_lines: DataFrame) -> DataFrame:
    """``typed_by_layout`` for the stock movements layout."""
    return typed_by_layout(file_lines, STOCK_MOVEMENT_LAYOUT)


def strict_load(lines: DataFrame, file_name: str, layout) -> DataFrame:
    """Bulk-load one export file by column position into a fixed typed
    layout, one row per data line (repeats included). Any malformed line
    fails the job before anything is returned: one counting pass checks
    every line first."""
    t = typed_by_layout(lines.where(F.col("file_name") == file_name), layout)
    bad = t.where(~F.col("well_formed")).agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first")).first()
    if bad["n"]:
        raise ValueError(f"{bad['n']} malformed lines in {file_name}, the first at line {bad['first']}")
    return t.select(*[name for name, _t in layout])


def stock_movements_strict_load(lines: DataFrame, file_name: str = "stock_movements.csv") -> DataFrame:
    """The stock movements file loaded strictly into its fixed layout."""
    return strict_load(lines, file_name, STOCK_MOVEMENT_LAYOUT)


# ---------------------------------------------------------------- typed read with the inferred catalog


def spark_type_of(sql_type: str) -> str:
    """Spark type of a catalog type; numerics wider than 38 digits stay text."""
    if sql_type in ("INTEGER",):
        return "int"
    if sql_type == "BIGINT":
        return "bigint"
    if sql_type == "BOOLEAN":
        return "boolean"
    if sql_type == "DATE":
        return "date"
    if sql_type == "TIMESTAMP":
        return "timestamp_ntz"
    if sql_type.startswith("NUMERIC"):
        p, s = sql_type[len("NUMERIC(") : -1].split(",")
        return f"decimal({p},{s})" if int(p) <= 38 else "string"
    return "string"


def typed_columns(catalog_rows, fields: F.Column, strict: bool = False) -> list:
    """Typed column expressions for one table from its catalog rows."""
    out = []
    for r in sorted(catalog_rows, key=lambda r: r["position"]):
        raw = F.get(fields, r["position"] - 1)
        target = spark_type_of(r["sql_type"])
        if target == "string":
            out.append(raw.alias(r["column_name"]))
        elif target == "boolean":
            out.append(F.when(raw.isNull(), None).otherwise(F.lower(strip(raw)) == "true").alias(r["column_name"]))
        elif target == "timestamp_ntz":
            out.append((F.regexp_replace(strip(raw), "T", " ")).try_cast(target).alias(r["column_name"]))
        else:
            out.append((strip(raw)).try_cast(target).alias(r["column_name"]))
    return out


def export_typed_read(lines: DataFrame, with_line_no: bool = False) -> dict[str, DataFrame]:
    """Every export CSV file as a DataFrame typed by the inferred catalog
    (code-like columns stay text). The catalog is collected, one row per
    column, to build the projections; the data stays distributed."""
    c = csv_lines(lines)
    catalog = export_schema_inference(c).collect()
    out = {}
    for table, own_lines in table_lines(c).items():
        rows = [r for r in catalog if r["table_name"] == table]
        first = ["line_no"] if with_line_no else []
        out[table] = data_lines(own_lines).select(*first, *typed_columns(rows, F.col("fields")))
    return out


def typed_records(lines: DataFrame) -> DataFrame:
    """All export files read with inferred types in one frame:
    ``table_name, line_no, record``, the record being the typed row as JSON
    (numbers and booleans unquoted, dates and times ISO, nulls kept)."""
    parts = [
        df.select(
            F.lit(table).alias("table_name"),
            "line_no",
            F.to_json(F.struct(*[c for c in df.columns if c != "line_no"]), {"ignoreNullFields": "false"}).alias(
                "record"
            ),
        )
        for table, df in export_typed_read(lines, with_line_no=True).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_export_schema(lines: DataFrame, folder: str) -> None:
    """Infer the column catalog and the references once and publish both
    together under ``folder``, for loads to read with ``stored_export_schema``."""
    spark = lines.sparkSession
    c = csv_lines(lines)
    version = new_version(after=current_version(spark, folder))
    export_schema_inference(c).write.parquet(version_path(folder, version, "columns"))
    export_infer_foreign_keys(c).write.parquet(version_path(folder, version, "references"))
    publish(spark, folder, version)


def stored_export_schema(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The newest column catalog and references stored under ``folder``."""
    return read_published(spark, folder, "columns"), read_published(spark, folder, "references")


# ---------------------------------------------------------------- jobs


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).export_lines


def export_raw_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_cells(_lines(spark, data_dir))


def export_schema_inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the export's schema, keep it for the typed load and return the column catalog."""
    folder = job_folder(spark, "export_schema", data_dir)
    store_export_schema(_lines(spark, data_dir), folder)
    return stored_export_schema(spark, folder)[0]


def export_infer_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_infer_foreign_keys(_lines(spark, data_dir))


def mixed_number_formats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixed_number_formats(_lines(spark, data_dir))


def column_constraint_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_constraint_violations(_lines(spark, data_dir))


def stock_movements_strict_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_movements_strict_load(_lines(spark, data_dir))


def export_typed_read_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export file read with inferred types, one typed record per line."""
    return typed_records(_lines(spark, data_dir))


def export_file_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from chandlery.sources.export import file_listing

    return file_listing(_lines(spark, data_dir))


def export_load_dry_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from chandlery.sources.export import load_dry_run

    return load_dry_run(_lines(spark, data_dir))
