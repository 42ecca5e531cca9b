"""Data-quality, curation, feature-table and profiling jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import baskets, profiling, quality
from churnlens.plans.context import DEFAULT_AS_OF, ShopContext
from churnlens.session import fresh_work_path, materialize, remove_own_path, work_path
from churnlens.sources.commits import replace_table
from churnlens.sources.schemas import BASE_TABLES, CUSTOMER_FEATURES
from churnlens.sources.tables import table_path

ALL_TABLES = BASE_TABLES + ("churn_predictions", "model_runs")
FEATURE_PROFILE_COLUMNS = (
    "customer_id",
    "age",
    "total_orders",
    "total_spent",
    "avg_order_value",
    "days_since_last_order",
    "churn",
)
CORRELATION_COLUMNS = ("age", "total_orders", "total_spent", "avg_order_value", "days_since_last_order", "churn")


def _tables(ctx: ShopContext, names) -> dict[str, DataFrame]:
    return {name: ctx.tables.table(name) for name in names}


def build_customer_features(
    spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Derive the churn feature table and write it, replacing an earlier one.

    The table goes to ``output`` or to ``customer_ml_features`` under the
    shared work folder; the written table is returned.
    """
    ctx = ShopContext(spark, location, as_of)
    output = output or table_path(work_path(spark, "tables"), "customer_ml_features")
    features = ctx.features.select([F.col(f.name).cast(f.dataType) for f in CUSTOMER_FEATURES.fields])
    return materialize(features, output)


def build_preference_features(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write each customer's season and product preferences as further model inputs; returns them."""
    ctx = ShopContext(spark, location)
    features = baskets.preference_features(ctx.tables.customers, ctx.orders, ctx.tables.order_lines, ctx.tables.products)
    return materialize(features, output or fresh_work_path(spark, "preference-features"))


def check_row_rules(spark: SparkSession, location: str) -> DataFrame:
    """Rows breaking each declared row rule of the base tables, zero counts included."""
    return quality.check_row_rules(_tables(ShopContext(spark, location), BASE_TABLES))


def check_unique_keys(spark: SparkSession, location: str) -> DataFrame:
    """Null and repeated values of primary and unique keys."""
    return quality.check_unique_keys(_tables(ShopContext(spark, location), BASE_TABLES + ("churn_predictions",)))


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Orphan rows and values per relationship between the shop tables."""
    return quality.check_foreign_keys(_tables(ShopContext(spark, location), BASE_TABLES + ("churn_predictions",)))


def table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Row count of every shop table as stored."""
    return quality.table_row_counts(_tables(ShopContext(spark, location), ALL_TABLES))


def data_quality_summary(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers without orders, customers labelled churned, orders without lines."""
    ctx = ShopContext(spark, location, as_of)
    return quality.data_quality_summary(ctx.features, ctx.tables.shop_orders, ctx.tables.order_lines)


def preview_rows(
    spark: SparkSession,
    location: str,
    table: str = "customers",
    columns: tuple[str, ...] = ("customer_id", "name", "city", "gender", "age"),
    n: int = 10,
) -> DataFrame:
    """The first ``n`` rows of a table's chosen columns in key order."""
    return quality.preview_rows(ShopContext(spark, location).tables.table(table), list(columns), n)


def ingest_base_tables(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Curate the five raw base extracts and report counts per table.

    Reads each table under its declared schema, drops repeated deliveries,
    writes one curated table per input and one quarantine table (with the
    rules each row broke) under ``output``, which defaults to a new folder in
    the shared work folder. Returns (table_name, rows_read,
    duplicates_dropped, rows_written, rows_quarantined).
    """
    ctx = ShopContext(spark, location)
    output = output or fresh_work_path(spark, "curated")
    scratch = fresh_work_path(spark, "curation")
    curated = quality.curate_tables(_tables(ctx, BASE_TABLES), scratch)
    rows = []
    for name in BASE_TABLES:
        kept, held, deduped = curated[name]
        read = ctx.tables.table(name).count()
        kept_written = materialize(kept, table_path(output, name))
        held_written = materialize(held, table_path(f"{output}/quarantine", name))
        written, quarantined = kept_written.count(), held_written.count()
        rows.append((name, read, read - written - quarantined, written, quarantined))
    remove_own_path(spark, scratch)
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, duplicates_dropped bigint, rows_written bigint, rows_quarantined bigint"
    )


def cascade_delete_customers(
    spark: SparkSession, location: str, customer_ids: DataFrame, output: str | None = None
) -> DataFrame:
    """Remove customers and everything that depends on them; write the reduced tables.

    Returns (table_name, rows_before, rows_deleted, rows_after) over rows as
    stored. The reduced tables go to ``output`` (default: a new folder in
    the shared work folder).
    """
    ctx = ShopContext(spark, location)
    names = ("customers", "shop_orders", "order_lines", "customer_activity", "churn_predictions")
    tables = _tables(ctx, names)
    reduced = quality.cascade_delete_customers(tables, customer_ids)
    output = output or fresh_work_path(spark, "after-delete")
    rows = []
    for name in names:
        before = tables[name].count()
        after = materialize(reduced[name], table_path(output, name)).count()
        rows.append((name, before, before - after, after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


def delete_products(spark: SparkSession, location: str, product_ids: DataFrame, catalog: str | None = None) -> DataFrame:
    """Delete products from the catalog, or none of them if any is still referenced by an order line.

    Returns per requested product of the catalog how many lines reference it
    and whether it was deleted. The reduced catalog replaces the table at
    ``catalog`` in one step (default: a new folder); a refusal writes nothing.
    """
    tables = _tables(ShopContext(spark, location), ("products", "order_lines"))
    found = materialize(quality.product_references(tables, product_ids), fresh_work_path(spark, "references"))
    blocked = not found.where("referencing_lines > 0").isEmpty()
    if not blocked:
        left = tables["products"].join(found.select("product_id"), "product_id", "left_anti")
        replace_table(left.select(*tables["products"].columns), catalog or table_path(fresh_work_path(spark, "after-delete"), "products"))
    return found.withColumn("deleted", F.lit(not blocked))


# Profiling of the feature table.


def column_overview(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Type, non-null count and row count per feature column."""
    return profiling.column_overview(ShopContext(spark, location, as_of).features)


def numeric_summary(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Exact count, mean, std, min, quartiles and max of the numeric feature columns."""
    features = ShopContext(spark, location, as_of).features.persist()
    try:
        return profiling.numeric_summary(features, FEATURE_PROFILE_COLUMNS)
    finally:
        features.unpersist()


def approx_numeric_summary(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """As numeric_summary, with sketched quartiles, in a single pass."""
    return profiling.approx_numeric_summary(ShopContext(spark, location, as_of).features, FEATURE_PROFILE_COLUMNS)


def missing_value_report(spark: SparkSession, location: str) -> DataFrame:
    """Null counts and shares of the customer table as stored."""
    return profiling.missing_value_report(ShopContext(spark, location).tables.customers)


def class_balance(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Count and share of each churn class, with an imbalance flag."""
    return profiling.class_balance(ShopContext(spark, location, as_of).features, "churn")


def correlation_matrix(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Pairwise Pearson correlation of the numeric feature columns and the label."""
    return profiling.correlation_matrix(ShopContext(spark, location, as_of).features, CORRELATION_COLUMNS)
