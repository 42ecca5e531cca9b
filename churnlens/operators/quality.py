"""Integrity and data-quality checks, curation and cascading deletes.

Parquet tables enforce no constraints, so the shop's declared rules are
checked as set-based jobs: one aggregation per table counts every row rule,
keys are checked with one grouping per key, and foreign keys with an
anti-join of pre-aggregated child keys against distinct parent keys (a hot
child key is reduced to one row per task before it is shuffled).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.current import current_orders, latest_activity
from churnlens.session import materialize
from churnlens.sources.schemas import KEYS, RELATIONSHIPS


def _max_chars(col: str, limit: int) -> Column:
    return F.char_length(F.col(col)) <= limit


def _one_of(col: str, values: Iterable[str]) -> Column:
    return F.col(col).isin(*values)


# Declared row rules per table: (rule name, condition a valid row meets).
# A condition that evaluates to NULL passes, as a SQL CHECK constraint does.
ROW_RULES: dict[str, list[tuple[str, Callable[[], Column]]]] = {
    "customers": [
        ("name_not_null", lambda: F.col("name").isNotNull()),
        ("name_length", lambda: _max_chars("name", 100)),
        ("gender_values", lambda: _one_of("gender", ["Male", "Female", "Other"])),
        ("age_range", lambda: F.col("age").between(18, 65)),
        ("city_not_null", lambda: F.col("city").isNotNull()),
        ("city_length", lambda: _max_chars("city", 50)),
        ("signup_date_not_null", lambda: F.col("signup_date").isNotNull()),
    ],
    "products": [
        ("name_length", lambda: _max_chars("product_name", 100)),
        ("category_length", lambda: _max_chars("category", 50)),
        ("price_positive", lambda: F.col("price") > 0),
    ],
    "shop_orders": [
        ("customer_id_not_null", lambda: F.col("customer_id").isNotNull()),
        ("payment_method_values", lambda: _one_of("payment_method", ["UPI", "Card", "NetBanking", "COD"])),
        ("order_value_positive", lambda: F.col("order_value") > 0),
    ],
    "order_lines": [
        ("quantity_positive", lambda: F.col("quantity") > 0),
    ],
    "customer_activity": [
        ("last_login_not_null", lambda: F.col("last_login").isNotNull()),
        ("support_tickets_non_negative", lambda: F.col("support_tickets") >= 0),
    ],
}


def broken(condition: Column) -> Column:
    """True when a row rule fails; a NULL rule result passes."""
    return ~F.coalesce(condition, F.lit(True))


def check_row_rules(tables: Mapping[str, DataFrame], rules=ROW_RULES) -> DataFrame:
    """``(table_name, rule, violations)`` for every rule, zero counts included."""
    parts = []
    for table, table_rules in rules.items():
        counts = tables[table].agg(
            *[F.count_if(broken(make())).alias(f"r{i}") for i, (_, make) in enumerate(table_rules)]
        )
        stack = ", ".join(f"'{name}', r{i}" for i, (name, _) in enumerate(table_rules))
        parts.append(
            counts.selectExpr(f"stack({len(table_rules)}, {stack}) as (rule, violations)").select(
                F.lit(table).alias("table_name"), "rule", "violations"
            )
        )
    return _union(parts)


def check_unique_keys(tables: Mapping[str, DataFrame], keys=KEYS) -> DataFrame:
    """Null keys, surplus rows and repeated values per (table, key column)."""
    parts = []
    for table, key in keys:
        per_value = tables[table].groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_value.agg(
                F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
                F.coalesce(F.sum(F.when(F.col("k").isNotNull(), F.col("n") - 1)), F.lit(0)).alias("surplus_rows"),
                F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("repeated_values"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.col("null_keys").cast("bigint"),
                F.col("surplus_rows").cast("bigint"),
                F.col("repeated_values").cast("bigint"),
            )
        )
    return _union(parts)


def orphan_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Per non-null child value absent from the parent column: the value and its row count."""
    child_keys = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("k")).agg(
        F.count(F.lit(1)).alias("n")
    )
    parent_keys = parent.select(F.col(parent_col).alias("k")).where(F.col("k").isNotNull()).distinct()
    return child_keys.join(parent_keys, "k", "left_anti")


def check_foreign_keys(tables: Mapping[str, DataFrame], relationships=RELATIONSHIPS) -> DataFrame:
    """Orphan rows and distinct orphan values per relationship, zero counts included."""
    parts = []
    for child, child_col, parent, parent_col in relationships:
        orphans = orphan_keys(tables[child], child_col, tables[parent], parent_col)
        parts.append(
            orphans.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).alias("orphan_values"),
            ).select(
                F.lit(f"{child}.{child_col}").alias("child"),
                F.lit(f"{parent}.{parent_col}").alias("parent"),
                "orphan_rows",
                "orphan_values",
            )
        )
    return _union(parts)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, record_count)`` for each table as stored, copies included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("record_count")).select(F.lit(name).alias("table_name"), "record_count")
        for name, df in tables.items()
    ]
    return _union(parts)


def data_quality_summary(features: DataFrame, shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Customers with no orders, customers labelled churned, and orders without lines."""
    feature_counts = features.agg(
        F.count_if(F.col("total_orders") == 0).alias("no_orders"),
        F.count_if(F.col("churn") == 1).alias("churned"),
    )
    lineless = (
        shop_orders.select("order_id")
        .distinct()
        .join(order_lines.select("order_id").distinct(), "order_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("lineless"))
    )
    a = feature_counts.selectExpr(
        "stack(2, 'Customers with no orders', no_orders, 'Customers marked as churned', churned) as (check_name, count)"
    )
    b = lineless.select(F.lit("Orders without items").alias("check_name"), F.col("lineless").alias("count"))
    return a.unionByName(b)


def preview_rows(df: DataFrame, columns: list[str], n: int = 10, key: str | None = None) -> DataFrame:
    """The first ``n`` rows of ``columns`` in key order, then by the listed columns, nulls first."""
    key = key or columns[0]
    order = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in columns if c != key]
    return df.select(*columns).orderBy(*order).limit(n)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Curation of raw extracts.


def _rule_failures(rules: list[tuple[str, Column]]) -> Column:
    """Comma-separated names of the rules a row breaks; empty when it breaks none."""
    return F.concat_ws(",", *[F.when(broken(cond), F.lit(name)) for name, cond in rules])


def _flag_known(df: DataFrame, col: str, missing: DataFrame, flag: str) -> DataFrame:
    """``df`` with a ``flag`` that is true where ``col`` has a value that is not among the ``missing`` ones, else null."""
    found = df.join(missing.withColumn("_missing", F.lit(True)), col, "left")
    return found.withColumn(flag, F.when(F.col(col).isNotNull() & F.col("_missing").isNull(), True)).drop("_missing")


def curate_tables(raw: Mapping[str, DataFrame], scratch: str) -> dict[str, tuple[DataFrame, DataFrame, DataFrame]]:
    """Split each base table into kept, quarantined and dropped rows.

    Exact repeated rows are dropped; in shop_orders only the current version
    of each order is kept and older versions count as dropped. A kept row is
    quarantined when it breaks a row rule or references an unknown parent;
    its ``rule`` column names what it broke. Returns per table
    ``(curated, quarantined, deduplicated)``; rows read = dropped + curated +
    quarantined with dropped = read - deduplicated.

    The rows and what they broke are written to ``scratch`` once per table.
    Both parts read that copy, so it must stay until they are written.
    """
    customers, products = raw["customers"], raw["products"]
    orders, lines, activity = raw["shop_orders"], raw["order_lines"], raw["customer_activity"]
    out: dict[str, tuple[DataFrame, DataFrame, DataFrame]] = {}

    def split(name: str, deduped: DataFrame, rules: list[tuple[str, Column]], columns: list[str]):
        tagged = materialize(deduped.select(*columns, _rule_failures(rules).alias("rule")), f"{scratch}/{name}")
        curated = tagged.where(F.col("rule") == "").select(*columns)
        quarantined = tagged.where(F.col("rule") != "")
        out[name] = (curated, quarantined, deduped)

    def missing(child: str, col: str, parent: str) -> DataFrame:
        """Values of ``col`` that the parent lacks, found from the key columns alone.

        They are written so that their size is known when rows are joined with
        them: rows are shuffled for that only if too many values are missing
        for a broadcast.
        """
        keys = raw[child].select(col, F.lit(False).alias("known")).union(raw[parent].select(col, F.lit(True)))
        unknown = keys.where(F.col(col).isNotNull()).groupBy(col).agg(F.bool_or("known").alias("known")).where("not known")
        return materialize(unknown.select(col), f"{scratch}/missing/{child}-{col}")

    base_rules = {t: [(n, make()) for n, make in rs] for t, rs in ROW_RULES.items()}

    c = customers.distinct()
    split("customers", c, base_rules["customers"], customers.columns)

    p = products.distinct()
    split("products", p, base_rules["products"], products.columns)

    o = _flag_known(current_orders(orders), "customer_id", missing("shop_orders", "customer_id", "customers"), "_known")
    o_rules = [r for r in base_rules["shop_orders"]] + [
        ("customer_id_known", F.col("customer_id").isNull() | F.col("_known").isNotNull()),
    ]
    split("shop_orders", o, o_rules, orders.columns)

    ln = _flag_known(lines.distinct(), "order_id", missing("order_lines", "order_id", "shop_orders"), "_order_known")
    ln = _flag_known(ln, "product_id", missing("order_lines", "product_id", "products"), "_product_known")
    l_rules = [
        ("order_id_known", F.col("_order_known").isNotNull()),
        ("product_id_known", F.col("_product_known").isNotNull()),
    ] + base_rules["order_lines"]
    split("order_lines", ln, l_rules, lines.columns)

    latest = latest_activity(activity).select("activity_id").withColumn("_latest", F.lit(True))
    a = _flag_known(activity.distinct(), "customer_id", missing("customer_activity", "customer_id", "customers"), "_known")
    a = a.join(latest, "activity_id", "left")
    a_rules = [
        ("customer_id_known", F.col("_known").isNotNull()),
        ("latest_snapshot", F.col("_latest").isNotNull()),
    ] + base_rules["customer_activity"]
    split("customer_activity", a, a_rules, activity.columns)
    return out


# Cascading deletes.


class ReferencedProductError(ValueError):
    """Raised when products to delete are still referenced by order lines."""


def cascade_delete_customers(tables: Mapping[str, DataFrame], customer_ids: DataFrame) -> dict[str, DataFrame]:
    """The tables without the given customers and everything that depends on them.

    Deleted: those customers; their orders (any version naming them); lines
    of any deleted order row; their activity and churn scores. Every other
    row stays as stored. ``customer_ids`` has a ``customer_id`` column.
    """
    ids = customer_ids.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    doomed_orders = tables["shop_orders"].join(ids, "customer_id", "left_semi").select("order_id").distinct()
    return {
        "customers": tables["customers"].join(ids, "customer_id", "left_anti"),
        "shop_orders": tables["shop_orders"].join(ids, "customer_id", "left_anti"),
        "order_lines": tables["order_lines"].join(doomed_orders, "order_id", "left_anti"),
        "customer_activity": tables["customer_activity"].join(ids, "customer_id", "left_anti"),
        "churn_predictions": tables["churn_predictions"].join(ids, "customer_id", "left_anti"),
    }


def product_references(tables: Mapping[str, DataFrame], product_ids: DataFrame) -> DataFrame:
    """``(product_id, referencing_lines)`` for the given products that the catalog holds."""
    held = tables["products"].join(product_ids.select("product_id"), "product_id", "left_semi").select("product_id").distinct()
    lines = tables["order_lines"].select("product_id", "order_item_id").distinct().groupBy("product_id").agg(F.count("order_item_id").alias("referencing_lines"))
    return held.join(lines, "product_id", "left").select("product_id", F.coalesce("referencing_lines", F.lit(0)).alias("referencing_lines"))


def delete_products(tables: Mapping[str, DataFrame], product_ids: DataFrame) -> dict[str, DataFrame]:
    """The product table without the given products; refuses if any order line references one."""
    ids = product_ids.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    referenced = tables["order_lines"].join(ids, "product_id", "left_semi").limit(1).count()
    if referenced:
        raise ReferencedProductError("products are still referenced by order lines; nothing was deleted")
    return {"products": tables["products"].join(ids, "product_id", "left_anti")}
