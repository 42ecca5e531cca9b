"""Curation of the base tables on a small shop made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from churnlens.operators.quality import curate_tables
from churnlens.plans.quality import ingest_base_tables
from churnlens.session import fresh_work_path
from churnlens.sources.schemas import BASE_TABLES, SCHEMAS
from churnlens.sources.tables import table_path

DAY, PRICE = dt.date(2025, 5, 1), Decimal("5.00")


def hour(h: int) -> dt.datetime:
    return dt.datetime(2025, 6, 10, h)


ROWS = {
    "customers": [(1, "Ann", "Female", 30, "Pune", DAY), (1, "Ann", "Female", 30, "Pune", DAY), (2, "Bo", None, None, None, None)],
    "products": [(1, "Pen", "Office", PRICE), (2, "Cup", "Kitchen", None), (3, "Bag", "Travel", Decimal("0.00"))],
    "shop_orders": [
        (1, 99, DAY, "UPI", PRICE, hour(1)),
        (1, 1, DAY, "UPI", PRICE, hour(2)),
        (1, 1, DAY, "UPI", PRICE, hour(2)),
        (2, 99, DAY, "Cash", PRICE, hour(1)),
        (3, None, DAY, None, None, hour(1)),
        (4, None, DAY, "COD", PRICE, hour(1)),
    ],
    "order_lines": [(1, 1, 1, 2), (1, 1, 1, 2), (2, 1, 88, 0), (3, 77, 1, None), (4, None, None, 1), (5, 2, 3, 1)],
    "customer_activity": [(1, 1, DAY, 0), (2, 1, DAY, 0), (3, 99, DAY, -1), (4, 99, None, 0), (5, None, DAY, 0), (6, None, None, None)],
}
HELD = {
    "customers": {2: "city_not_null,signup_date_not_null"},
    "products": {3: "price_positive"},
    "shop_orders": {2: "payment_method_values,customer_id_known", 3: "customer_id_not_null", 4: "customer_id_not_null"},
    "order_lines": {2: "product_id_known,quantity_positive", 3: "order_id_known", 4: "order_id_known,product_id_known"},
    "customer_activity": {
        1: "latest_snapshot",
        3: "customer_id_known,support_tickets_non_negative",
        4: "customer_id_known,latest_snapshot,last_login_not_null",
        5: "customer_id_known",
        6: "customer_id_known,latest_snapshot,last_login_not_null",
    },
}
KEPT = {"customers": [1], "products": [1, 2], "shop_orders": [1], "order_lines": [1, 5], "customer_activity": [2]}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_repeated_rows_are_dropped_and_each_broken_rule_is_named(spark, broadcast_limit):
    location, output = fresh_work_path(spark, "shop"), fresh_work_path(spark, "curated")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(location, name))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    try:
        report = {r.table_name: tuple(r)[1:] for r in ingest_base_tables(spark, location, output).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    for name in BASE_TABLES:
        kept, held = (spark.read.parquet(table_path(f, name)).collect() for f in (output, f"{output}/quarantine"))
        assert sorted(r[0] for r in kept) == KEPT[name]
        assert {r[0]: r.rule for r in held} == HELD[name] and len(held) == len(HELD[name])
        read = len(ROWS[name])
        assert report[name] == (read, read - len(kept) - len(held), len(kept), len(held))


def test_rows_are_prepared_once_for_both_parts(spark):
    """Rows are shuffled to be prepared; neither the kept nor the quarantined part repeats that."""
    tables = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()}
    for kept, held, _ in curate_tables(tables, fresh_work_path(spark, "curation")).values():
        for part in (kept, held):
            assert "Exchange" not in part._jdf.queryExecution().executedPlan().toString()
