"""Past states of customers and orders on a few made-up orders that arrive late or are corrected."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from churnlens.functions.order_stats import strictly_below
from churnlens.operators import baskets, order_history, snapshots
from churnlens.sources.schemas import CUSTOMERS, SHOP_ORDERS

MAY, JUNE, JULY = dt.date(2024, 5, 31), dt.date(2024, 6, 30), dt.date(2024, 7, 31)


def order(number, customer, day, value, arrived, method="UPI"):
    return (number, customer, day, method, value and Decimal(value), dt.datetime.combine(arrived, dt.time(23, 59)))


def feed(spark, *rows):
    return spark.createDataFrame(rows, SHOP_ORDERS)


def people(spark, *rows):
    return spark.createDataFrame([(i, "n", "Male", 30, "Pune", day) for i, day in rows], CUSTOMERS)


def test_late_and_corrected_orders_count_from_when_they_were_known(spark):
    orders = feed(
        spark,
        order(1, 7, dt.date(2024, 5, 10), "10.00", dt.date(2024, 5, 10)),
        order(1, 7, dt.date(2024, 5, 10), "30.00", dt.date(2024, 7, 2)),  # corrected in July
        order(2, 7, dt.date(2024, 5, 20), "5.00", JUNE),  # late, but on the day of the snapshot
        order(3, 7, dt.date(2024, 5, 25), "1.00", dt.date(2024, 5, 26)),
        order(3, 8, dt.date(2024, 5, 25), "1.00", dt.date(2024, 6, 3)),  # turned out to be another customer's
        order(4, 9, dt.date(2024, 9, 28), None, dt.date(2024, 9, 28)),
    )
    customers = people(spark, (7, dt.date(2024, 1, 1)), (8, JUNE), (8, JUNE), (9, JULY), (10, None))
    got = {(r.as_of, r.customer_id): r for r in snapshots.customer_snapshots(customers, orders, [MAY, JUNE, JULY], 90).collect()}
    assert set(got) == {(MAY, 7), (JUNE, 7), (JULY, 7), (JUNE, 8), (JULY, 8), (JULY, 9)}
    seven = [(got[d, 7].total_orders, float(got[d, 7].total_spent), got[d, 7].days_since_last_order) for d in (MAY, JUNE, JULY)]
    assert seven == [(2, 11.0, 6), (2, 15.0, 41), (2, 35.0, 72)]
    assert (got[JUNE, 8].total_orders, got[JUNE, 8].days_since_last_order) == (1, 36)
    assert [got[d, c].churned_next for d, c in ((JULY, 9), (JULY, 7), (MAY, 7))] == [0, 1, 1]


def test_drift_of_equal_and_of_moved_rows(spark):
    rows = spark.range(100).selectExpr("int(id) as age", "if(id < 50, 'a', 'b') as city")
    same = {r.feature: r.psi for r in snapshots.feature_drift(rows, rows, ["age"], ["city"]).collect()}
    assert same == {"age": 0.0, "city": 0.0}
    moved = rows.withColumn("city", F.when(F.col("age") < 25, "a").otherwise("b"))
    psi = {r.feature: r.psi for r in snapshots.feature_drift(rows, moved, ["age"], ["city"]).collect()}
    assert psi["age"] == 0 and abs(psi["city"] - 0.274653) < 1e-6  # -0.25 ln 0.5 + 0.25 ln 1.5


def test_history_reads_as_orders_were_known(spark):
    first, second, third = (dt.date(2024, 5, d) for d in (1, 2, 3))
    rows = [order(1, 7, first, "1.00", first), order(1, 7, first, "1.00", second), order(1, 7, first, "1.00", third, None), order(2, 8, first, None, second)]
    versions = order_history.order_versions(feed(spark, *rows, rows[0])).cache()
    assert [(r.version, r.changed_columns) for r in versions.where("order_id = 1").orderBy("version").collect()] == [(1, []), (2, ["payment_method"])]
    known = {d: sorted(r.order_id for r in order_history.orders_known_at(versions, dt.datetime.combine(d, dt.time.max)).collect()) for d in (MAY - dt.timedelta(31), first, second, third)}
    assert [*known.values()] == [[], [1], [1, 2], [1, 2]]


def test_favourite_category_by_each_tie_rule(spark):
    day = dt.date(2024, 5, 1)
    orders = feed(spark, *(order(i, c, day + dt.timedelta(later), "1.00", day) for i, c, later in ((1, 1, 0), (2, 1, 1), (3, 2, 0), (4, 2, 5), (5, 3, 0))))
    products = spark.createDataFrame([(1, "n", " Books", None), (2, "n", "home", None)], "product_id long, product_name string, category string, price decimal(10,2)")
    lines = [(1, 1, 2), (2, 2, 2), (3, 2, 1), (4, 3, 1), (5, 4, 2), (6, 5, 2), (7, 5, 1), (8, 5, 99)]  # most orders, latest order, first name
    lines = spark.createDataFrame([(i, o, p, 1) for i, o, p in lines], "order_item_id long, order_id long, product_id long, quantity int")
    customers = people(spark, *((c, day) for c in (1, 2, 3, 4)))
    got = {r.customer_id: (r.top_category, r.top_category_share, r.distinct_products) for r in baskets.preference_features(customers, orders, lines, products).collect()}
    assert got == {1: ("home", 1.0, 2), 2: ("home", 0.5, 2), 3: ("books", 1.0, 2), 4: (None, None, 0)}
    whole = sorted(map(tuple, baskets.bought_together(lines, products).collect()))
    assert whole == sorted(map(tuple, baskets.bought_together(lines, products, share_size=1).collect())) == [(1, 2, 2, 2 / 3, 0.5, 2 * 5 / 12)]


def test_counts_of_smaller_values_with_ties(spark):
    values = [(i * 7) % 13 for i in range(60)]
    table = spark.createDataFrame([(v, -v) for v in values], "a int, b int")
    got = strictly_below(table, {"under_a": F.col("a"), "under_b": F.col("b")}).collect()
    assert len(got) == 60 and all(r.under_a == sum(v < r.a for v in values) and r.under_b == sum(-v < r.b for v in values) for r in got)
