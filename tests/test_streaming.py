"""The order-feed stream on a small feed made up for the test.

Files land in two phases with a restart in between; the second phase holds
a correction that moves an order to another day and customer, and an older
version of an order that arrives after its newer version.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from churnlens.session import fresh_work_path
from churnlens.sources.commits import CommitLog
from churnlens.sources.schemas import SHOP_ORDERS
from churnlens.sources.tables import load_table, table_path
from churnlens.sources.writers import save_predictions
from churnlens.streaming.orders import OrderFeedState, run_order_stream

D1, D2 = dt.date(2025, 5, 1), dt.date(2025, 6, 2)


def ts(hour: int) -> dt.datetime:
    return dt.datetime(2025, 6, 10, hour)


def land(spark, landing: str, name: str, rows) -> None:
    staging = fresh_work_path(spark, "feed-file")
    spark.createDataFrame(rows, SHOP_ORDERS).coalesce(1).write.parquet(staging)
    local = staging[len("file:"):] if staging.startswith("file:") else staging
    for f in os.listdir(local):
        if f.endswith(".parquet"):
            os.replace(os.path.join(local, f), os.path.join(landing, f"{name}-{f}"))


def test_stream_applies_corrections_late_rows_and_restarts(spark):
    landing = fresh_work_path(spark, "landing")
    root = fresh_work_path(spark, "stream")
    os.makedirs(landing[len("file:"):] if landing.startswith("file:") else landing, exist_ok=True)
    land(spark, landing, "a", [
        (1, 10, D1, "UPI", Decimal("100.00"), ts(1)),
        (2, 10, D1, "Card", Decimal("50.00"), ts(1)),
        (2, 10, D1, "Card", Decimal("50.00"), ts(1)),
        (3, 11, D2, "COD", None, ts(2)),
        (4, 12, D2, "UPI", Decimal("70.00"), ts(5)),
    ])

    def run():
        state = OrderFeedState(spark, f"{root}/state")
        run_order_stream(spark, landing, f"{root}/checkpoint", state)
        return state

    run()
    land(spark, landing, "b", [
        (1, 11, D2, "UPI", Decimal("120.00"), ts(3)),
        (4, 12, D2, "UPI", Decimal("1.00"), ts(4)),
    ])
    state = run()
    orders = {r["order_id"]: (r["customer_id"], r["order_date"], r["order_value"]) for r in state.current_orders().collect()}
    assert orders == {
        1: (11, D2, Decimal("120.00")),
        2: (10, D1, Decimal("50.00")),
        3: (11, D2, None),
        4: (12, D2, Decimal("70.00")),
    }
    daily = {r["order_date"]: (r["orders"], r["revenue"], r["customers"]) for r in state.daily_revenue().collect()}
    assert daily == {D1: (1, Decimal("50.00"), 1), D2: (3, Decimal("190.00"), 2)}
    customers = {r["customer_id"]: (r["order_count"], r["total_value"]) for r in state.customer_totals().collect()}
    assert customers == {10: (1, Decimal("50.00")), 11: (2, Decimal("120.00")), 12: (1, Decimal("70.00"))}
    again = run()
    assert sorted(map(tuple, again.daily_revenue().collect())) == sorted(map(tuple, state.daily_revenue().collect()))


def feed_rows(spark, rows):
    return spark.createDataFrame([(o, c, d, "UPI", v and Decimal(v), ts(h)) for o, c, d, v, h in rows], SHOP_ORDERS)


def tables_of(state):
    return [sorted(map(str, t.collect())) for t in (state.current_orders(), state.daily_revenue(), state.customer_totals())]


def test_batches_repeat_and_fold_without_effect(spark):
    state = OrderFeedState(spark, fresh_work_path(spark, "state"), fold_after=2)
    assert not state.exists() and state.current_orders().count() == 0
    batches = [
        [(1, 10, D1, "5.00", 1), (2, 10, D1, "6.00", 1), (3, 11, D1, None, 1)],
        [(1, 12, D2, "9.00", 3), (2, 10, D1, "1.00", 0)],
        [(1, None, D2, None, 4), (4, 11, D2, "2.00", 4)],
        [(3, 10, D1, "7.00", 5)],
    ]
    changed = [sorted(r.order_id for r in state.apply(feed_rows(spark, rows)).collect()) for rows in batches]
    assert changed == [[1, 2, 3], [1], [1, 4], [3]]
    assert len(state.log.last().folders) <= 2
    want = OrderFeedState(spark, fresh_work_path(spark, "state"))
    want.apply(feed_rows(spark, [r for rows in batches for r in rows]))
    assert tables_of(state) == tables_of(want)
    assert state.apply(feed_rows(spark, batches[1])).count() == 0
    assert tables_of(state) == tables_of(want)


def test_nothing_odd_breaks_a_batch(spark):
    """No rows at all, orders without an id, a customer or a value, and an order delivered many times."""
    state = OrderFeedState(spark, fresh_work_path(spark, "state"))
    assert state.apply(feed_rows(spark, [])).count() == 0
    assert state.apply(feed_rows(spark, [(None, 10, D1, "5.00", 1)])).count() == 1
    assert state.apply(feed_rows(spark, [(1, None, D1, None, 1)] * 50 + [(2, 11, D1, "6.00", 1)])).count() == 2
    assert state.apply(feed_rows(spark, [(1, 10, D2, "7.00", h) for h in range(2, 9)] + [(2, 11, D1, None, 2)])).count() == 2
    assert state.apply(feed_rows(spark, [])).count() == 0
    assert sorted((r.order_id or 0, r.customer_id, r.order_value) for r in state.current_orders().collect()) == [
        (0, 10, Decimal("5.00")), (1, 10, Decimal("7.00")), (2, 11, None)
    ]
    assert {tuple(r) for r in state.daily_revenue().collect()} == {(D1, 1, None, 1), (D2, 1, Decimal("7.00"), 1)}


def test_a_stop_at_any_step_leaves_whole_tables(spark, monkeypatch):
    """Stops before each write of a batch: the tables stay as they were, and the repeated batch applies in full."""
    from churnlens.streaming import orders

    first, second = [(1, 10, D1, "5.00", 1), (2, 11, D1, "6.00", 1)], [(1, 11, D2, "9.00", 3)]
    whole = OrderFeedState(spark, fresh_work_path(spark, "state"))
    whole.apply(feed_rows(spark, first))
    before = tables_of(whole)
    write, create = orders.materialize, CommitLog.add
    for stop in range(6):
        left = [stop]

        def stopping(call):
            def run(*args):
                if not left[0]:
                    raise InterruptedError
                left[0] -= 1
                return call(*args)

            return run

        monkeypatch.setattr(orders, "materialize", stopping(write))
        monkeypatch.setattr(CommitLog, "add", stopping(create))
        with pytest.raises(InterruptedError):
            whole.apply(feed_rows(spark, second))
        monkeypatch.undo()
        assert tables_of(OrderFeedState(spark, whole.log.root)) == before
    assert whole.apply(feed_rows(spark, second)).count() == 1
    once = OrderFeedState(spark, fresh_work_path(spark, "state"))
    once.apply(feed_rows(spark, first + second))
    assert tables_of(whole) == tables_of(once)


def test_predictions_are_replaced_in_one_step(spark, monkeypatch):
    location = fresh_work_path(spark, "shop")
    path = table_path(location, "churn_predictions")

    def scores(p):
        return spark.createDataFrame([(1, 1, Decimal(p))], "customer_id bigint, churn_prediction int, churn_probability decimal(5,4)")

    def stored():
        return [str(r.churn_probability) for r in load_table(spark, location, "churn_predictions").collect()]

    scores("0.1000").selectExpr("*", "timestamp_ntz'2025-07-01' as prediction_date").write.parquet(path)
    assert stored() == ["0.1000"]  # a plain table, as other tools write it
    save_predictions(scores("0.2000"), path, dt.datetime(2025, 7, 1))
    assert stored() == ["0.2000"]
    monkeypatch.setattr(CommitLog, "add", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        save_predictions(scores("0.3000"), path, dt.datetime(2025, 7, 1))
    monkeypatch.undo()
    assert stored() == ["0.2000"]
    log = CommitLog(spark, path)
    fs, torn = log._file(f"{log.last().number + 1:012d}")
    fs.create(torn, False).close()  # a commit whose writer stopped
    assert stored() == ["0.2000"]
    old = log.last()
    assert save_predictions(scores("0.4000"), path, dt.datetime(2025, 7, 1)).count() == 1
    with pytest.raises(RuntimeError):
        log.add(old, old.folders)
    assert stored() == ["0.4000"]


def plans_of_second_batch(spark, monkeypatch):
    """How each table of a batch that corrects stored orders is made, by the name of its folder."""
    from churnlens.streaming import orders

    state, plans, write = OrderFeedState(spark, fresh_work_path(spark, "state")), {}, orders.materialize

    def noted(df, path):
        plans[path.rsplit("/", 1)[-1]] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, path)

    monkeypatch.setattr(orders, "materialize", noted)
    for rows in ([(1, 10, D1, "5.00", 1), (2, 11, D1, "6.00", 1)], [(1, 11, D2, "9.00", 3)]):
        state.apply(feed_rows(spark, rows))
    return plans


def test_incoming_orders_are_not_shuffled_to_meet_those_they_replace(spark, monkeypatch):
    plan = plans_of_second_batch(spark, monkeypatch)["changes"]
    assert "BroadcastHashJoin" in plan and "partitioning(" not in plan


def test_changed_orders_are_scanned_once_for_their_days(spark, monkeypatch):
    assert plans_of_second_batch(spark, monkeypatch)["days"].count("FileScan") == 1
