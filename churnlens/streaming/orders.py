"""Order tables kept up to date from the order feed.

:class:`OrderFeedState` stores what changed, not what is: every batch adds one
folder with the orders that it changed, each with the version that it
replaces, and with the differences that they make to the orders and values of
each customer's days. Current orders, daily revenue and customer totals are
sums over these folders. The work and the rows written for a batch follow the
number of its orders, and a batch of any size is in all tables or in none.

A row counts only if it is newer than the stored version of its order. So late
rows and corrections of any age apply, and a batch that is repeated after a
stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, DateType, DecimalType, DoubleType, IntegerType, LongType, StructField, StructType

from churnlens.functions.current import latest_per_key
from churnlens.session import materialize, remove_own_path
from churnlens.sources.commits import CommitLog
from churnlens.sources.schemas import SHOP_ORDERS

ORDER_COLUMNS = SHOP_ORDERS.fieldNames()
OLD_COLUMNS = [f"old_{c}" for c in ORDER_COLUMNS]
CHANGES_SCHEMA = StructType([*SHOP_ORDERS.fields, *(StructField(f"old_{f.name}", f.dataType) for f in SHOP_ORDERS.fields)])


def _schema(**types: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in types.items()])


DAYS_SCHEMA = _schema(order_date=DateType(), customer_id=LongType(), orders=LongType(), valued_orders=LongType(), value=DecimalType(20, 2))
SCORES_SCHEMA = _schema(customer_id=LongType(), churn_prediction=IntegerType(), churn_probability=DoubleType(), last_order_date=DateType(), scored_batch=LongType())

#: Scores of the touched customers, given their ids and their order totals.
Rescore = Callable[[DataFrame, DataFrame], DataFrame]


def _summed(days: DataFrame) -> DataFrame:
    """One row per day and customer with orders, from rows that add and take away."""
    sums = days.groupBy("order_date", "customer_id").agg(
        F.sum("orders").alias("orders"), F.sum("valued_orders").alias("valued_orders"), F.sum("value").cast("decimal(20,2)").alias("value")
    )
    return sums.where("orders > 0")


def _differences(changes: DataFrame) -> DataFrame:
    """What changed orders take from and add to the days of their customers."""
    columns = ("order_id", "order_date", "customer_id", "order_value")
    versions = f"stack(2, 1, {', '.join(columns)}, -1, {', '.join(f'old_{c}' for c in columns)}) as (sign, {', '.join(columns)})"
    days = changes.selectExpr(versions).where("order_id is not null").select(
        "order_date",
        "customer_id",
        F.col("sign").alias("orders"),
        F.when(F.col("order_value").isNotNull(), F.col("sign")).otherwise(0).alias("valued_orders"),
        (F.coalesce("order_value", F.lit(0)) * F.col("sign")).alias("value"),
    )
    return days.groupBy("order_date", "customer_id").agg(*(F.sum(c).cast(DAYS_SCHEMA[c].dataType).alias(c) for c in ("orders", "valued_orders", "value")))


class OrderFeedState:
    """The order tables under ``root``, changed a batch at a time.

    After ``fold_after`` batches their folders are folded into one, so that
    readers never meet more.
    """

    def __init__(self, spark: SparkSession, root: str, fold_after: int = 24):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.fold_after = fold_after
        self._folded: tuple[str, ...] = ()

    def _rows(self, table: str, schema: StructType, folders: tuple[str, ...] | None = None) -> DataFrame:
        folders = self.log.last().folders if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.log.path(f)}/{table}" for f in folders))

    def exists(self) -> bool:
        return bool(self.log.last().folders)

    def apply(self, batch: DataFrame, rescore: Rescore | None = None) -> DataFrame:
        """Apply feed rows; return the changed orders, with the version each replaces in ``old_`` columns (null for a new order).

        ``rescore`` gets the ids and the new totals of the customers whose
        orders changed; the scores it returns are stored with the batch.
        """
        before = self.log.last()
        folder = self.log.new_folder()
        path = self.log.path(folder)
        incoming, ids = latest_per_key(batch.select(*ORDER_COLUMNS), ["order_id"], [F.col("ingested_at").desc()]), Observation()
        incoming = materialize(incoming.observe(ids, F.min("order_id").alias("low"), F.max("order_id").alias("high")), f"{path}/incoming")
        # Files are sorted by order, so that the range of ids skips most of what is stored.
        stored = self._rows("changes", CHANGES_SCHEMA, before.folders).where(F.col("order_id").between(ids.get["low"], ids.get["high"])).select(*ORDER_COLUMNS)
        old = latest_per_key(stored.join(incoming.select("order_id"), "order_id", "left_semi"), ["order_id"], [F.col("ingested_at").desc()])
        # Most batches replace few orders. Once these are written, their size is known and the incoming orders need no shuffle to meet them.
        old = materialize(old.toDF(*(f"old_{c}" for c in old.columns)), f"{path}/replaced")
        changes = incoming.join(old, F.col("order_id") == F.col("old_order_id"), "left").where("old_order_id is null or ingested_at > old_ingested_at")
        changes = materialize(changes.select(*ORDER_COLUMNS, *OLD_COLUMNS), f"{path}/changes")  # sorted as incoming orders are
        materialize(_differences(changes), f"{path}/days")
        folders = (*before.folders, folder)
        scores = self.spark.createDataFrame([], SCORES_SCHEMA)
        if rescore:
            touched = changes.select(F.explode(F.array("customer_id", "old_customer_id")).alias("customer_id")).where("customer_id is not null").distinct()
            days = self._rows("days", DAYS_SCHEMA, folders).join(touched, "customer_id", "left_semi")
            scores = rescore(touched, self._customer_totals(days))
        materialize(scores.select(*SCORES_SCHEMA.fieldNames()), f"{path}/scores")
        after = self.log.add(before, folders)
        for scratch in ("incoming", "replaced"):
            remove_own_path(self.spark, f"{path}/{scratch}")
        if len(folders) > self.fold_after:
            self._fold(after)
        return changes

    def _fold(self, before) -> None:
        """Replace all folders by one with their current rows."""
        folder = self.log.new_folder()
        path = self.log.path(folder)
        orders = self.current_orders().select("*", *(F.lit(None).cast(f.dataType).alias(f"old_{f.name}") for f in SHOP_ORDERS.fields))
        materialize(orders.repartitionByRange("order_id").sortWithinPartitions("order_id"), f"{path}/changes")
        materialize(_summed(self._rows("days", DAYS_SCHEMA)), f"{path}/days")
        materialize(self._latest_scores(), f"{path}/scores")
        self.log.add(before, (folder,))
        self.log.forget(self._folded)  # those of this fold may still be read
        self._folded = before.folders

    def current_orders(self) -> DataFrame:
        """The latest delivered version of every order."""
        return latest_per_key(self._rows("changes", CHANGES_SCHEMA).select(*ORDER_COLUMNS), ["order_id"], [F.col("ingested_at").desc()])

    def daily_revenue(self) -> DataFrame:
        """Orders, revenue (null if no order has a value) and different buyers per order date."""
        return _summed(self._rows("days", DAYS_SCHEMA)).groupBy("order_date").agg(
            F.sum("orders").alias("orders"),
            F.when(F.sum("valued_orders") > 0, F.sum("value")).cast("decimal(20,2)").alias("revenue"),
            F.count("customer_id").alias("customers"),
        )

    @staticmethod
    def _customer_totals(days: DataFrame) -> DataFrame:
        return _summed(days).where("customer_id is not null").groupBy("customer_id").agg(
            F.sum("orders").alias("order_count"),
            F.when(F.sum("valued_orders") > 0, F.sum("value")).cast("decimal(20,2)").alias("total_value"),
            F.sum("valued_orders").alias("valued_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )

    def customer_totals(self) -> DataFrame:
        """Order count, value total, count of orders with a value and first and last order date per customer."""
        return self._customer_totals(self._rows("days", DAYS_SCHEMA))

    def _latest_scores(self) -> DataFrame:
        return latest_per_key(self._rows("scores", SCORES_SCHEMA), ["customer_id"], [F.col("scored_batch").desc()])

    def scores(self) -> DataFrame:
        """The latest score of every customer with orders."""
        return self._latest_scores().where("churn_prediction is not null")


def run_order_stream(spark: SparkSession, landing: str, checkpoint: str, state: OrderFeedState, files_per_batch: int = 1, rescore: Callable[[int], Rescore] | None = None) -> StreamingQuery:
    """Process every feed file under ``landing`` not yet in ``checkpoint``, then stop.

    Runs with the available-now trigger, so a scheduled job picks up exactly
    the files that arrived since its last run; ``files_per_batch`` bounds the
    size of each micro-batch. ``rescore`` gives the scoring function of a
    batch, by its number.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, rescore and rescore(batch_id))

    stream = spark.readStream.schema(SHOP_ORDERS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
