"""Structured Streaming load of the transaction feed.

Landed transaction files are read as a stream with the declared raw schema
(never inferred).  The ids that were kept so far are the stream's keyed state:
Spark holds them in a state store on each executor's disk, saves every change
in the checkpoint, and tells each batch which of its ids are new.  The work of
a batch therefore does not grow with the history.  Each micro-batch then goes
through ``foreachBatch``:

1. The batch is classified
   (:func:`~tillroll.streaming.classify.classify_batch`) and written once as
   a new part of the ``classified`` table; this write is the only place the
   batch is computed, later steps read it back.
2. Emitted rows become a new part of ``emitted`` (append-only) and stopped
   rows, with their reason, a new part of ``rejected`` (the quarantine sink).
3. Revenue per customer is kept as changes: each batch appends one row per
   customer it saw, and readers add them up.  Every ``fold_every`` batches the
   changes so far are folded into one row per customer.  Daily revenue, one
   row per day, is merged into the version left by the previous batch.
4. All of it is published in one manifest append tagged with the batch id.

Nothing is overwritten or deleted.  When the query restarts from its
checkpoint and replays a batch, the new attempt is published under the same
tag and supersedes the earlier one, and the keyed tables are rebuilt from the
versions tagged below the batch, so no row is lost or counted twice.

The first arrival per id is decided by ``(arrived_at, row_pos)`` within a
batch; across batches, files are taken oldest first, and rows land in
arrival order, so earlier batches always hold earlier arrivals.

Daily revenue closes a transaction day ``late_days`` after the day ends
(UTC).  A row that lands later is not counted for its day, only in
``n_dropped_late``.  The stream's clock is the latest ``arrived_at`` seen;
once it passes a day's close time the day is final and is appended, once,
to the ``daily_revenue_final`` table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.raw import RAW_SCHEMAS, RAW_TRANSACTIONS
from tillroll.sources.store import APPEND, REPLACE, TableStore
from tillroll.streaming.classify import EMITTED, classify_batch, with_new_ids

DAY_MICROS = 86_400_000_000
ADAPTIVE = "spark.sql.adaptive.enabled"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"  # on disk, not in memory

EMITTED_COLUMNS = ("transaction_id", "customer_id", "product_id", "amount", "transaction_date", "arrived_at")

# Running sums are kept as exact decimals in the state tables and turned into
# doubles only when read, so they do not depend on how rows were batched.
# One digit short of the limit, so that adding two totals keeps every decimal.
STATE_MONEY = T.DecimalType(37, 18)

REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("n_transactions", T.LongType()),
        T.StructField("revenue", STATE_MONEY),
        T.StructField("last_arrival", T.TimestampType()),
    ]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("n_transactions", T.LongType()),
        T.StructField("revenue", STATE_MONEY),
        T.StructField("n_dropped_late", T.LongType()),
        T.StructField("closed", T.BooleanType()),
    ]
)
CLOCK_SCHEMA = T.StructType([T.StructField("clock", T.TimestampType())])


def batch_tag(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _per_customer(changes: DataFrame) -> DataFrame:
    """Revenue changes added up to one row per customer."""
    return changes.groupBy("customer_id").agg(
        F.sum("n_transactions").alias("n_transactions"),
        F.sum("revenue").cast(STATE_MONEY).alias("revenue"),
        F.max("last_arrival").alias("last_arrival"),
    )


class TransactionFeed:
    """Outputs and state of one streaming load, all below ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        late_days: int = 30,
        fold_every: int = 64,
    ):
        """``fold_every`` is the number of batches after which revenue changes are folded into one version."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.late_days = late_days
        self.fold_every = fold_every
        self.state = TableStore(spark, f"{self.root}/state")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    # -------------------------------------------------------------- readers

    def classified(self) -> DataFrame:
        return self.state.read("classified")

    def emitted(self) -> DataFrame:
        return self.state.read("emitted").select(*EMITTED_COLUMNS)

    def rejected(self) -> DataFrame:
        return self.state.read("rejected").select("row_pos", "transaction_id", "arrived_at", "reason")

    def customer_revenue(self) -> DataFrame:
        return _per_customer(self._revenue_changes()).withColumn("revenue", F.col("revenue").cast("double"))

    def _revenue_changes(self, tag_below: str | None = None) -> DataFrame:
        paths = self.state.paths("stream_customer_revenue", tag_below)
        if not paths:
            return self.spark.createDataFrame([], REVENUE_SCHEMA)
        return self.spark.read.schema(REVENUE_SCHEMA).parquet(*paths)

    def daily_revenue(self) -> DataFrame:
        return self.state.read("stream_daily_revenue").select(
            "day", "n_transactions", F.col("revenue").cast("double").alias("revenue"), "n_dropped_late"
        )

    def daily_revenue_final(self) -> DataFrame:
        return self.state.read("daily_revenue_final")

    # -------------------------------------------------------------- setup

    def prepare_dimensions(self, clean_customers: DataFrame, clean_products: DataFrame) -> None:
        """Writes the static reference keys once, so batches never recompute the cleaning."""
        if not self.state.exists("dim_customers"):
            self.state.replace("dim_customers", clean_customers.select("customer_id").distinct())
        if not self.state.exists("dim_products"):
            self.state.replace("dim_products", clean_products.select("product_id").distinct())

    # -------------------------------------------------------------- one batch

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Classifies one micro-batch of rows and new ids, and publishes all its outputs in one manifest append."""
        spark = self.spark
        tag = batch_tag(batch_id)
        classified = classify_batch(batch, self.state.read("dim_customers"), self.state.read("dim_products")).withColumn(
            "batch", F.lit(batch_id).cast("bigint")
        )
        staged = [self.state.stage("classified", classified, APPEND)]
        done = spark.read.parquet(staged[0]["path"])

        emitted_part = self.state.stage(
            "emitted", done.where(F.col("outcome") == EMITTED).select(*EMITTED_COLUMNS), APPEND
        )
        staged.append(emitted_part)
        staged.append(
            self.state.stage(
                "rejected",
                done.where(F.col("outcome") != EMITTED).select(
                    "row_pos", "transaction_id", "arrived_at", F.col("outcome").alias("reason")
                ),
                APPEND,
            )
        )
        emitted = spark.read.parquet(emitted_part["path"])
        staged.append(self._add_customer_revenue(emitted, batch_id))
        staged += self._merge_daily_revenue(emitted, done, batch_id)
        # One append publishes the batch: readers see all of its outputs or
        # none.  A replayed batch publishes again under the same tag, which
        # supersedes the earlier attempt instead of adding to it.
        self.state.publish(staged, tag=tag)

    def _previous(self, table: str, schema: T.StructType, batch_id: int) -> DataFrame:
        row = self.state.current(table, tag_below=batch_tag(batch_id))
        if row is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(row["path"])

    def _add_customer_revenue(self, emitted: DataFrame, batch_id: int) -> dict:
        """This batch's revenue per customer as a new part; when a fold is due, all revenue so far as a new version."""
        changes = _per_customer(emitted.select(
            "customer_id", F.lit(1).alias("n_transactions"), F.col("amount").cast(STATE_MONEY).alias("revenue"), F.col("arrived_at").alias("last_arrival")
        ))
        before = self.state.current("stream_customer_revenue")
        folded = before is not None and (before["tag"], before["mode"]) == (batch_tag(batch_id), REPLACE)  # a replay of a fold
        if (batch_id + 1) % self.fold_every and not folded:
            return self.state.stage("stream_customer_revenue", changes, APPEND)
        total = _per_customer(self._revenue_changes(batch_tag(batch_id)).unionByName(changes))
        return self.state.stage("stream_customer_revenue", total, REPLACE)

    def _merge_daily_revenue(self, emitted: DataFrame, classified: DataFrame, batch_id: int) -> list[dict]:
        old_clock = self._previous("stream_clock", CLOCK_SCHEMA, batch_id)
        clock = (
            old_clock.select(F.col("clock").alias("t"))
            .unionByName(classified.select(F.col("arrived_at").alias("t")))
            .agg(F.max("t").alias("clock"))
        )
        clock_part = self.state.stage("stream_clock", clock)
        clock_value = self.spark.read.parquet(clock_part["path"]).first()["clock"]

        close_micros = (F.unix_date("day").cast("bigint") + F.lit(1 + self.late_days)) * F.lit(DAY_MICROS)
        on_time = F.unix_micros("arrived_at") <= (
            (F.unix_date("transaction_date").cast("bigint") + F.lit(1 + self.late_days)) * F.lit(DAY_MICROS)
        )
        delta = emitted.groupBy(F.col("transaction_date").alias("day")).agg(
            F.count_if(on_time).alias("d_n"),
            F.sum(F.when(on_time, F.col("amount").cast(STATE_MONEY))).cast(STATE_MONEY).alias("d_rev"),
            F.count_if(~on_time).alias("d_late"),
        )
        old = self._previous("stream_daily_revenue", DAILY_SCHEMA, batch_id)
        clock_micros = F.unix_micros(F.lit(clock_value).cast("timestamp"))
        now_closed = F.coalesce(clock_micros > close_micros, F.lit(False))
        merged = old.join(delta, "day", "full").select(
            "day",
            (F.coalesce("n_transactions", F.lit(0)) + F.coalesce("d_n", F.lit(0))).cast("bigint").alias("n_transactions"),
            (F.coalesce("revenue", F.lit(0)) + F.coalesce("d_rev", F.lit(0))).cast(STATE_MONEY).alias("revenue"),
            (F.coalesce("n_dropped_late", F.lit(0)) + F.coalesce("d_late", F.lit(0))).cast("bigint").alias(
                "n_dropped_late"
            ),
            (F.coalesce("closed", F.lit(False)) | now_closed).alias("closed"),
        )
        daily_part = self.state.stage("stream_daily_revenue", merged)
        newly_closed = (
            self.spark.read.parquet(daily_part["path"])
            .where(F.col("closed"))
            .join(old.where(F.col("closed")).select("day"), "day", "left_anti")
            .select(
                "day",
                "n_transactions",
                F.col("revenue").cast("double").alias("revenue"),
                F.lit(batch_id).cast("bigint").alias("closed_in_batch"),
            )
        )
        final_part = self.state.stage("daily_revenue_final", newly_closed, APPEND)
        return [clock_part, daily_part, final_part]


def start_landed(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Streams the raw transactions landed in ``landing_dir``, with their new ids, to ``process_batch``.

    ``process_batch`` should read its batch once: every read looks up the ids again.
    The ids are spread over as many state stores as ``spark.sql.shuffle.partitions``
    says when the stream first starts; the number stays with its checkpoint.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[RAW_TRANSACTIONS])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def process_once(batch: DataFrame, batch_id: int) -> None:
        # Ids are looked up without adaptive execution.  What follows needs it, to join few partitions and to split large ones.
        settings = batch.sparkSession.conf
        before = settings.get(ADAPTIVE)
        settings.set(ADAPTIVE, "true")
        try:
            process_batch(batch, batch_id)
        finally:
            settings.set(ADAPTIVE, before)

    writer = with_new_ids(reader.parquet(landing_dir)).writeStream.foreachBatch(process_once).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if processing_time is None else writer.trigger(processingTime=processing_time)
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query takes its settings along when it starts
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def start_feed(
    spark: SparkSession,
    landing_dir: str,
    feed: TransactionFeed,
    clean_customers: DataFrame,
    clean_products: DataFrame,
    max_files_per_trigger: int | None = 1,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the streaming load over ``landing_dir``.

    By default it processes the files already landed and stops; with
    ``processing_time`` (for example ``"1 minute"``) it keeps running and
    picks up new files on that schedule.  Files are taken oldest first,
    ``max_files_per_trigger`` per micro-batch (``None``: all that have landed).
    """
    feed.prepare_dimensions(clean_customers, clean_products)
    return start_landed(spark, landing_dir, feed.checkpoint, feed.process_batch, max_files_per_trigger, processing_time)


def stage_counts_by_arrival_day(feed: TransactionFeed) -> DataFrame:
    """Rows landed per UTC arrival day, split by outcome (emitted or reason)."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / F.lit(DAY_MICROS)).cast("int"))
    return feed.classified().groupBy(day.alias("arrival_day"), "outcome").agg(F.count(F.lit(1)).alias("n_rows"))


def late_rows_by_day(feed: TransactionFeed) -> DataFrame:
    """Per transaction day, the emitted rows that landed after the day closed.

    ``n_late`` counts them; ``max_lag_days`` is the longest wait, in whole
    days after the start of the transaction day.  Days without late rows are
    left out.  Sizing the cutoff starts here: a longer cutoff keeps these
    rows in their day's revenue at the cost of closing days later.
    """
    start = F.unix_date("transaction_date").cast("bigint") * F.lit(DAY_MICROS)
    lag = F.unix_micros("arrived_at") - start
    cutoff = F.lit((1 + feed.late_days) * DAY_MICROS)
    return (
        feed.emitted()
        .where(lag > cutoff)
        .groupBy(F.col("transaction_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_late"),
            F.max(F.floor(lag / F.lit(DAY_MICROS))).cast("bigint").alias("max_lag_days"),
        )
    )
