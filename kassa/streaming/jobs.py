"""Streaming jobs: decode the raw stream, keep totals in state and upsert them idempotently.

Every job reads the raw messages as a stream in ``seq`` order (a replay log of
the stored messages here, the broker topic on a cluster), checkpoints its
progress and state, and writes through ``foreachBatch`` into keyed tables,
in which the row with the most records behind it counts. A micro-batch delivered
twice therefore changes nothing, and a restart from the checkpoint resumes
state and offsets where they were committed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from kassa.functions.dates import epoch_millis, utc_date, utc_month, utc_year
from kassa.functions.decode import decode_payloads
from kassa.functions.money import as_amount
from kassa.operators import repeats, totals
from kassa.operators.documents import TRANSACTIONS_INDEX, encode_documents
from kassa.operators.offsets import new_commits, resumed_messages
from kassa.operators.prefix import max_before
from kassa.operators.running import block_width
from kassa.plans.documents import document_versions, open_index
from kassa.plans.targets import open_target
from kassa.schemas import (
    CATEGORY_TOTALS_TABLE,
    COLUMN_NAMES,
    DAY_TOTALS_TABLE,
    MONTH_TOTALS_TABLE,
    TRANSACTION_SCHEMA,
    TRANSACTIONS_TABLE,
    TableLayout,
)
from kassa.session import materialize, new_run_dir
from kassa.sinks.console import print_in_full
from kassa.sinks.keyed_table import KeyedTable
from kassa.sources.tables import MESSAGE_COLUMNS, read_messages, read_table
from kassa.streaming.running import CARRIED_TOTALS, carried_after, running_totals_of_batch
from kassa.sources.streams import DEFAULT_BATCH_ROWS, read_replay_log, replay_stream, write_replay_log

LATE_AFTER_MS = 86_400_000
# State partitions of the totals queries. Their keys are categories, days or
# months (tens to thousands), so a few partitions hold all state at any data
# volume; the partial aggregation before the state shuffle already reduces
# each task's records to one row per key.
TOTALS_STATE = {"spark.sql.shuffle.partitions": "8"}
# State that grows with the data lies on disk, in as many partitions as other shuffles have.
GROWING_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


# ---------------------------------------------------------------- plumbing


def accepted_stream(stream: DataFrame) -> DataFrame:
    """Accepted records of the raw stream: ``seq`` and the twelve fields."""
    return decode_payloads(stream.select("seq", "value")).where(F.col("accepted")).select("seq", *COLUMN_NAMES)


def run_until_caught_up(writer, checkpoint: str, settings: dict[str, str] | None = None) -> None:
    """Run a stream writer over everything available now, then stop; fails if the query does.

    ``settings`` hold for this query only. Spark records the number of state
    (shuffle) partitions and the kind of state store in the checkpoint when the
    query first starts, and a restart keeps them.
    """
    spark = SparkSession.getActiveSession()
    before = {key: spark.conf.get(key, None) for key in settings or {}}
    try:
        for key, value in (settings or {}).items():
            spark.conf.set(key, value)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()


class StreamRun:
    """Where a streaming job reads its messages and keeps its tables and checkpoints.

    By default it replays the stored messages, about ``batch_rows`` of them in a
    micro-batch in the given ``order``, and keeps everything in a new folder. ``source`` is any other
    stream of raw messages, such as ``kafka_stream`` with a limit on offsets per
    trigger. ``folder`` keeps the tables for later runs. A run with both also
    keeps its checkpoints there, so the next one goes on where it stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        purpose: str = "stream",
        batch_rows: int = DEFAULT_BATCH_ROWS,
        source: DataFrame | None = None,
        folder: str | None = None,
        order: tuple[str, ...] = ("seq",),
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.batch_rows = batch_rows
        self.source = source
        self.order = order
        self.root = new_run_dir(spark, purpose)
        self.log = f"{self.root}/log"
        self.tables = folder or self.root
        self.checkpoints = f"{self.root if source is None else self.tables}/checkpoints"
        self._written = False

    def write_log(self, messages: DataFrame | None = None, folder: str | None = None) -> None:
        msgs = messages if messages is not None else read_messages(self.spark, self.data_dir, MESSAGE_COLUMNS)
        write_replay_log(msgs, folder or self.log, self.batch_rows, self.order)
        self._written = True

    def stream(self) -> DataFrame:
        if self.source is not None:
            return self.source
        if not self._written:
            self.write_log()
        return replay_stream(self.spark, self.log, self.batch_rows)

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"

    def table(self, layout: TableLayout, max_files: int | None = None) -> KeyedTable:
        """A table that begins empty and stays with the targets."""
        return self._empty(f"{self.tables}/{layout.name}", layout, max_files)

    def log_table(self, layout: TableLayout, max_files: int | None = None) -> KeyedTable:
        """A table of what this stream published; a stream with a fresh checkpoint begins a new one."""
        return self._empty(f"{self.checkpoints}-{layout.name}", layout, max_files)

    def _empty(self, path: str, layout: TableLayout, max_files: int | None) -> KeyedTable:
        table = KeyedTable(self.spark, path, layout, max_files)
        table.create_if_absent()
        return table

    def target(self, layout: TableLayout) -> KeyedTable:
        return open_target(self.spark, self.data_dir, layout, f"{self.tables}/{layout.name}")


#: Micro-batches between two merges of a long-lived stream's tables, which keep reads short.
MERGE_EVERY = 500


def upsert_each_batch(table: KeyedTable, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function upserting each micro-batch into ``table``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.add(transform(batch) if transform else batch)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            table.merge()

    return sink


class Carried:
    """Rows that each micro-batch of one stream hands to the next, kept with the stream's checkpoint.

    A batch that is delivered again starts from what the batch before it left and leaves the same rows.
    """

    def __init__(
        self, spark: SparkSession, checkpoint: str, name: str, schema: StructType, max_files: int | None = 1, whole_every: int = 1
    ):
        """``max_files`` caps the files of one batch; None suits rows that grow with the data.

        Where a batch changes few of many rows, only one in ``whole_every`` batches leaves them all (``is_whole``). The others
        leave what they changed, and ``before`` gives old and new rows.
        """
        self.spark, self.folder, self.schema = spark, f"{checkpoint}/carried/{name}", schema
        self.max_files, self.whole_every = max_files, whole_every

    def is_whole(self, batch_id: int) -> bool:
        return batch_id % self.whole_every == 0

    def before(self, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema)
        whole = (batch_id - 1) // self.whole_every * self.whole_every
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/after={n}" for n in range(whole, batch_id)]).distinct()

    def leave(self, rows: DataFrame, batch_id: int) -> None:
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        out = out if self.max_files is None else out.coalesce(self.max_files)
        out.write.mode("append").parquet(f"{self.folder}/after={batch_id}")


def on_stored_batch(work: Callable[[DataFrame, int], None]):
    """A ``foreachBatch`` function that keeps the micro-batch while ``work`` reads it several times."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            work(batch, batch_id)
        finally:
            batch.unpersist()

    return sink


def stream_totals_into(
    table: KeyedTable, totals_stream: DataFrame, checkpoint: str, transform=None, settings: dict[str, str] = TOTALS_STATE
) -> None:
    """Keep ``totals_stream`` (a streaming aggregation) in state and upsert changed keys each batch."""
    sink = upsert_each_batch(table, transform)
    run_until_caught_up(totals_stream.writeStream.outputMode("update").foreachBatch(sink), checkpoint, settings)


# ---------------------------------------------------------------- totals


def _month_totals(run: StreamRun, table: KeyedTable, checkpoint: str) -> None:
    stream_totals_into(table, totals.sales_per_month(accepted_stream(run.stream()), tracked=True), checkpoint)


def stream_month_totals(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Running monthly totals over the stream, upserted into the stored monthly table."""
    run = run or StreamRun(spark, data_dir, "stream-month")
    table = run.target(MONTH_TOTALS_TABLE)
    _month_totals(run, table, run.checkpoint("months"))
    return table.merge()


def stream_day_totals(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Running true daily totals over the stream, upserted into the stored daily table."""
    run = run or StreamRun(spark, data_dir, "stream-day")
    table = run.target(DAY_TOTALS_TABLE)
    stream_totals_into(table, totals.sales_per_day(accepted_stream(run.stream()), tracked=True), run.checkpoint("days"))
    return table.merge()


def stream_category_totals(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Running category totals, labelled with the first-arrival date, upserted into the category table."""
    run = run or StreamRun(spark, data_dir, "stream-category")
    table = run.target(CATEGORY_TOTALS_TABLE)
    stream_totals_into(table, totals.sales_per_category(accepted_stream(run.stream()), tracked=True), run.checkpoint("cats"))
    return table.merge()


def stream_day_totals_as_coded(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Per-millisecond totals in state; each written instant overwrites its day's row.

    The instant written last for a day is the one with the largest last ``seq``. Its state holds one row per
    distinct millisecond ever seen, so it is kept on disk; for backfills the
    batch job ``upsert_sales_per_day_as_coded`` gives the same table.
    """
    run = run or StreamRun(spark, data_dir, "stream-day-as-coded")
    table = run.target(DAY_TOTALS_TABLE)
    instants = totals.sales_per_instant(accepted_stream(run.stream()))

    per_day = partial(totals.last_instant_of_day, tracked=True)
    stream_totals_into(table, instants, run.checkpoint("instants"), per_day, GROWING_STATE)
    return table.merge()


def restart_from_checkpoint(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Stop the monthly totals stream part-way and restart it from its checkpoint.

    The first run sees the first half of the log; the log then grows and the
    same query restarts from the same checkpoint, resuming state and offsets.
    """
    run = run or StreamRun(spark, data_dir, "restart")
    messages = read_messages(spark, data_dir, MESSAGE_COLUMNS)
    middle = messages.select(F.percentile_approx("seq", 0.5, 100_000)).first()[0]
    run.write_log(messages.where(F.col("seq") <= middle), f"{run.log}/a")
    table = run.target(MONTH_TOTALS_TABLE)
    checkpoint = run.checkpoint("months")
    _month_totals(run, table, checkpoint)
    run.write_log(messages.where(F.col("seq") > middle), f"{run.log}/b")
    _month_totals(run, table, checkpoint)
    return table.merge()


def stream_exactly_once_totals(
    spark: SparkSession, data_dir: str, fail_after_batch: int = 0, run: StreamRun | None = None
) -> DataFrame:
    """Monthly totals that stay exact when the sink gets a micro-batch a second time.

    The sink fails once, right after writing batch ``fail_after_batch``; the
    batch is not committed, so the restarted query delivers it again, and the
    repeated write adds the same absolute totals once more.
    """
    run = run or StreamRun(spark, data_dir, "exactly-once")
    table = run.target(MONTH_TOTALS_TABLE)
    marker = f"{run.root}/failed-once"
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()

    checkpoint = run.checkpoint("months")
    upsert = upsert_each_batch(table)

    def flaky_sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id)
        path = jvm.org.apache.hadoop.fs.Path(marker)
        fs = path.getFileSystem(hconf)
        if batch_id == fail_after_batch and not fs.exists(path):
            fs.create(path).close()
            raise RuntimeError("sink failure after writing the batch")

    stream = totals.sales_per_month(accepted_stream(run.stream()), tracked=True)

    def catch_up() -> None:
        run_until_caught_up(stream.writeStream.outputMode("update").foreachBatch(flaky_sink), checkpoint, TOTALS_STATE)

    try:
        catch_up()
    except Exception:
        # The planned sink failure stopped the query before it committed the
        # batch; the restart from the checkpoint delivers that batch again.
        catch_up()
    return table.merge()


def replay_from_earliest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Replay the whole topic from offset 0 with a fresh checkpoint and overwrite the stored monthly totals.

    Totals are rebuilt from zero, never added to stored values, so replaying
    again into the tables in ``folder`` leaves them as they are.
    """
    run = StreamRun(spark, data_dir, "replay", folder=folder)
    table = run.target(MONTH_TOTALS_TABLE)
    _month_totals(run, table, run.checkpoint("months"))
    return table.merge()


CHANGES_LAYOUT = TableLayout(
    "month_changes",
    StructType(
        [
            StructField("micro_batch", LongType()),
            StructField("year", IntegerType()),
            StructField("month", IntegerType()),
            StructField("total_sales", DoubleType()),
        ]
    ),
    ("micro_batch", "year", "month"),
)


def stream_update_changes(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """The monthly totals published by every micro-batch in update mode: only keys that changed in it."""
    run = run or StreamRun(spark, data_dir, "update-changes")
    log = run.log_table(CHANGES_LAYOUT, max_files=1)
    checkpoint = run.checkpoint("months")

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.add(batch.withColumn("micro_batch", F.lit(batch_id).cast("bigint")))

    stream = totals.sales_per_month(accepted_stream(run.stream()))
    run_until_caught_up(stream.writeStream.outputMode("update").foreachBatch(sink), checkpoint, TOTALS_STATE)
    return log.read()


# ---------------------------------------------------------------- late data


LATE_LAYOUT = TableLayout(
    "late_month_totals",
    StructType(
        [
            StructField("year", IntegerType()),
            StructField("month", IntegerType()),
            StructField("total_sales", DoubleType()),
            StructField("late_sales", DoubleType()),
            StructField("late_records", LongType()),
        ]
    ),
    ("year", "month"),
)
#: The exact figures of each month so far, and the largest time and number of records seen so far.
LATE_CARRIED = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("total", DecimalType(38, 6)),
        StructField("late", DecimalType(38, 6)),
        StructField("late_records", LongType()),
    ]
)
MARK_CARRIED = StructType([StructField("max_event_ms", LongType()), StructField("records", LongType())])


def stream_late_data(
    spark: SparkSession, data_dir: str, late_after_ms: int = LATE_AFTER_MS, run: StreamRun | None = None
) -> DataFrame:
    """Monthly totals with no lateness cut-off, measuring how much of each month arrived late.

    A record is late when its time is more than ``late_after_ms`` before the
    largest time among earlier records. Every micro-batch hands the largest
    time and the exact figures of all months to the next one.
    """
    run = run or StreamRun(spark, data_dir, "late-data")
    table, checkpoint = run.log_table(LATE_LAYOUT, max_files=1), run.checkpoint("late")
    months, marks = Carried(spark, checkpoint, "months", LATE_CARRIED), Carried(spark, checkpoint, "mark", MARK_CARRIED)

    def late_batch(batch: DataFrame, batch_id: int) -> None:
        # One row, whatever the number of records.
        mark = marks.before(batch_id).agg(F.max("max_event_ms"), F.coalesce(F.max("records"), F.lit(0))).first()
        earlier = F.lit(mark[0]).cast("bigint")
        rows = batch.select("seq", epoch_millis("transaction_date").alias("_ms"), "transaction_date", "total_amount")
        rows = max_before(rows, "_ms", block_width(batch), "_seen")
        is_late = F.coalesce(F.col("_ms") < F.greatest("_seen", earlier) - F.lit(late_after_ms), F.lit(False))
        new = rows.select(
            utc_year("transaction_date").alias("year"),
            utc_month("transaction_date").alias("month"),
            as_amount("total_amount").alias("total"),
            F.when(is_late, as_amount("total_amount")).otherwise(0).alias("late"),
            is_late.cast("bigint").alias("late_records"),
        )
        sums = [F.sum(c).alias(c) for c in ("total", "late", "late_records")]
        months.leave(months.before(batch_id).unionByName(new.groupBy("year", "month").agg(*sums)).groupBy("year", "month").agg(*sums), batch_id)
        seen = batch.agg(F.max(epoch_millis("transaction_date")).alias("ms"), F.count(F.lit(1)).alias("n"))
        marks.leave(seen.select(F.greatest("ms", earlier).alias("max_event_ms"), (F.col("n") + mark[1]).alias("records")), batch_id)
        # Figures after more records replace earlier ones.
        records = marks.before(batch_id + 1).first()["records"]
        table.add(
            months.before(batch_id + 1).select(
                "year", "month", F.col("total").alias("total_sales"), F.col("late").alias("late_sales"), "late_records", F.lit(records).alias("version")
            )
        )

    run_until_caught_up(accepted_stream(run.stream()).writeStream.foreachBatch(on_stored_batch(late_batch)), checkpoint)
    return table.merge()


# ---------------------------------------------------------------- repeats

KEPT_LAYOUT = TableLayout(
    "kept_per_month",
    StructType(
        [
            StructField("micro_batch", LongType()),
            StructField("year", IntegerType()),
            StructField("month", IntegerType()),
            StructField("kept", LongType()),
            StructField("repeats_dropped", LongType()),
            StructField("total", DecimalType(38, 6)),
        ]
    ),
    ("micro_batch", "year", "month"),
)


def stream_duplicate_filter(
    spark: SparkSession, data_dir: str, span: timedelta = timedelta(hours=1), run: StreamRun | None = None
) -> DataFrame:
    """Monthly totals without exact payload repeats, which producers' retries cause.

    The stream comes in order of broker time. A record is dropped if the same bytes were last seen at most
    ``span`` before, under whatever key or partition; a payload is forgotten once that time has passed. What is
    remembered goes from one micro-batch to the next with the stream's checkpoint.
    """
    run = run or StreamRun(spark, data_dir, "repeats", order=("broker_ts", "seq"))
    table, checkpoint = run.log_table(KEPT_LAYOUT, max_files=1), run.checkpoint("repeats")
    remembered = Carried(spark, checkpoint, "payloads", repeats.REMEMBERED, max_files=None)
    micros = span // timedelta(microseconds=1)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spans = materialize(repeats.payload_spans(batch, remembered.before(batch_id), micros))
        table.add(repeats.kept_per_month(spans).withColumn("micro_batch", F.lit(batch_id)))
        remembered.leave(repeats.still_remembered(spans, micros), batch_id)

    decoded = decode_payloads(run.stream().select("broker_ts", "value")).where("accepted")
    run_until_caught_up(decoded.writeStream.foreachBatch(sink), checkpoint)
    sums = [F.sum("kept").alias("records"), F.sum("repeats_dropped").alias("repeats_dropped")]
    return table.read().groupBy("year", "month").agg(*sums, F.sum("total").cast("double").alias("total_sales"))


# ---------------------------------------------------------------- per record


RUNNING_LAYOUT = TableLayout(
    "running_category_totals",
    StructType([StructField("seq", LongType()), StructField("category", StringType()), StructField("total_sales", DoubleType())]),
    ("seq",),
)


def stream_running_totals(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Every category running total the stream publishes, one per accepted record."""
    run = run or StreamRun(spark, data_dir, "running")
    emitted, checkpoint = run.log_table(RUNNING_LAYOUT), run.checkpoint("running")
    carried = Carried(spark, checkpoint, "categories", CARRIED_TOTALS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = carried.before(batch_id)
        emitted.add(running_totals_of_batch(batch, earlier))
        carried.leave(carried_after(batch, earlier), batch_id)

    run_until_caught_up(accepted_stream(run.stream()).writeStream.foreachBatch(on_stored_batch(sink)), checkpoint)
    return emitted.read()


PREVIEW_LAYOUT = TableLayout(
    "console_preview",
    StructType([StructField("seq", LongType()), *TRANSACTION_SCHEMA.fields]),
    ("seq",),
)


def stream_console_preview(
    spark: SparkSession, data_dir: str, show: bool = True, run: StreamRun | None = None
) -> DataFrame:
    """Print every decoded transaction of each micro-batch to the console, in full.

    Returns what was shown, kept as a table of the printed rows.
    """
    run = run or StreamRun(spark, data_dir, "console")
    shown, checkpoint = run.log_table(PREVIEW_LAYOUT), run.checkpoint("console")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if show:
            print_in_full(batch, batch_id)
        shown.add(batch)

    run_until_caught_up(accepted_stream(run.stream()).writeStream.foreachBatch(on_stored_batch(sink)), checkpoint)
    return shown.read()


# ---------------------------------------------------------------- tables and index


def stream_index_documents(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Index documents continuously: each id's last accepted version replaces its document."""
    run = run or StreamRun(spark, data_dir, "stream-index")
    store = open_index(spark, data_dir, f"{run.tables}/index")
    checkpoint = run.checkpoint("index")
    sink = upsert_each_batch(store, document_versions)
    run_until_caught_up(accepted_stream(run.stream()).writeStream.foreachBatch(sink), checkpoint)
    return store.merge()


QUARANTINE_LAYOUT = TableLayout(
    "quarantine",
    StructType(
        [
            StructField("seq", LongType()),
            StructField("kafka_partition", IntegerType()),
            StructField("kafka_offset", LongType()),
            StructField("broker_ts", TimestampType()),
            StructField("raw_text", StringType()),
            StructField("reject_reason", StringType()),
        ]
    ),
    ("seq",),
)


def _decoded_stream(stream: DataFrame) -> DataFrame:
    """Every message decoded, with its position. Only rejected ones keep their text, so a stored micro-batch holds no payload twice."""
    decoded = decode_payloads(stream.select("seq", "kafka_partition", "kafka_offset", "broker_ts", "value"))
    text = F.when(~F.col("accepted"), F.expr("make_valid_utf8(CAST(value AS STRING))"))
    return decoded.withColumn("raw_text", text).drop("value")


def _rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("accepted")).select(*QUARANTINE_LAYOUT.columns)


def _versions(accepted: DataFrame) -> DataFrame:
    """Accepted records as rows of the transactions table, which keeps the latest of each id when it merges them."""
    return accepted.select(F.col("seq").alias("version"), *COLUMN_NAMES)


def _documents(accepted: DataFrame) -> DataFrame:
    """Accepted records as rows of the index, which keeps the latest of each id when it merges them."""
    return encode_documents(_versions(accepted), TRANSACTIONS_INDEX, "version")


def load_stream_into(run: StreamRun, transactions: KeyedTable, quarantine: KeyedTable, fail_fast: bool = False) -> None:
    """Decode the run's messages, quarantine rejects and upsert accepted records by id each micro-batch."""
    checkpoint = run.checkpoint("load")
    to_transactions, to_quarantine = upsert_each_batch(transactions, _versions), upsert_each_batch(quarantine)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rejected = _rejected(batch)
        if fail_fast and not rejected.isEmpty():
            raise RuntimeError(f"micro-batch {batch_id} holds rejected records")
        to_quarantine(rejected, batch_id)
        to_transactions(batch.where(F.col("accepted")), batch_id)

    run_until_caught_up(_decoded_stream(run.stream()).writeStream.foreachBatch(on_stored_batch(sink)), checkpoint)


def load_transactions(
    spark: SparkSession, data_dir: str, fail_fast: bool = False, run: StreamRun | None = None
) -> DataFrame:
    """Stream raw records, quarantine bad ones and upsert the rest into the transactions table.

    The table is created once, before the stream starts, holding the rows the
    store already had.
    """
    run = run or StreamRun(spark, data_dir, "load")
    transactions = run.target(TRANSACTIONS_TABLE)
    load_stream_into(run, transactions, run.table(QUARANTINE_LAYOUT), fail_fast)
    return transactions.merge()


# ---------------------------------------------------------------- resume and fan-out

COMMIT_LAYOUT = TableLayout(
    "consumer_commits",
    StructType(
        [
            StructField("group_id", StringType()),
            StructField("kafka_partition", IntegerType()),
            StructField("committed_offset", LongType()),
            StructField("commit_ts", TimestampType()),
        ]
    ),
    ("group_id", "kafka_partition"),
)


def resume_after_stop(
    spark: SparkSession, data_dir: str, group_id: str = "sales-loader", folder: str | None = None
) -> DataFrame:
    """Restart the transactions load from each partition's committed offset.

    The group's current position per partition is its latest commit (offset 0
    where it never committed). Only records from there on are read, decoded
    and upserted; afterwards the group commits the end offsets of what was
    loaded. ``folder`` keeps the tables and commits for the next resume, which
    goes on from there; by default each run starts a new one.
    """
    run = StreamRun(spark, data_dir, "resume", folder=folder)
    messages = read_messages(spark, data_dir, MESSAGE_COLUMNS)
    commits = run.table(COMMIT_LAYOUT, max_files=1)
    committed = read_table(spark, data_dir, "consumer_offsets").select(*COMMIT_LAYOUT.columns).unionByName(commits.read())
    run.write_log(resumed_messages(messages, committed, group_id))
    transactions = run.target(TRANSACTIONS_TABLE)
    load_stream_into(run, transactions, run.table(QUARANTINE_LAYOUT))
    loaded = read_replay_log(spark, run.log)
    commits.merge(new_commits(loaded, group_id).withColumn("version", F.unix_micros("commit_ts")))
    return transactions.merge()


def sales_fanout(spark: SparkSession, data_dir: str, show: bool = True, run: StreamRun | None = None) -> DataFrame:
    """Run the whole application on one raw stream and report the rows each target holds.

    Each micro-batch is decoded once and kept while every target takes its part: the console preview, the
    quarantine, the transactions table, the search index and the three totals tables. The totals
    rest on the amount of each category and day so far, which one micro-batch hands to the next.
    """
    run = run or StreamRun(spark, data_dir, "fanout")
    transactions = run.target(TRANSACTIONS_TABLE)
    quarantine = run.table(QUARANTINE_LAYOUT)
    index = open_index(spark, data_dir, f"{run.tables}/index")
    category = run.target(CATEGORY_TOTALS_TABLE)
    day = run.target(DAY_TOTALS_TABLE)
    month = run.target(MONTH_TOTALS_TABLE)

    checkpoint = run.checkpoint("records")
    upserts = [
        (quarantine, _rejected, False),
        (transactions, _versions, True),
        (index, _documents, True),
    ]
    sinks = [(upsert_each_batch(table, rows), of_accepted) for table, rows, of_accepted in upserts]
    amounts = Carried(spark, checkpoint, "amounts", totals.DAY_AMOUNTS)
    to_totals = [upsert_each_batch(table) for table in (category, day, month)]

    def sink(batch: DataFrame, batch_id: int) -> None:
        accepted = batch.where(F.col("accepted")).select("seq", *COLUMN_NAMES)
        if show:
            print_in_full(accepted, batch_id)
        for upsert, of_accepted in sinks:
            upsert(accepted if of_accepted else batch, batch_id)
        amounts.leave(totals.added_day_amounts(amounts.before(batch_id), accepted), batch_id)
        for upsert, rows in zip(to_totals, totals.totals_of_day_amounts(amounts.before(batch_id + 1))):
            upsert(rows, batch_id)

    run_until_caught_up(_decoded_stream(run.stream()).writeStream.foreachBatch(on_stored_batch(sink)), checkpoint)
    for table in (transactions, quarantine, index, category, day, month):
        table.merge()

    counts = [
        t.read().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("target"), "rows")
        for name, t in [
            ("transactions", transactions),
            ("quarantine", quarantine),
            ("index", index),
            ("sales_per_category", category),
            ("sales_per_day", day),
            ("sales_per_month", month),
        ]
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
