"""Incremental load of the order feed: bronze -> silver -> type-2 product dimension -> fact.

The feed lands as files.  A run takes what has landed since the last one; the
rows that landed in one UTC calendar month form a batch, processed oldest first
with the batch's clock (its latest landing time), so a month that is still
landing is loaded in as many batches as there are runs.  Each layer appends only rows dated strictly after its own high-water
mark, the latest order date it already holds:

* bronze keeps the feed's columns plus ``loaded_at``;
* silver adds ``Total_Sales``, ``Final_Price`` and ``processed_date``;
* the product dimension stages the new orders' (Category, SubCategory) per
  product and applies them as a type-2 change;
* the fact binds each new order to the product's current version.

The dimension and the fact select rows with the fact table's mark, and the
fact is written last, so its mark moves last.

Storage: every table is partitioned by ``landed_until``, the batch's clock in
microseconds since 1970.  A step writes its batch's partition in one job,
replacing any leftover of an interrupted attempt; the partition's commit marker
records that the step took everything landed until then.  A rerun skips finished
steps, so replaying a finished batch changes nothing and a stopped run resumes
where it stopped.
The dimension is stored as one complete version per batch (with a ``change``
column saying what the batch did to each row); readers take the latest
finished version.  Marks are read from the tables themselves once per run and
then advanced by the maximum each append observed while writing; readers only
see partitions whose commit finished.

Known limits: NULL, late and same-day-as-mark order dates are not loaded with
their batch (see ``orders_skipped_by_mark``; ``recover`` appends those with a date); a crash inside a partition's file commit can
leave part of that partition, which the rerun of the step replaces.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.functions import gross_amount, net_amount, utc_date, utc_instant
from starforge.operators.joins import left_join_dimension
from starforge.operators.scd2 import scd2_apply, scd2_stage
from starforge.session import new_run_folder
from starforge.sources import FEED_SCHEMAS, ORDER_COLUMNS
from starforge.sources.feeds import read_order_landings
from starforge.sources.tables import committed_partitions, remove_folder

log = logging.getLogger("starforge")

DIM_SCHEMA = ("Product_SK BIGINT, ProductId STRING, Category STRING, SubCategory STRING, "
              "is_current STRING, processed_date TIMESTAMP, start_date DATE, end_date DATE")
DIM_COLUMNS = ("Product_SK", "ProductId", "Category", "SubCategory", "is_current",
               "processed_date", "start_date", "end_date")
FACT_COLUMNS = ("OrderId", "OrderDate", "PostalCode", "ShipMode", "Segment", "Country", "City",
                "State", "Region", "CostPrice", "ListPrice", "Quantity", "DiscountPercent",
                "Total_Sales", "Final_Price", "Product_SK")
TRACKED = ("Category", "SubCategory")
LOAD_COLUMN = "landed_until"
MONTH_COLUMN = "landing_month"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ORDER_DDL = FEED_SCHEMAS["order_feed"].rsplit(", source_file", 1)[0]
# Stored layouts, given to readers so that no schema has to be inferred from files.
TABLE_SCHEMAS = {
    "bronze": f"{_ORDER_DDL}, loaded_at TIMESTAMP",
    "silver": f"{_ORDER_DDL}, loaded_at TIMESTAMP, Total_Sales DOUBLE, Final_Price DOUBLE, "
              "processed_date TIMESTAMP",
    "dim": f"{DIM_SCHEMA}, change STRING",
    "fact": ("OrderId STRING, OrderDate DATE, PostalCode STRING, ShipMode STRING, Segment STRING, "
             "Country STRING, City STRING, State STRING, Region STRING, CostPrice DOUBLE, "
             "ListPrice DOUBLE, Quantity INT, DiscountPercent DOUBLE, Total_Sales DOUBLE, "
             "Final_Price DOUBLE, Product_SK BIGINT"),
    "rollup": ("Region STRING, order_year INT, fact_rows BIGINT, total_quantity BIGINT, net_sales DOUBLE, "
               "orders BINARY, versions BINARY"),
}


@dataclass(frozen=True)
class Batch:
    month: date       # first day of the UTC landing month
    now: datetime     # the batch clock: its latest landing time

    @property
    def today(self) -> date:
        return self.now.astimezone(timezone.utc).date()

    @property
    def landed_until(self) -> int:
        """The clock in microseconds since 1970, which names the batch's partitions."""
        return (self.now - EPOCH) // timedelta(microseconds=1)


def batch_until(landed_until: int) -> Batch:
    now = EPOCH + timedelta(microseconds=landed_until)
    return Batch(now.date().replace(day=1), now)


def landing_month(landed_at) -> F.Column:
    return F.trunc(utc_date(landed_at), "month")


def feed_batches(feed: DataFrame) -> list[Batch]:
    """The feed's landing months, oldest first, each with its clock (one row per month)."""
    rows = (feed.groupBy(landing_month("landed_at").alias("m"))
            .agg(F.max(F.unix_micros("landed_at")).alias("now")).collect())
    return sorted((batch_until(r["now"]) for r in rows if r["m"] is not None), key=lambda b: b.now)


def landed_after(feed: DataFrame, landed_until: int | None) -> DataFrame:
    """Rows that landed after an earlier load's clock; all rows if there was none."""
    if landed_until is None:
        return feed
    return feed.where(F.col("landed_at") > utc_instant(batch_until(landed_until).now))


def batch_rows(feed: DataFrame, batch: Batch, loaded_until: int | None = None) -> DataFrame:
    """The rows of the batch's month that landed by its clock and after the last load's."""
    start = datetime(batch.month.year, batch.month.month, 1, tzinfo=timezone.utc)
    return landed_after(feed, loaded_until).where(
        (F.col("landed_at") >= utc_instant(start)) & (F.col("landed_at") <= utc_instant(batch.now)))


@contextmanager
def landings_by_month(feed: DataFrame) -> Iterator[Callable[[Batch], DataFrame]]:
    """The feed split by landing month in one pass, so that a batch reads its own month only.

    The split feed lies in a folder of its own, which is removed at the end.
    """
    spark = feed.sparkSession
    folder = new_run_folder(spark, "landings")
    try:
        (feed.select(*ORDER_COLUMNS, "landed_at", landing_month("landed_at").alias(MONTH_COLUMN))
         .where(F.col(MONTH_COLUMN).isNotNull()).write.partitionBy(MONTH_COLUMN).parquet(folder))
        schema = f"{_ORDER_DDL}, landed_at TIMESTAMP, {MONTH_COLUMN} DATE"
        split = spark.read.schema(schema).parquet(folder)
        yield lambda batch: split.where(F.col(MONTH_COLUMN) == F.lit(batch.month)).drop(MONTH_COLUMN)
    finally:
        remove_folder(spark, folder)


def after_mark(df: DataFrame, mark: date | None) -> DataFrame:
    """Rows dated strictly after ``mark``; before the first load, every non-NULL date."""
    if mark is None:
        return df.where(F.col("OrderDate").isNotNull())
    return df.where(F.col("OrderDate") > F.lit(mark))


def priced(bronze: DataFrame, now: datetime) -> DataFrame:
    """Silver rows: bronze orders with gross and net line totals and the processing time."""
    return bronze.select(
        "*",
        gross_amount("ListPrice", "Quantity").alias("Total_Sales"),
        net_amount("ListPrice", "Quantity", "DiscountPercent").alias("Final_Price"),
        utc_instant(now).alias("processed_date"))


@dataclass
class BatchReport:
    batch_month: date
    bronze_rows: int = 0
    silver_rows: int = 0
    dim_expired: int = 0
    dim_inserted: int = 0
    fact_rows: int = 0


@dataclass
class RollbackReport:
    table_name: str
    rows_removed: int
    rows_reopened: int
    rows_left: int


class OrderWarehouse:
    """The four incremental tables under one root, and the roll-ups of the fact's loads.

    A step for a batch is finished when it has a committed partition with the
    batch's clock or a later one; marks, the largest surrogate key and the dimension size are
    read from the tables once per run and then carried forward from what each
    write observed.
    """

    TABLES = {"bronze": "bronze_orders", "silver": "silver_orders", "dim": "dim_product",
              "fact": "fact_sales"}
    # With what is derived from the fact's loads on demand.
    STORED = TABLES | {"rollup": "fact_rollups"}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._done = {step: {int(v) for v in
                             committed_partitions(spark, self.path(table), LOAD_COLUMN)}
                      for step, table in self.STORED.items()}
        self._marks: dict[str, date | None] = {}
        self._dim_stats: tuple[int, int] | None = None
        self._lock = threading.Lock()

    # ---- storage
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def done(self, step: str, batch: Batch) -> bool:
        last = self.last_done(step)
        return last is not None and batch.landed_until <= last

    def last_done(self, step: str) -> int | None:
        with self._lock:
            return max(self._done[step], default=None)

    def done_loads(self, step: str) -> list[int]:
        with self._lock:
            return sorted(self._done[step])

    def _read(self, table: str) -> DataFrame | None:
        step = self._step_of(table)
        if not self.done_loads(step):
            return None
        return self.spark.read.schema(TABLE_SCHEMAS[step]).parquet(self.path(table))

    def _step_of(self, table: str) -> str:
        return next(step for step, t in self.STORED.items() if t == table)

    def _write_partition(self, df: DataFrame, step: str, batch: Batch, counters: dict) -> dict:
        obs = Observation(f"{step}-{batch.month}-{uuid.uuid4().hex[:8]}")
        observed = df.observe(obs, *[c.alias(n) for n, c in counters.items()])
        target = f"{self.path(self.STORED[step])}/{LOAD_COLUMN}={batch.landed_until}"
        observed.write.mode("overwrite").parquet(target)
        with self._lock:
            self._done[step].add(batch.landed_until)
        return dict(obs.get)

    def _partitions(self, step: str, after: int | None, upto: int) -> DataFrame | None:
        """Committed partitions in ``(after, upto]``, read by path (no listing of the whole table)."""
        return self._loads(step, [u for u in self.done_loads(step)
                                  if u <= upto and (after is None or u > after)])

    def _loads(self, step: str, loads: list[int]) -> DataFrame | None:
        """What a step wrote in the given loads; None without any."""
        if not loads:
            return None
        base = self.path(self.STORED[step])
        paths = [f"{base}/{LOAD_COLUMN}={u}" for u in loads]
        return (self.spark.read.schema(TABLE_SCHEMAS[step]).option("basePath", base)
                .parquet(*paths).drop(LOAD_COLUMN))

    def _partition(self, step: str, batch: Batch) -> DataFrame:
        """What a step wrote for one batch."""
        return self._partitions(step, batch.landed_until - 1, batch.landed_until)

    def mark(self, step: str) -> date | None:
        """The step's table's latest order date (read once per run, then carried forward).

        Every batch is later than everything before it, so the maximum lies
        in the newest partition that holds rows; partitions are read newest
        first until one has a date.  Recovered orders, which are older, come last.
        """
        if step not in self._marks:
            value = None
            for load in reversed(self.done_loads(step)):
                part = self._partitions(step, load - 1, load)
                value = part.agg(F.max("OrderDate")).first()[0]
                if value is not None:
                    break
            self._marks[step] = value
        return self._marks[step]

    def _advance_mark(self, step: str, written_max: date | None) -> None:
        current = self.mark(step)
        if written_max is not None and (current is None or written_max > current):
            self._marks[step] = written_max

    # ---- published tables
    def bronze(self) -> DataFrame:
        return self._published("bronze")

    def silver(self) -> DataFrame:
        return self._published("silver")

    def fact(self) -> DataFrame:
        return self._published("fact")

    def dimension(self) -> DataFrame:
        return self._dimension_version(self.last_done("dim"))

    def _dimension_version(self, last: int | None) -> DataFrame:
        """The dimension as a load left it; empty before the first."""
        if last is None:
            return self.spark.createDataFrame([], DIM_SCHEMA)
        version = self.spark.read.schema(TABLE_SCHEMAS["dim"]).parquet(
            f"{self.path(self.STORED['dim'])}/{LOAD_COLUMN}={last}")
        return version.select(*DIM_COLUMNS)

    def with_batches(self, step: str) -> DataFrame:
        """A published table with the landing month of each row's batch, ``batch_month``."""
        month = landing_month(F.timestamp_micros(LOAD_COLUMN))
        return self._finished(step).withColumn("batch_month", month).drop(LOAD_COLUMN)

    def _published(self, step: str) -> DataFrame:
        return self._finished(step).drop(LOAD_COLUMN)

    def _finished(self, step: str) -> DataFrame:
        df = self._read(self.STORED[step])
        if df is None:
            raise ValueError(f"{self.STORED[step]} has not been loaded yet")
        return df.where(F.col(LOAD_COLUMN).isin(self.done_loads(step)))

    def _dimension_stats(self) -> tuple[int, int]:
        """(largest surrogate key, number of current rows) of the latest dimension version."""
        if self._dim_stats is None:
            r = self.dimension().agg(F.max("Product_SK"), F.count(F.when(F.col("is_current") == "Y", 1))).first()
            self._dim_stats = (int(r[0] or 0), int(r[1] or 0))
        return self._dim_stats

    # ---- steps
    def load_bronze(self, feed: DataFrame, batch: Batch) -> int:
        if self.done("bronze", batch):
            return 0
        mark = self.mark("bronze")
        new = after_mark(batch_rows(feed, batch, self.last_done("bronze")), mark).select(
            *ORDER_COLUMNS, utc_instant(batch.now).alias("loaded_at"))
        got = self._write_partition(new, "bronze", batch,
                                    {"rows": F.count(F.lit(1)), "max": F.max("OrderDate")})
        self._advance_mark("bronze", got["max"])
        return int(got["rows"])

    def load_silver(self, batch: Batch) -> int:
        if self.done("silver", batch):
            return 0
        mark = self.mark("silver")
        bronze = self._partitions("bronze", self.last_done("silver"), batch.landed_until)
        if bronze is None:
            return 0
        got = self._write_partition(priced(after_mark(bronze, mark), batch.now), "silver", batch,
                                    {"rows": F.count(F.lit(1)), "max": F.max("OrderDate")})
        self._advance_mark("silver", got["max"])
        return int(got["rows"])

    def _new_for_fact(self, batch: Batch) -> DataFrame | None:
        silver = self._partitions("silver", self.last_done("fact"), batch.landed_until)
        if silver is None:
            return None
        return after_mark(silver, self.mark("fact"))

    def load_dimension(self, batch: Batch) -> tuple[int, int]:
        if self.done("dim", batch):
            return 0, 0
        new = self._new_for_fact(batch)
        if new is None:
            new = self.spark.createDataFrame([], "ProductId STRING, Category STRING, "
                                                 "SubCategory STRING, OrderDate DATE, OrderId BIGINT")
        staged = scd2_stage(new, "ProductId", TRACKED,
                            [F.col("OrderDate").desc_nulls_last(), F.col("OrderId").desc_nulls_last(),
                             F.col("Category").asc_nulls_first(), F.col("SubCategory").asc_nulls_first()])
        max_key, _ = self._dimension_stats()
        nxt = scd2_apply(self.dimension(), staged, "ProductId", TRACKED, batch.now, batch.today,
                         max_key=max_key)
        got = self._write_partition(
            nxt, "dim", batch,
            {"expired": F.count(F.when(F.col("change") == "expired", 1)),
             "inserted": F.count(F.when(F.col("change") == "inserted", 1)),
             "max_key": F.max("Product_SK"),
             "current": F.count(F.when(F.col("is_current") == "Y", 1))})
        self._dim_stats = (int(got["max_key"] or 0), int(got["current"]))
        return int(got["expired"]), int(got["inserted"])

    def _bound(self, silver: DataFrame) -> DataFrame:
        """Fact rows of silver orders, each with the current version of its product."""
        current = self.dimension().where(F.col("is_current") == "Y")
        _, current_rows = self._dimension_stats()
        bound = left_join_dimension(silver, current, "ProductId", "ProductId", ["Product_SK"],
                                    known_rows=current_rows)
        return bound.select(
            F.col("OrderId").cast("string").alias("OrderId"), "OrderDate",
            F.col("PostalCode").cast("string").alias("PostalCode"),
            "ShipMode", "Segment", "Country", "City", "State", "Region", "CostPrice", "ListPrice",
            "Quantity", "DiscountPercent", "Total_Sales", "Final_Price", "Product_SK")

    def load_fact(self, batch: Batch) -> int:
        if self.done("fact", batch):
            return 0
        new = self._new_for_fact(batch)
        if new is None:
            return 0
        got = self._write_partition(self._bound(new), "fact", batch,
                                    {"rows": F.count(F.lit(1)), "max": F.max("OrderDate")})
        self._advance_mark("fact", got["max"])
        return int(got["rows"])

    def recover(self, skipped: DataFrame) -> DataFrame:
        """Append orders that the marks skipped to bronze, silver and the fact; return their fact rows.

        ``skipped`` holds one row of the feed for each order.  Orders that the fact already has are left
        out, so a second run adds nothing.  Recoveries are numbered -1, -2, ... in place of a clock:
        they move neither a mark nor what counts as landed.
        """
        last = self.last_done("fact")
        if last is None:
            raise ValueError("nothing has been loaded yet")
        now = batch_until(last).now
        recovery = Batch(EPOCH.date(), EPOCH + timedelta(microseconds=min(0, *self.done_loads("fact")) - 1))
        missing = skipped.join(self.fact().select(F.col("OrderId").alias("__known")),
                               F.col("OrderId").cast("string") == F.col("__known"), "left_anti")
        rows = {"rows": F.count(F.lit(1))}
        # A stopped recovery left no fact partition, so its number and what it wrote are replaced.
        self._write_partition(missing.select(*ORDER_COLUMNS, utc_instant(now).alias("loaded_at")), "bronze",
                              recovery, rows)
        self._write_partition(priced(self._partition("bronze", recovery), now), "silver", recovery, rows)
        self._write_partition(self._bound(self._partition("silver", recovery)), "fact", recovery, rows)
        return self._partition("fact", recovery)

    def load_rollups(self, roll_up: Callable[[DataFrame], DataFrame]) -> int:
        """Store ``roll_up`` of the fact rows of every load that has none yet; returns how many."""
        missing = [u for u in self.done_loads("fact") if u not in self.done_loads("rollup")]

        def write(load: int) -> None:
            self._write_partition(roll_up(self._loads("fact", [load])), "rollup", batch_until(load),
                                  {"rows": F.count(F.lit(1))})

        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(write, missing))
        return len(missing)

    def rollups(self) -> DataFrame:
        """The stored roll-ups of all loads."""
        return self._published("rollup")

    def roll_back(self, month: date) -> list[RollbackReport]:
        """Take the batches that landed in ``month`` or later back out of every table.

        The tables then hold what they held after the last earlier batch, and the next run loads
        the batches again.  Late orders recovered since then go too.  An undone load's partition is
        replaced by an empty one without a commit marker, newest first, and the fact before the tables
        that it is built from: a stopped rollback leaves what a stopped run would, and can be repeated.
        """
        start = datetime(month.year, month.month, 1, tzinfo=timezone.utc)
        first = (start - EPOCH) // timedelta(microseconds=1)
        undone = {u for step in self.STORED for u in self.done_loads(step) if u >= first}
        if any(u < 0 for u in self.done_loads("bronze")):
            undone |= {r[0] for r in self._finished("bronze").where(
                (F.col(LOAD_COLUMN) < 0) & (F.col("loaded_at") >= utc_instant(start)))
                .select(LOAD_COLUMN).distinct().collect()}
        kept = {step: [u for u in self.done_loads(step) if u not in undone] for step in self.STORED}
        last = max(kept["fact"], default=None)
        if last is not None and last not in kept["dim"]:
            raise ValueError(f"no product dimension is stored for the time before {month}: "
                             "the batches around it were loaded in one pass")

        def rows(step: str, loads: list[int]) -> int:
            return self._loads(step, loads).count() if loads else 0

        reports = {step: RollbackReport(step, rows(step, [u for u in self.done_loads(step) if u in undone]), 0,
                                        rows(step, kept[step])) for step in ("bronze", "silver", "fact")}
        before, after = self.dimension(), self._dimension_version(max(kept["dim"], default=None))
        was_current = before.where(F.col("is_current") == "Y").select("Product_SK")
        left = after.count()
        reports["dim"] = RollbackReport(
            "dimension", before.count() - left,
            after.where(F.col("is_current") == "Y").join(was_current, "Product_SK", "left_anti").count(), left)

        for step in reversed(self.STORED):
            for load in sorted(undone.intersection(self.done_loads(step)), reverse=True):
                self._withdraw(step, load)
        self._marks.clear()
        self._dim_stats = None
        return [reports[step] for step in ("bronze", "silver", "dim", "fact")]

    def _withdraw(self, step: str, load: int) -> None:
        """Replace a load's partition by an empty one that doesn't count as committed."""
        (self.spark.createDataFrame([], TABLE_SCHEMAS[step]).write.mode("overwrite")
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
         .parquet(f"{self.path(self.STORED[step])}/{LOAD_COLUMN}={load}"))
        with self._lock:
            self._done[step].discard(load)

    def run_batch(self, feed: DataFrame, batch: Batch) -> BatchReport:
        report = BatchReport(batch.month)
        report.bronze_rows = self.load_bronze(feed, batch)
        report.silver_rows = self.load_silver(batch)
        report.dim_expired, report.dim_inserted = self.load_dimension(batch)
        report.fact_rows = self.load_fact(batch)
        log.info("batch %s: bronze +%d, silver +%d, dim -%d/+%d, fact +%d", batch.month,
                 report.bronze_rows, report.silver_rows, report.dim_expired,
                 report.dim_inserted, report.fact_rows)
        return report

    def pending(self, feed: DataFrame) -> list[Batch]:
        """Batches that a stopped run left unfinished, then those of what has landed since."""
        finished = self.last_done("fact")
        unfinished = [batch_until(u) for u in self.done_loads("bronze") if finished is None or u > finished]
        return unfinished + feed_batches(landed_after(feed, self.last_done("bronze")))

    def run(self, feed: DataFrame, batches: list[Batch] | None = None,
            pipelined: bool = True) -> list[BatchReport]:
        """Load ``batches`` (default: all that is pending), oldest first.

        With ``pipelined`` the layers overlap: bronze may load later months
        while silver, the dimension and the fact work on earlier ones.  Every
        layer still takes the batches in order and every batch still goes
        through bronze, silver, dimension and fact in that order, each step
        reading only its own mark and its predecessor's committed partitions,
        so the tables are the same as when batches run one after another.
        Several batches first split the feed by month rather than read all of it each.
        """
        batches = batches if batches is not None else self.pending(feed)
        if sum(not self.done("bronze", b) for b in batches) < 2:
            return self._run(lambda _: feed, batches, pipelined)
        with landings_by_month(landed_after(feed, self.last_done("bronze"))) as landings:
            return self._run(landings, batches, pipelined)

    def _run(self, landings: Callable[[Batch], DataFrame], batches: list[Batch],
             pipelined: bool) -> list[BatchReport]:
        """Load ``batches``, each from the rows that ``landings`` gives for it."""
        if not pipelined:
            return [self.run_batch(landings(b), b) for b in batches]
        reports = [BatchReport(b.month) for b in batches]

        def bronze(i, b):
            reports[i].bronze_rows = self.load_bronze(landings(b), b)

        def silver(i, b):
            reports[i].silver_rows = self.load_silver(b)

        def gold(i, b):
            reports[i].dim_expired, reports[i].dim_inserted = self.load_dimension(b)
            reports[i].fact_rows = self.load_fact(b)
            r = reports[i]
            log.info("batch %s: bronze +%d, silver +%d, dim -%d/+%d, fact +%d", b.month,
                     r.bronze_rows, r.silver_rows, r.dim_expired, r.dim_inserted, r.fact_rows)

        _run_pipeline([bronze, silver, gold], batches)
        return reports


def _run_pipeline(stages, items) -> None:
    """Run ``stage(i, item)`` for every stage and item; a stage takes item i after the
    previous stage finished item i, and each stage takes the items in order."""
    finished = [[threading.Event() for _ in items] for _ in stages]
    failure: list[BaseException] = []

    def worker(k, stage):
        for i, item in enumerate(items):
            if k > 0:
                finished[k - 1][i].wait()
            if failure:
                break
            try:
                stage(i, item)
            except BaseException as exc:
                failure.append(exc)
            finally:
                finished[k][i].set()
        for event in finished[k]:
            event.set()

    threads = [threading.Thread(target=worker, args=(k, stage), daemon=True)
               for k, stage in enumerate(stages)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if failure:
        raise failure[0]


REPORT_SCHEMA = ("batch_month DATE, bronze_rows BIGINT, silver_rows BIGINT, dim_expired BIGINT, "
                 "dim_inserted BIGINT, fact_rows BIGINT")


def report_frame(spark: SparkSession, reports: list[BatchReport]) -> DataFrame:
    """One row per landing month, adding up the batches it was loaded in."""
    months: dict[date, list[int]] = {}
    for r in reports:
        added = (r.bronze_rows, r.silver_rows, r.dim_expired, r.dim_inserted, r.fact_rows)
        months[r.batch_month] = [a + b for a, b in zip(months.get(r.batch_month, [0] * 5), added)]
    return spark.createDataFrame([(month, *counts) for month, counts in months.items()], REPORT_SCHEMA)


def run_incremental_load(spark: SparkSession, source_dir: str, root: str | None = None,
                         fmt: str = "parquet") -> tuple[OrderWarehouse, list[BatchReport]]:
    """Take every landed batch of the order feed through the four layers."""
    wh = OrderWarehouse(spark, root or new_run_folder(spark, "orders"))
    feed = read_order_landings(spark, source_dir, fmt)
    return wh, wh.run(feed)
