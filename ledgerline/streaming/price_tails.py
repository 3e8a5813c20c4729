"""stock_prices kept current from streamed bars, storing only what a batch's bars can change.

A new or late bar changes its symbol's indicators from its own date on, and nothing before it. So
each micro-batch finds every symbol's earliest new bar and computes that symbol's *tail*: all rows
from that date on, with as many earlier bars as the windows look back. Tails are added beside what
is stored; nothing stored is rewritten. A row is current until a later tail of its symbol covers
its date.

Folders under the table's root, each with one part per micro-batch:

* ``bars``: typed bars by month, the input of later tails;
* ``bar_counts``: bars per symbol and month, which tell how far back a tail has to read;
* ``prices``: the rows of each tail;
* ``tails``: the symbols and first dates of each batch's tails. This small file is written last,
  and rows of batches without it are ignored, so readers see a batch whole or not at all.

A batch that runs again after a failure replaces its own parts and ends the same. Every
``fold_every`` batches, the current rows are copied, as they are, into the newest part, so that
readers need no older ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import schemas
from ledgerline.operators import stocks
from ledgerline.plans.warehouse import path_exists

FOLD_EVERY = 100

BARS = (
    "ingest_seq long, symbol string, date date, open double, high double, low double, close double, "
    "volume long, extraction_timestamp timestamp, batch long, month date"
)
COUNTS = "symbol string, month date, n long, batch long"
TAILS = "symbol string, since date, whole boolean, batch long"


class PriceTails:
    """The stored tails under ``root``; with ``buckets``, each batch's rows lie in so many files by symbol."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def _read(self, name: str, schema) -> DataFrame:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _write(self, df: DataFrame, name: str, batch: int, *by: str) -> None:
        df.write.mode("overwrite").partitionBy(*by).parquet(f"{self.root}/{name}/batch={batch}")

    def current(self) -> DataFrame:
        """The stock_prices rows of all batches so far."""
        tails = self._read("tails", TAILS)
        done = tails.groupBy("batch").agg(F.max("whole").alias("whole"))
        first = done.agg(F.max(F.when(F.col("whole"), F.col("batch")))).first()[0] or 0
        later = tails.where(F.col("batch") > first).groupBy("symbol").agg(F.collect_list(F.struct("batch", "since")).alias("later"))
        rows = self._read("prices", f"{schemas.STOCK_PRICES.toDDL()}, batch long").where(F.col("batch") >= first)
        rows = rows.join(done.select("batch"), "batch", "left_semi").join(later, "symbol", "left")
        replaced = F.exists("later", lambda t: (t["batch"] > F.col("batch")) & (t["since"] <= F.col("date")))
        return rows.where(~F.coalesce(replaced, F.lit(False))).select(*stocks.STOCK_PRICE_COLUMNS)

    def _starts(self, batch: int) -> DataFrame:
        """symbol, since (its earliest bar in the batch) and start: the month from which on there are
        enough bars before that one."""
        counts = self._read("bar_counts", COUNTS)
        since = self._read("bars", BARS).where(F.col("batch") == batch).groupBy("symbol").agg(F.min("date").alias("since"))
        months = counts.groupBy("symbol", "month").agg(F.sum("n").alias("n")).join(since, "symbol")
        months = months.where(F.col("month") <= F.col("since"))
        newer = Window.partitionBy("symbol").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
        # the month of the earliest bar itself may have none before it, so it does not count
        own = F.trunc("since", "month") == F.col("month")
        needed = F.coalesce(F.sum(F.when(own, 0).otherwise(F.col("n"))).over(newer), F.lit(0)) < stocks.LOOKBACK_ROWS
        return months.withColumn("needed", needed).where("needed").groupBy("symbol", "since").agg(F.min("month").alias("start"))

    def add(self, staged: DataFrame, batch: int, as_of: dt.datetime | str | None = None, fold: bool = False) -> None:
        """Store the tails that the staged bars of one batch call for."""
        typed = stocks.fill_missing(stocks.coerce_bars(staged)).withColumn("month", F.trunc("date", "month"))
        self._write(typed, "bars", batch, "month")
        bars = self._read("bars", BARS)
        self._write(bars.where(F.col("batch") == batch).groupBy("symbol", "month").agg(F.count("*").alias("n")), "bar_counts", batch)
        starts = self._starts(batch).persist()
        oldest = starts.agg(F.min("start")).first()[0]
        if oldest is None:  # no bar of the batch has a close
            return
        history = bars.where(F.col("month") >= F.lit(oldest)).join(starts, "symbol").where("month >= start")
        since = starts.select("symbol", "since")
        tails = stocks.transform_typed_bars(history.drop("since", "start", "month", "batch"), as_of)
        tails = tails.join(since, "symbol").where("date >= since").select(*stocks.STOCK_PRICE_COLUMNS)
        if fold:
            stored = self.current().join(since, "symbol", "left").where("since is null or date < since")
            tails = tails.unionByName(stored.drop("since"))
        self._write(tails.repartition(self.buckets, "symbol") if self.buckets else tails, "prices", batch)
        self._write(since.withColumn("whole", F.lit(fold)).coalesce(1), "tails", batch)
        starts.unpersist()


def upsert_price_tails(
    staged_bars: DataFrame,
    table_root: str,
    checkpoint: str,
    as_of: dt.datetime | str | None = None,
    fold_every: int = FOLD_EVERY,
    buckets: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the rows under ``table_root`` equal to the batch transform of all bars seen so far."""
    stored = PriceTails(staged_bars.sparkSession, table_root, buckets)

    def apply(batch: DataFrame, batch_id: int) -> None:
        stored.add(batch, batch_id, as_of, fold=batch_id % fold_every == fold_every - 1)

    writer = staged_bars.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
