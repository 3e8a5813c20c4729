"""The five warehouse tables as Parquet folders under one root, and their writers.

Layout: ``<root>/<table>/`` holds one Parquet table per warehouse table, with
the day partitioning of :data:`ledgerline.schemas.PARTITION_DAY`. Two tables have
an outer partition level naming the run that loaded them (``load_run``):
``crypto_prices``, whose appends are plain (a quote delivered twice is stored
twice), and ``pipeline_metrics``. Re-running a run then replaces exactly what
that run wrote, so a job stopped half-way can simply be run again. Tables with a
business key keep the run beside each row, to tell how many rows a run stored.

An append may bring columns that the table lacks. The table gains them: their
names and types are listed in ``<root>/_added_columns``, and rows stored before
show null there.

Writers:

* :meth:`Warehouse.append_keyed` skips rows whose business key is already stored
  (stock_prices by (symbol, date), market_news by (symbol, title));
* :meth:`Warehouse.append_run` replaces all rows of one run, whatever their days;
* :meth:`Warehouse.replace` stores a new user_portfolio snapshot beside the old one and
  then points readers to it; an empty input keeps the old one.

What readers see is decided by ``<root>/_journal``, to which a write adds one small file
when it is complete. Inside :meth:`Warehouse.publishing`, all tables written wait for one
such entry: readers see the whole run or none of it, and rows of a run that stopped
half-way stay hidden for good. A run that is run again stores them anew. The journal
expects one writer at a time.

Every writer checks the table's required columns inside the write itself and
counts the rows it writes with an ``Observation``, so neither costs an extra pass.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.session import setting

RUN_COLUMN = "load_run"
ADAPTIVE = "spark.sql.adaptive"
RUN_PARTITIONED = frozenset({"crypto_prices", "pipeline_metrics"})
ADDED_COLUMNS = "table_name string, name string, type string"
# One entry for the start of each attempt at a run, and one for everything that becomes visible.
JOURNAL = "entry long, run_id string, attempt string, complete boolean, snapshot string"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def run_folder_name(spark: SparkSession, run_id: str) -> str:
    """``run_id`` as Spark writes it in the names of partition folders."""
    return spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(run_id)


def _observed_rows(obs: Observation) -> int:
    """Rows counted by ``obs``; 0 when the optimiser proved the input empty and skipped it."""
    row = obs._jo.getRow()  # Observation.get fails on the row without fields of an empty plan
    return row.getLong(0) if row.length() else 0


def missing_required(table: str) -> Column:
    """True for rows lacking any of ``table``'s required values."""
    cond = F.lit(False)
    for c in schemas.REQUIRED[table]:
        cond = cond | F.col(c).isNull()
    return cond


class Warehouse:
    """Warehouse tables stored under ``root`` (a local, HDFS or object-store path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempt: str | None = None
        self._snapshot: str | None = None

    # What readers see

    def _journal(self) -> list[Row]:
        path = f"{self.root}/_journal"
        if not path_exists(self.spark, path):
            return []
        return self.spark.read.schema(JOURNAL).parquet(path).orderBy("entry").collect()

    def _note(self, run_id: str | None, complete: bool) -> None:
        last = max((e["entry"] for e in self._journal()), default=0)
        row = (last + 1, run_id, self._attempt, complete, self._snapshot)
        self.spark.createDataFrame([row], JOURNAL).coalesce(1).write.mode("append").parquet(f"{self.root}/_journal")

    @contextmanager
    def publishing(self, run_id: str) -> Iterator[None]:
        """Show readers whatever is written inside only at the end, all at once, or never if it fails.

        This warehouse object itself reads what it has written so far.
        """
        self._attempt, self._snapshot = f"{run_id}~{uuid.uuid4().hex[:12]}", None
        try:
            self._note(run_id, complete=False)
            yield
            self._note(run_id, complete=True)
        finally:
            self._attempt = self._snapshot = None

    def completed(self, run_id: str) -> bool:
        """Whether everything that run ``run_id`` published is visible."""
        return any(e["complete"] and e["run_id"] == run_id for e in self._journal())

    def _hidden(self, table: str) -> list[str]:
        """Attempts whose rows of ``table`` are not to be seen: unfinished ones and, where a run's
        rows replace those of the same run, all but the last."""
        journal = self._journal()
        done = {e["attempt"]: e["run_id"] for e in journal if e["attempt"] and e["complete"]}
        hidden = {e["attempt"] for e in journal if e["attempt"]} - done.keys()
        if table in RUN_PARTITIONED:
            hidden |= done.keys() - {run: attempt for attempt, run in done.items()}.values()
        return sorted(hidden - {self._attempt})

    # Layout

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def partition_columns(self, table: str) -> list[str]:
        day = schemas.PARTITION_DAY[table]
        runs = [RUN_COLUMN] if table in RUN_PARTITIONED else []
        return runs + ([day[0]] if day else [])

    def added_columns(self, table: str) -> dict[str, str]:
        """Columns that appends have added to ``table``, with their types, in order of their names."""
        path = f"{self.root}/_added_columns"
        if not path_exists(self.spark, path):
            return {}
        rows = self.spark.read.schema(ADDED_COLUMNS).parquet(path).where(F.col("table_name") == table)
        return {r["name"]: r["type"] for r in rows.distinct().orderBy("name").collect()}

    def _add_columns(self, table: str, df: DataFrame) -> dict[str, str]:
        """List the columns of ``df`` that ``table`` lacks; returns all added ones."""
        known = {*schemas.WAREHOUSE[table].fieldNames(), *self.partition_columns(table), RUN_COLUMN}
        extra = {f.name: f.dataType.simpleString() for f in df.schema if f.name not in known}
        if not extra:
            return self.added_columns(table)
        added = self.added_columns(table)
        new = [(table, name, kind) for name, kind in extra.items() if name not in added]
        if new:
            rows = self.spark.createDataFrame(new, ADDED_COLUMNS).coalesce(1)
            rows.write.mode("append").parquet(f"{self.root}/_added_columns")
        return extra | added

    def _stored_schema(self, table: str):
        schema = schemas.WAREHOUSE[table]
        fields = list(schema.fields)
        for name, kind in self.added_columns(table).items():
            fields += T.StructType.fromDDL(f"`{name}` {kind}").fields
        day = schemas.PARTITION_DAY[table]
        if day and day[0] not in schema.fieldNames():
            fields.append(T.StructField(day[0], T.DateType()))
        if table in RUN_PARTITIONED or table in schemas.KEYS:
            fields.append(T.StructField(RUN_COLUMN, T.StringType()))
        return T.StructType(fields)

    def _with_partitions(self, table: str, df: DataFrame, run_id: str | None = None) -> DataFrame:
        day = schemas.PARTITION_DAY[table]
        if day and day[0] != day[1]:
            df = df.withColumn(day[0], F.to_date(F.col(day[1])))
        if table in RUN_PARTITIONED or table in schemas.KEYS:
            df = df.withColumn(RUN_COLUMN, F.lit(run_id or uuid.uuid4().hex))
        return df

    # Catalogue

    def create_tables(self) -> DataFrame:
        """Create each table that is absent as an empty Parquet table; report all five."""
        rows = []
        for table in schemas.WAREHOUSE:
            created = False
            if not path_exists(self.spark, self.path(table)):
                empty = self.spark.createDataFrame([], self._stored_schema(table))
                empty.write.mode("errorifexists").partitionBy(*self.partition_columns(table)).parquet(
                    self.path(table)
                )
                created = True
            rows.append(
                (
                    table,
                    self.path(table),
                    len(schemas.WAREHOUSE[table].fields),
                    list(schemas.REQUIRED[table]),
                    self.partition_columns(table),
                    created,
                )
            )
        return self.spark.createDataFrame(
            rows,
            "table_name string, location string, column_count int, required_columns array<string>, "
            "partition_columns array<string>, created boolean",
        )

    def read(self, table: str) -> DataFrame:
        """The stored rows of ``table`` with its declared columns, then those that appends added."""
        hidden = {*self.partition_columns(table), RUN_COLUMN} - {*schemas.WAREHOUSE[table].fieldNames()}
        return self._visible(table).drop(*hidden)

    def _visible(self, table: str) -> DataFrame:
        rows = self._stored(table)
        hidden = self._hidden(table) if RUN_COLUMN in rows.columns else []
        return rows.where(F.col(RUN_COLUMN).isNull() | ~F.col(RUN_COLUMN).isin(hidden)) if hidden else rows

    def _location(self, table: str) -> str:
        """Where the current rows of ``table`` are: those of a replaced table in its last snapshot."""
        if schemas.PARTITION_DAY[table]:
            return self.path(table)
        snapshots = [e["snapshot"] for e in self._journal() if e["complete"] and e["snapshot"]]
        snapshot = self._snapshot or (snapshots[-1] if snapshots else None)
        return f"{self.path(table)}/{snapshot}" if snapshot else self.path(table)

    def _stored(self, table: str) -> DataFrame:
        # Many day folders are listed by a job of one task per folder, unless told otherwise.
        cores = str(self.spark.sparkContext.defaultParallelism)
        with setting(self.spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores):
            return self.spark.read.schema(self._stored_schema(table)).parquet(self._location(table))

    def run_rows(self, table: str, run_id: str) -> int:
        """Rows of ``table`` that run ``run_id`` stored, over all its attempts that count."""
        attempts = [e["attempt"] for e in self._journal() if e["attempt"] and e["run_id"] == run_id]
        return self._visible(table).where(F.col(RUN_COLUMN).isin(run_id, *attempts)).count()

    def register_views(self) -> None:
        """Expose the five tables to SQL under their own names (session-scoped views)."""
        for table in schemas.WAREHOUSE:
            self.read(table).createOrReplaceTempView(table)

    def sql(self, query: str, args: Mapping[str, object] | None = None) -> DataFrame:
        """Run caller SQL over the five tables, with named parameters bound by Spark."""
        self.register_views()
        return self.spark.sql(query, args=dict(args) if args else None)

    # Writers

    def _checked(self, table: str, df: DataFrame) -> DataFrame:
        """Fail the write, before anything is committed, if a required value is missing."""
        first = schemas.REQUIRED[table][0]
        msg = f"{table}: a row lacks one of the required columns {list(schemas.REQUIRED[table])}"
        guard = F.when(missing_required(table), F.raise_error(F.lit(msg))).otherwise(F.col(first))
        return df.withColumn(first, guard.cast(df.schema[first].dataType))

    def _write(self, table: str, df: DataFrame, mode: str, run_id: str | None = None, folder: str = "") -> int:
        """Write ``df`` into the table's folder or one inside it, or with ``run_id`` as that run's part
        of the table; returns the rows written."""
        obs = Observation(f"{table}_{uuid.uuid4().hex[:8]}")
        parts = self.partition_columns(table)
        cols = dict.fromkeys([*schemas.WAREHOUSE[table].fieldNames(), *parts])
        if table in schemas.KEYS:
            cols[RUN_COLUMN] = None
        if mode == "append" or run_id:
            added = {c: t for c, t in self._add_columns(table, df).items() if c in df.columns}
            df = df.withColumns({c: F.col(c).cast(t) for c, t in added.items()}) if added else df
            cols |= dict.fromkeys(added)
        counted = df.select(*cols).observe(obs, F.count(F.lit(1)).alias("rows"))
        path = f"{self.path(table)}/{folder}".rstrip("/")
        if run_id:
            path = f"{path}/{RUN_COLUMN}={run_folder_name(self.spark, run_id)}"
            parts, counted = [p for p in parts if p != RUN_COLUMN], counted.drop(RUN_COLUMN)
        # The rows of a stream's micro-batch have a session of their own, in which adaptive execution
        # may be off; without it there is no rebalancing, and every task writes a file for every day.
        # Many small days take long to write in few tasks, however few bytes they hold.
        own = df.sparkSession
        with setting(own, f"{ADAPTIVE}.enabled", "true"), setting(own, f"{ADAPTIVE}.coalescePartitions.enabled", "false"):
            if parts:
                # A day's rows meet in one task, so a day becomes one file; adaptive execution
                # splits days that are too large for one.
                counted = counted.hint("rebalance", *parts)
            writer = counted.write.mode(mode)
            if parts:
                writer = writer.partitionBy(*parts)
            writer.parquet(path)
        return _observed_rows(obs)

    def append(self, table: str, df: DataFrame) -> int:
        """Plain append; returns the rows written."""
        return self._write(table, self._with_partitions(table, self._checked(table, df), self._attempt), "append")

    def append_keyed(
        self, table: str, df: DataFrame, run_id: str | None = None, days: DataFrame | None = None
    ) -> int:
        """Append only rows whose business key is not stored yet; returns rows written.

        When the key includes the day partition column (stock_prices), ``days`` may
        name the incoming days, or more than those. Stored keys are then narrowed to
        them with a semi-join, which Spark turns into dynamic partition pruning: a
        daily append reads only the day partitions it touches, not the whole history.
        Take ``days`` from the raw input or a staged table, so that ``df`` is computed only once.
        """
        keys = list(schemas.KEYS[table])
        incoming = self._checked(table, df)
        stored = self.read(table).select(*keys)
        day = schemas.PARTITION_DAY[table]
        if days is not None and day[0] in keys:
            stored = stored.join(days.select(day[0]).distinct(), day[0], "left_semi")
        fresh = incoming.join(stored, keys, "left_anti")
        return self._write(table, self._with_partitions(table, fresh, self._attempt or run_id), "append")

    def append_run(self, table: str, df: DataFrame, run_id: str) -> int:
        """Store ``df`` as run ``run_id``'s rows, replacing whatever that run stored before.

        A run's rows lie in a folder of their own, which Spark overwrites: days that the
        run no longer has go too, and other runs' rows are never touched.
        """
        if table not in RUN_PARTITIONED:
            raise ValueError(f"{table} is not partitioned by run")
        run_id = self._attempt or run_id
        staged = self._with_partitions(table, self._checked(table, df), run_id)
        return self._write(table, staged, "overwrite", run_id)

    def replace(self, table: str, df: DataFrame, rejects_to: str | None = None) -> int:
        """Replace the whole table with the rows of ``df`` that have all required values.

        An input without such rows leaves the stored snapshot untouched and returns 0. Rows
        lacking required values are written to ``rejects_to`` when given. The old snapshot is never
        touched: readers are pointed to the new one when it is complete.
        """
        bad = missing_required(table)
        if rejects_to:
            df.where(bad).write.mode("append").parquet(rejects_to)
        good = df.where(~bad)
        if good.isEmpty():
            return 0
        snapshot = f"_snapshot-{uuid.uuid4().hex[:12]}"  # not listed with the table's own files
        stored = self._write(table, self._with_partitions(table, good), "errorifexists", folder=snapshot)
        self._snapshot = snapshot
        if not self._attempt:
            self._note(None, complete=True)
            self._snapshot = None
        return stored

    def row_counts(self) -> DataFrame:
        """COUNT(*) of every stored table."""
        parts = [
            self.read(t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count"
            )
            for t in schemas.WAREHOUSE
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
