"""Session-level helpers: run parameters and the shared scratch folder."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Default run time of the daily job: 06:00 UTC on the day after the last bar.
DEFAULT_AS_OF = dt.datetime(2026, 1, 2, 6, 0, 0)


def as_of_value(as_of: dt.datetime | str | None) -> dt.datetime:
    """Normalise an as_of parameter (None, ISO text or datetime) to a naive UTC datetime."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    return as_of


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without the setting gets a fresh temporary folder, which is
    registered as its checkpoint dir; a cluster session without it is an error,
    since executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="ledgerline-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold the session's setting ``name`` at ``value`` for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Path of a new folder under the shared checkpoint root; Spark's writers create it."""
    return f"{checkpoint_root(spark)}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"


def as_of_column(as_of: dt.datetime | str | None):
    """as_of as a timestamp literal, read as UTC whatever the session or process zone."""
    from pyspark.sql import functions as F

    value = as_of_value(as_of)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")
