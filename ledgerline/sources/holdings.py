"""Portfolio lots from the operational database or its landed copy."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import as_of_column

LOT_COLUMNS = (
    "holding_id",
    "user_id",
    "symbol",
    "quantity",
    "purchase_price",
    "purchase_date",
    "asset_type",
    "created_at",
)


def select_lots(lots: DataFrame, user_ids: Sequence[int] = (1,), as_of: dt.datetime | str | None = None) -> DataFrame:
    """Lots of the chosen users with an extraction time; NULL user ids never match.

    The user filter is a plain ``IN`` predicate, pushed into the Parquet or JDBC scan.
    """
    chosen = lots.select(*LOT_COLUMNS)
    chosen = chosen.where(F.col("user_id").isin(list(user_ids))) if user_ids else chosen.limit(0)
    return chosen.withColumn("extraction_timestamp", as_of_column(as_of))


def read_jdbc_lots(
    spark: SparkSession,
    url: str,
    table: str = "user_portfolio",
    properties: Mapping[str, str] | None = None,
    partitions: int = 8,
    id_bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read the holdings table over JDBC, split on holding_id into parallel range reads.

    Column selection and the user filter applied afterwards are pushed into the
    database query by Spark's JDBC source.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if id_bounds is not None:
        reader = (
            reader.option("partitionColumn", "holding_id")
            .option("lowerBound", str(id_bounds[0]))
            .option("upperBound", str(id_bounds[1]))
            .option("numPartitions", str(partitions))
        )
    return reader.load()
