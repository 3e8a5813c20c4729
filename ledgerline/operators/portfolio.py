"""Portfolio lots: cost basis, holding period, dashboard lists and allocations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money_text, strip_unicode
from ledgerline.session import as_of_column, as_of_value

USER_PORTFOLIO_COLUMNS = (
    "holding_id",
    "user_id",
    "symbol",
    "quantity",
    "purchase_price",
    "purchase_date",
    "asset_type",
    "cost_basis",
    "holding_days",
    "created_at",
    "extraction_timestamp",
    "transformed_at",
)

#: First month with statements of what portfolios were worth.
STATEMENTS_SINCE = dt.date(2020, 1, 1)


def cost_basis(lots: DataFrame) -> DataFrame:
    """quantity and purchase_price as doubles and their product; no lot is dropped."""
    q = F.col("quantity").cast("double")
    p = F.col("purchase_price").cast("double")
    return lots.withColumns({"quantity": q, "purchase_price": p}).withColumn(
        "cost_basis", F.col("quantity") * F.col("purchase_price")
    )


def holding_days(lots: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Whole days from purchase_date to as_of's date; negative for future dates."""
    run_day = F.lit(as_of_value(as_of).date())
    return lots.withColumn("holding_days", F.datediff(run_day, F.col("purchase_date")).cast("bigint"))


def transform_portfolio(lots: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Holdings lots to ``user_portfolio`` rows, symbols and types kept as stored."""
    stamp = as_of_column(as_of)
    out = holding_days(cost_basis(lots), as_of).withColumns(
        {
            "user_id": F.col("user_id").cast("bigint"),
            "extraction_timestamp": stamp,
            "transformed_at": stamp,
        }
    )
    return out.select(*USER_PORTFOLIO_COLUMNS)


def ranked(portfolio: DataFrame) -> DataFrame:
    """All lots, largest cost basis first (NULLs last), then by holding_id."""
    cols = [
        "holding_id",
        "symbol",
        "quantity",
        "purchase_price",
        "purchase_date",
        "asset_type",
        "cost_basis",
        "holding_days",
    ]
    return portfolio.select(*cols).orderBy(F.col("cost_basis").desc_nulls_last(), F.col("holding_id").asc())


def holdings_table(portfolio: DataFrame) -> DataFrame:
    """Seven display columns per lot with currency text, in ranked order."""
    return ranked(portfolio).select(
        "holding_id",
        "symbol",
        "asset_type",
        "quantity",
        money_text("purchase_price").alias("purchase_price_text"),
        money_text("cost_basis").alias("cost_basis_text"),
        "purchase_date",
        "holding_days",
    )


def summary(portfolio: DataFrame) -> DataFrame:
    """Lots, total cost and mean holding days per user plus one overall row.

    The overall row is merged from the per-user partial sums, so the lots are
    scanned and shuffled once.
    """
    per_user = portfolio.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("holdings"),
        F.sum("cost_basis").alias("total_cost"),
        F.sum("holding_days").alias("_days"),
        F.count("holding_days").alias("_dayn"),
    )
    overall = per_user.agg(
        F.sum("holdings").cast("bigint").alias("holdings"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("_days").alias("_days"),
        F.sum("_dayn").alias("_dayn"),
    ).select(F.lit(None).cast("bigint").alias("user_id"), F.lit(True).alias("overall"), "*")
    users = per_user.select("user_id", F.lit(False).alias("overall"), "holdings", "total_cost", "_days", "_dayn")
    both = users.unionByName(overall)
    return both.select(
        "user_id",
        "overall",
        "holdings",
        "total_cost",
        F.try_divide(F.col("_days").cast("double"), F.col("_dayn").cast("double")).alias("avg_holding_days"),
    )


def allocation(portfolio: DataFrame, by: str) -> DataFrame:
    """Share of total cost basis per value of ``by`` (NULL is its own group).

    The total is a scalar subquery, evaluated once and inlined, so no row moves
    to a single task.
    """
    grouped = portfolio.groupBy(by).agg(F.sum("cost_basis").alias("cost_basis"))
    total = portfolio.select(F.sum("cost_basis")).scalar()
    return grouped.select(by, "cost_basis", F.try_divide(F.col("cost_basis"), total).alias("share"))


def allocation_by_user(portfolio: DataFrame) -> DataFrame:
    """Per user, each symbol's share of that user's cost basis."""
    grouped = portfolio.groupBy("user_id", "symbol").agg(F.sum("cost_basis").alias("cost_basis"))
    user_total = F.sum("cost_basis").over(Window.partitionBy("user_id"))
    return grouped.select("user_id", "symbol", "cost_basis", F.try_divide(F.col("cost_basis"), user_total).alias("share"))


def _asset() -> dict[str, Column]:
    """_kind and _key of a lot's stock or coin; users type symbols freely, so case and padding are ignored."""
    kind, symbol = F.lower(strip_unicode("asset_type")), strip_unicode("symbol")
    return {"_kind": kind, "_key": F.when(kind == "stock", F.upper(symbol)).when(kind == "crypto", F.lower(symbol))}


def market_value(portfolio: DataFrame, bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every lot at the latest stored close or coin price, and its gain over cost.

    A lot without a price keeps its row with NULL values.
    """
    closes = bars.groupBy(F.lit("stock").alias("_kind"), F.col("symbol").alias("_key")).agg(
        F.max(F.struct("date", F.col("close").alias("price"))).alias("_p")
    )
    coins = quotes.groupBy(F.lit("crypto").alias("_kind"), F.col("crypto_id").alias("_key")).agg(
        F.max(F.struct("timestamp", F.col("price_usd").alias("price"))).alias("_p")
    )
    prices = closes.select("_kind", "_key", "_p.price", F.col("_p.date").alias("price_date")).unionByName(
        coins.select("_kind", "_key", "_p.price", F.to_date("_p.timestamp").alias("price_date"))
    )
    lots = portfolio.withColumns(_asset()).join(prices, ["_kind", "_key"], "left")
    valued = lots.withColumn("market_value", F.col("quantity") * F.col("price"))
    valued = valued.withColumn("gain", F.col("market_value") - F.col("cost_basis"))
    return valued.select(
        "holding_id",
        "user_id",
        "symbol",
        "asset_type",
        "quantity",
        "cost_basis",
        "price",
        "price_date",
        "market_value",
        "gain",
        (F.try_divide("gain", "cost_basis") * 100).alias("gain_pct"),
    )


def _month(day: Column) -> Column:
    """Months since year 0, so that the next month is the next number."""
    return F.year(day) * 12 + F.month(day) - 1


def _until_next(rows: DataFrame, keys: tuple[str, ...], last: int) -> DataFrame:
    """rows (keys, _month, ...) for their month and all after it, up to the next row of their keys."""
    following = F.lead("_month").over(Window.partitionBy(*keys).orderBy("_month")) - 1
    rows = rows.withColumn("_until", F.coalesce(following, F.lit(last)))
    return rows.withColumn("_month", F.explode(F.sequence("_month", "_until"))).drop("_until")


def monthly_value(
    portfolio: DataFrame,
    bars: DataFrame,
    quotes: DataFrame,
    as_of: dt.datetime | str | None = None,
    since: dt.date = STATEMENTS_SINCE,
) -> DataFrame:
    """Month-end statements: per user, what the lots held cost and what they were worth then.

    A lot is held from its purchase_date on. Its price is the newest close or quote up to the end
    of the month, as in :func:`market_value`; priced_lots counts the lots whose quantity,
    purchase_price and price are known, and both sums are over these. Statements start with the
    month of ``since`` and end with the last month that is over at ``as_of``.

    No lot ever meets a list of prices: prices are first reduced to the newest of each month and
    lots to one row per user, asset and month of purchase. Both then stand until their next row,
    and meet by asset and month.
    """
    day = as_of_value(as_of).date() + dt.timedelta(days=1)  # a month's last day completes it
    first, last = since.year * 12 + since.month - 1, day.year * 12 + day.month - 2
    if last < first:
        bars, quotes, portfolio = bars.limit(0), quotes.limit(0), portfolio.limit(0)
    closes = bars.select(F.lit("stock").alias("_kind"), F.col("symbol").alias("_key"), F.col("date").cast("timestamp").alias("_at"), F.col("close").alias("price"))
    coins = quotes.select(F.lit("crypto").alias("_kind"), F.col("crypto_id").alias("_key"), F.col("timestamp").alias("_at"), F.col("price_usd").alias("price"))
    month = F.greatest(_month(F.col("_at")), F.lit(first))
    prices = closes.unionByName(coins).withColumn("_month", month).where(F.col("_month") <= last)
    prices = prices.groupBy("_kind", "_key", "_month").agg(F.max(F.struct("_at", "price")).alias("_p"))
    prices = _until_next(prices.select("_kind", "_key", "_month", "_p.price"), ("_kind", "_key"), last)

    # a lot whose quantity or purchase_price is unknown has no cost_basis
    known = F.col("cost_basis").isNotNull()
    held = portfolio.withColumns(_asset() | {"_month": F.greatest(_month(F.col("purchase_date")), F.lit(first))})
    held = held.where(F.col("purchase_date").isNotNull() & (F.col("_month") <= last)).groupBy("user_id", "_kind", "_key", "_month")
    held = held.agg(
        F.count("*").alias("lots"),
        F.count_if(known).alias("priced_lots"),
        F.sum("cost_basis").alias("cost_basis"),
        F.sum(F.when(known, F.col("quantity"))).alias("quantity"),
    )
    asset = ("user_id", "_kind", "_key")
    so_far = Window.partitionBy(*asset).orderBy("_month")
    held = held.withColumns({c: F.sum(c).over(so_far) for c in ("lots", "priced_lots", "cost_basis", "quantity")})
    valued = _until_next(held, asset, last).join(prices, ["_kind", "_key", "_month"], "left")
    priced = F.col("price").isNotNull()
    statements = valued.groupBy("user_id", "_month").agg(
        F.sum("lots").alias("lots"),
        F.sum(F.when(priced, F.col("priced_lots")).otherwise(0)).alias("priced_lots"),
        F.sum(F.when(priced, F.col("cost_basis"))).alias("cost_basis"),
        F.sum(F.col("quantity") * F.col("price")).alias("market_value"),
    )
    end = F.last_day(F.make_date((F.col("_month") / 12).cast("int"), F.col("_month") % 12 + 1, F.lit(1)))
    return statements.select("user_id", end.alias("month_end"), "lots", "priced_lots", "cost_basis", "market_value")


def news_digest(portfolio: DataFrame, headlines: DataFrame, limit: int = 20) -> DataFrame:
    """Every user's newest ``limit`` headlines about the stocks they hold, numbered from 1.

    No user needs more than the newest ``limit`` headlines of a stock, so only these meet the
    stock's holders, however much is written about it. Both rankings drop rows before they shuffle.
    """

    def newest(rows: DataFrame, by: str) -> DataFrame:
        order = Window.partitionBy(by).orderBy(F.desc("scraped_at"), "symbol", "title")
        return rows.withColumn("position", F.row_number().over(order)).where(F.col("position") <= limit)

    held = portfolio.where("user_id is not null").select("user_id", *(c.alias(name) for name, c in _asset().items()))
    held = held.where(F.col("_kind") == "stock").select("user_id", F.col("_key").alias("symbol")).distinct()
    found = newest(held.join(newest(headlines, "symbol").drop("position"), "symbol"), "user_id")
    sentiment = F.when(F.col("has_bullish"), "bullish").when(F.col("has_bearish"), "bearish").otherwise("neutral")
    return found.select("user_id", "position", "symbol", "title", "url", "source", "scraped_at", sentiment.alias("sentiment"))
