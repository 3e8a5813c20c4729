"""ledgerline: market-data ETL and reporting as Spark DataFrame jobs.

Landed JSON price feeds, HTML headline pages and portfolio lots are turned into
typed, de-duplicated warehouse tables (stock_prices, crypto_prices, market_news,
user_portfolio, pipeline_metrics) and the dashboard figures built on them.

Sub-packages:
  functions  column expressions: text-number parsing, Unicode stripping, formatting
  sources    landed tables, JSON bodies, HTML pages, holdings scans, CSV staging
  operators  stock, crypto, news and portfolio transforms and reports
  plans      warehouse sinks, composed daily jobs and the named query catalogue
  streaming  Structured Streaming versions of the ingest and upsert jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
