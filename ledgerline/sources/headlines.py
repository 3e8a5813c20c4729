"""Headlines extracted from landed news pages of three sites, with per-symbol fallback.

Each site has its own markup:

* ``site_a``: a three-tier cascade. Candidates are the first non-empty of
  ``h3`` elements of class ``Mb(5px)``; ``a`` elements of class ``subtle-link``;
  every link inside the first ``section`` whose ``data-test`` is ``news-stream``.
  A heading carries no href itself, so a page matching the first tier yields
  nothing, yet still hides the other two tiers.
* ``site_b``: ``a`` elements of class ``link``.
* ``site_c``: the first link of each of the first ten rows of the first table of
  class ``fullview-news-outer``.

The first ten candidates per page are taken before any filtering. Titles are
stripped of Unicode white space; ``site_a`` and ``site_b`` keep titles of at
least 20 characters and prefix relative hrefs (anything not starting with
'http') with the page's origin; ``site_c`` keeps any non-empty title with its
href as is.

Only the document parsing runs in Python (one pass per page inside
``mapInPandas``); filtering, URL rewriting and the fallback are Spark expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import strip_unicode
from ledgerline.sources import html_tree
from ledgerline.sources.html_tree import Node, parse

# Per site: the source label stored in market_news.source (the same labels the staged
# headline rows carry) and the fallback priority.
SITES = {
    "site_a": ("Yahoo Finance", 1),
    "site_b": ("MarketWatch", 2),
    "site_c": ("Finviz", 3),
}
CANDIDATES_PER_PAGE = 10
MIN_TITLE_LENGTH = 20

_CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("href", T.StringType()),
    ]
)
HEADLINE_COLUMNS = ("page_id", "pos", "symbol", "title", "url", "source", "scraped_at")


def site_a_candidates(root: Node) -> list[Node]:
    items = root.find_all("h3", "Mb(5px)")
    if not items:
        items = root.find_all("a", "subtle-link")
    if not items:
        section = root.find("section", data_test="news-stream")
        if section is not None:
            items = section.find_all("a")
    return items[:CANDIDATES_PER_PAGE]


def site_b_candidates(root: Node) -> list[Node]:
    return root.find_all("a", "link")[:CANDIDATES_PER_PAGE]


def site_c_candidates(root: Node) -> list[Node | None]:
    table = root.find("table", "fullview-news-outer")
    if table is None:
        return []
    return [row.find("a") for row in table.find_all("tr")[:CANDIDATES_PER_PAGE]]


_EXTRACTORS = {"site_a": site_a_candidates, "site_b": site_b_candidates, "site_c": site_c_candidates}


def page_candidates(site: str, html: str | None) -> list[tuple[int, str, str]]:
    """(position, raw text, href) of a page's first candidates; rows without a link are skipped."""
    extract = _EXTRACTORS.get(site)
    if extract is None:
        return []
    out = []
    for pos, node in enumerate(extract(parse(html))):
        if node is not None:
            out.append((pos, node.text(), node.get("href", "")))
    return out


def _candidates_udf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page_id, site, html in zip(batch["page_id"], batch["site"], batch["html"]):
            for pos, text, href in page_candidates(site, html):
                rows.append((page_id, pos, text, href))
        yield pd.DataFrame(rows, columns=["page_id", "pos", "text", "href"])


def _ship_by_value() -> None:
    """Serialise the page parser with the task instead of importing it on executors.

    Executors then need no copy of this package: the parsing functions and the
    tree classes travel inside the pickled task.
    """
    for module in (html_tree, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)


def candidates(pages: DataFrame) -> DataFrame:
    """Raw headline candidates per page: (page_id, pos, text, href)."""
    _ship_by_value()
    return pages.select("page_id", "site", "html").mapInPandas(_candidates_udf, _CANDIDATE_SCHEMA)


def headlines(pages: DataFrame, sites=("site_a", "site_b", "site_c")) -> DataFrame:
    """Accepted headlines of the given sites' pages, one row per kept candidate."""
    chosen = pages.where(F.col("site").isin(list(sites)))
    cands = candidates(chosen)
    meta = chosen.select("page_id", "site", "symbol", "page_url", "fetched_at")
    joined = cands.join(meta, "page_id")
    title = strip_unicode("text")
    origin = F.regexp_extract("page_url", r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    rewritten = F.when(F.col("href").startswith("http"), F.col("href")).otherwise(F.concat(origin, F.col("href")))
    is_c = F.col("site") == "site_c"
    url = F.when(is_c, F.col("href")).otherwise(rewritten)
    accepted = (F.length("title") > 0) & (F.col("href") != "") & (
        is_c | (F.length("title") >= MIN_TITLE_LENGTH)
    )
    label = F.create_map(*[x for s, (name, _) in SITES.items() for x in (F.lit(s), F.lit(name))])
    return (
        joined.withColumn("title", title)
        .where(accepted)
        .select(
            "page_id",
            "pos",
            "symbol",
            "title",
            url.alias("url"),
            label[F.col("site")].alias("source"),
            F.col("fetched_at").alias("scraped_at"),
        )
    )


def with_site_fallback(found: DataFrame) -> DataFrame:
    """Per symbol and run day, keep only the headlines of the first site that has any.

    Sites are tried in order site_a, site_b, site_c and never mixed for one
    symbol and day. The run day is the UTC date the page was fetched.
    """
    priority = F.create_map(*[x for _, (name, rank) in SITES.items() for x in (F.lit(name), F.lit(rank))])
    ranked = found.withColumn("_rank", priority[F.col("source")]).withColumn("_day", F.to_date("scraped_at"))
    best = F.min("_rank").over(Window.partitionBy("symbol", "_day"))
    return ranked.withColumn("_best", best).where(F.col("_rank") == F.col("_best")).drop("_rank", "_day", "_best")


def staged_headlines(pages: DataFrame) -> DataFrame:
    """Headlines shaped like the staged raw_news rows, ready for the news transform.

    ingest_seq orders them by page then position, so the first arrival of a
    repeated headline is the one from the earliest page.
    """
    kept = with_site_fallback(headlines(pages))
    seq = F.col("page_id") * F.lit(1000) + F.col("pos")
    return kept.select(seq.alias("ingest_seq"), "symbol", "title", "url", "source", "scraped_at")
