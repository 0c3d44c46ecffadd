"""Typed file rows extracted from crawled directory index pages.

A crawled page is one row holding its whole HTML. Table rows and cells are
pulled out with ``regexp_extract_all`` and ``explode``, so pages are parsed
in parallel inside the JVM with no HTML library and no Python worker. The
patterns cover the flat tables that web servers generate for directory
indexes, not general HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_ROW = r"(?is)<tr[^>]*>(.*?)</tr>"
_CELL = r"(?is)<td[^>]*>(.*?)</td>"
_HREF = r"""(?is)<a\s[^>]*?href\s*=\s*["']([^"']*)["']"""
_TAG = r"<[^>]*>"
LISTING_TIME_FORMAT = "yyyy-M-d H:m"

MANIFEST_COLUMNS = ["crawl_id", "file_name", "source", "url", "modified", "size_bytes"]


def cell_text(cell: Column) -> Column:
    """Visible text of a table cell: tags removed, ``&nbsp;`` as a space, trimmed."""
    text = F.regexp_replace(F.regexp_replace(cell, _TAG, ""), "&nbsp;", " ")
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_listing_size(text: Column) -> Column:
    """All-digit size text to a number; anything else (``12K``, ``-``, blank) is 0."""
    return F.when(text.rlike(r"^[0-9]+$"), F.coalesce(text.try_cast("bigint"), F.lit(0))).otherwise(F.lit(0))


def parse_listing_time(text: Column) -> Column:
    """Listing modified time ``yyyy-M-d H:m``; raises on text that does not parse.

    The failure is explicit, so it does not depend on the session's ANSI mode
    (which otherwise decides between an error and a NULL).
    """
    parsed = F.to_timestamp_ntz(text, F.lit(LISTING_TIME_FORMAT))
    message = F.concat(F.lit("unreadable listing date: "), F.coalesce(text, F.lit("NULL")))
    return F.when(parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def directory_sources(sources: DataFrame) -> DataFrame:
    """Sources whose ``type`` is ``directory``: the ones that have index pages."""
    return sources.where(F.col("type") == "directory").select(
        F.col("name").alias("source"), F.col("url").alias("source_url"), "prefix", "suffixes")


def listing_rows(pages: DataFrame) -> DataFrame:
    """One row per ``<tr>`` with at least four ``<td>`` cells and a link in the first.

    Columns: the page's ``crawl_id``, ``url`` and ``crawled_at``, the link
    ``href`` with ``&amp;`` decoded as ``file_name``, and the raw texts of
    the modified and size cells.
    """
    rows = pages.select("crawl_id", "url", "crawled_at",
                        F.explode(F.regexp_extract_all("html", F.lit(_ROW), 1)).alias("tr"))
    cells = rows.select("crawl_id", "url", "crawled_at",
                        F.regexp_extract_all("tr", F.lit(_CELL), 1).alias("cells"))
    cells = cells.where(F.size("cells") >= 4)
    href = F.regexp_extract(F.col("cells")[0], _HREF, 1)
    has_link = F.col("cells")[0].rlike(_HREF)
    return cells.where(has_link).select(
        "crawl_id", "url", "crawled_at",
        F.replace(href, F.lit("&amp;"), F.lit("&")).alias("file_name"),
        cell_text(F.col("cells")[1]).alias("modified_text"),
        cell_text(F.col("cells")[2]).alias("size_text"))


def listing_manifest(pages: DataFrame, sources: DataFrame, keep_crawled_at: bool = False) -> DataFrame:
    """Typed file rows of every page that match a directory source with its URL.

    A row is kept when its name is non-empty, starts with the source prefix
    and ends with one of its suffixes (case-sensitive; no suffix matches
    nothing). Names are filtered before dates are parsed, so rows that
    match no source never raise; a matching row with a bad date does.
    """
    dirs = directory_sources(sources)
    rows = listing_rows(pages).join(dirs, F.col("url") == F.col("source_url"))
    name = F.col("file_name")
    matches = ((F.length(name) > 0) & name.startswith(F.col("prefix"))
               & F.exists("suffixes", lambda s: name.endswith(s)))
    extra = ["crawled_at"] if keep_crawled_at else []
    return rows.where(matches).select(
        "crawl_id", "file_name", "source",
        F.concat(F.col("source_url"), name).alias("url"),
        parse_listing_time(F.col("modified_text")).alias("modified"),
        parse_listing_size(F.col("size_text")).alias("size_bytes"), *extra)


def latest_pages(pages: DataFrame) -> DataFrame:
    """For each (url, page_no), only its latest crawl (highest crawled_at, then crawl_id)."""
    latest = (pages.groupBy("url", "page_no")
              .agg(F.max(F.struct("crawled_at", "crawl_id")).getField("crawl_id").alias("crawl_id")))
    return pages.join(latest.select("crawl_id"), "crawl_id", "left_semi")


def latest_manifest(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Manifest rows of the latest crawl of each listing page."""
    return listing_manifest(latest_pages(pages), sources)


def one_per_file(manifest: DataFrame) -> DataFrame:
    """Cut a manifest to one row per (file_name, source): latest modified, then largest size."""
    best = (manifest.groupBy("file_name", "source")
            .agg(F.max(F.struct("modified", "size_bytes", "url")).alias("b")))
    return best.select("file_name", "source", "b.url", "b.modified", "b.size_bytes")
