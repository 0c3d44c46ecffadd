"""Fetching remote files and listing pages on the executors.

Downloads run inside ``mapInPandas`` over a DataFrame of pending files, so
they spread over as many tasks as the DataFrame has partitions (which also
caps how many run at once). Each file is streamed to a temporary name that
is unique to the task attempt and lives outside the data glob, then moved
into place, so readers never see a partial file and a failed refetch leaves
the older copy intact. A failure becomes a receipt row instead of ending
the run. Receipts are written once and read back, so a repeated Spark action
never downloads again. For each finished file a small note in the hidden
folder NOTES names the version that was fetched: a retried task, or a run
resumed after a stop, skips the files whose note matches the version it was
asked for.

Destinations are plain paths or URIs of any store that pyarrow opens
(``file``, ``hdfs``, ``s3``, ``gs``); any other one fails each file's receipt.

A listing may go over several pages, each linking to the next one with a
``rel="next"`` link. Its pages are fetched one after another in one task.

URLs are ``http(s)://`` or ``file://``; ``url_map`` rewrites URL prefixes
(for a mirror or a local copy of a remote tree) before fetching.
"""

from __future__ import annotations

import html
import re
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from eventlake.operators.versions import qualified

RECEIPT_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("source_name", StringType()),
    StructField("url", StringType()),
    StructField("ok", BooleanType()),
    StructField("bytes", LongType()),
    StructField("error", StringType()),
    StructField("version", StringType()),
])
PAGE_SCHEMA = StructType([
    StructField("url", StringType()),
    StructField("page_no", IntegerType()),
    StructField("html", StringType()),
    StructField("error", StringType()),
])
CHUNK = 1 << 16
NOTES = ".fetched"
TIMEOUT_SECONDS = 60


def resolve(url: str, url_map: dict[str, str] | None) -> str:
    """Apply the longest matching prefix rewrite of ``url_map`` to ``url``."""
    if not url_map:
        return url
    for prefix in sorted(url_map, key=len, reverse=True):
        if url.startswith(prefix):
            return url_map[prefix] + url[len(prefix):]
    return url


def _open_url(url: str):
    if url.startswith("file://"):
        return open(urllib.request.url2pathname(url[len("file://"):]), "rb")
    if url.startswith(("http://", "https://")):
        return urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS)
    raise ValueError(f"unsupported URL scheme: {url}")


def _open_store(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a destination folder and the folder's path in it."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    if folder.startswith("s3a://"):
        folder = "s3://" + folder[len("s3a://"):]
    return pafs.FileSystem.from_uri(folder)


def fetch_one(url: str, dest_dir: str, file_name: str) -> int:
    """Stream ``url`` into ``dest_dir/file_name`` through a temporary name; returns bytes."""
    store, folder = _open_store(dest_dir)
    store.create_dir(folder, recursive=True)
    tmp, target = f"{folder}/.{file_name}.{uuid.uuid4().hex}.part", f"{folder}/{file_name}"
    try:
        with _open_url(url) as src, store.open_output_stream(tmp, compression=None) as dst:
            while chunk := src.read(CHUNK):
                dst.write(chunk)
        store.move(tmp, target)
    finally:
        if store.get_file_info(tmp).type != pafs.FileType.NotFound:
            store.delete_file(tmp)
    return store.get_file_info(target).size


def _fetched_size(dest_root: str, file: str, version: str) -> int | None:
    """Size of the stored file when its note says that ``version`` was fetched, else None."""
    store, root = _open_store(dest_root)
    note, stored = store.get_file_info([f"{root}/{NOTES}/{file}", f"{root}/{file}"])
    if note.type != pafs.FileType.File or stored.type != pafs.FileType.File:
        return None
    with store.open_input_stream(note.path, compression=None) as f:
        return stored.size if f.read().decode() == version else None


def _note_fetched(dest_root: str, source: str, file_name: str, version: str) -> None:
    store, root = _open_store(dest_root)
    store.create_dir(f"{root}/{NOTES}/{source}", recursive=True)
    with store.open_output_stream(f"{root}/{NOTES}/{source}/{file_name}", compression=None) as f:
        f.write(version.encode())


def fetch_version(url: str, dest_root: str, source: str, file_name: str, version: str | None) -> int:
    """Fetch a file into its source's folder unless this version is already there; returns its bytes."""
    size = _fetched_size(dest_root, f"{source}/{file_name}", version) if version is not None else None
    if size is None:
        size = fetch_one(url, f"{dest_root}/{source}", file_name)
        if version is not None:
            _note_fetched(dest_root, source, file_name, version)
    return size


def _fetch_batches(dest_root: str, url_map: dict[str, str] | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                ok, size, error = False, None, None
                if "/" in r.file_name or "\\" in r.file_name or r.file_name in ("", ".", ".."):
                    error = "refused: file name contains a path separator"
                elif "/" in r.source_name or "\\" in r.source_name:
                    error = "refused: source name contains a path separator"
                else:
                    try:
                        size = fetch_version(resolve(r.url, url_map), dest_root, r.source_name, r.file_name, r.version)
                        ok = True
                    except Exception as err:
                        error = f"{type(err).__name__}: {err}"
                out.append((r.file_name, r.source_name, r.url, ok, size, error, r.version))
            yield pd.DataFrame(out, columns=[f.name for f in RECEIPT_SCHEMA.fields]).astype(
                {"bytes": "Int64"})

    return run


def fetch_files(spark: SparkSession, pending: DataFrame, dest_root: str, receipts_path: str,
                url_map: dict[str, str] | None = None, parallelism: int | None = None) -> DataFrame:
    """Download every pending file into ``dest_root/<source>/<file>``.

    ``pending`` has one row per (file_name, source_name, url), with a
    ``version`` text that changes whenever the file must be fetched anew; a
    NULL version is always fetched. ``dest_root`` must be visible to every
    executor. Receipts are written to ``receipts_path`` in one action and
    returned as read back from there.
    """
    n = parallelism or spark.sparkContext.defaultParallelism
    work = pending.select("file_name", "source_name", "url", "version").repartition(n)
    receipts = work.mapInPandas(_fetch_batches(qualified(spark, dest_root).rstrip("/"), url_map), RECEIPT_SCHEMA)
    receipts.write.mode("errorifexists").parquet(receipts_path)
    return spark.read.schema(RECEIPT_SCHEMA).parquet(receipts_path)


_LINK = re.compile(r"<(?:a|link)\s[^>]*>", re.IGNORECASE)
_NEXT = re.compile(r"""\srel\s*=\s*["']?next\b""", re.IGNORECASE)
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def next_page(url: str, page: str) -> str | None:
    """The absolute URL that a page's ``rel="next"`` link leads to, if it has one."""
    for link in _LINK.findall(page):
        if _NEXT.search(link) and (href := _HREF.search(link)):
            return urllib.parse.urljoin(url, html.unescape(next(t for t in href.groups() if t is not None)))
    return None


def fetch_pages(url: str, url_map: dict[str, str] | None) -> Iterator[tuple[int, str | None, str | None]]:
    """(page number, html, error) of a listing's pages; an error ends the listing, and so does a page seen before."""
    seen: set[str] = set()
    page_url: str | None = url
    while page_url is not None and page_url not in seen:
        seen.add(page_url)
        try:
            with _open_url(resolve(page_url, url_map)) as src:
                page = src.read().decode("utf-8", errors="replace")
        except Exception as err:
            yield len(seen), None, f"{type(err).__name__}: {err}"
            return
        yield len(seen), page, None
        page_url = next_page(page_url, page)


def _page_batches(url_map: dict[str, str] | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for url in pdf["url"]:
                for page in fetch_pages(url, url_map):
                    yield pd.DataFrame([(url, *page)], columns=["url", "page_no", "html", "error"])

    return run


def fetch_listing_pages(sources: DataFrame, url_map: dict[str, str] | None = None) -> DataFrame:
    """Fetch all index pages of each directory source, each distinct URL once.

    Returns ``(url, page_no, html, error)`` with the source's URL on each of its
    pages, numbered from 1; other source types are not fetched.
    """
    urls = sources.where(F.col("type") == "directory").select("url").distinct()
    return urls.mapInPandas(_page_batches(url_map), PAGE_SCHEMA)
