"""Remote paged CSV feed as a Spark data source.

The feed serves trip lines page by page (a URL per page, with limit, offset
and a fixed sort order).  Each page is one input partition, so pages are
fetched by executors in parallel.  A page is downloaded completely -- with
retries -- before any of its rows is emitted, so a retried task never emits
half a page twice, and Spark's task retry re-fetches a page whose executor
was lost.  The source emits the page's text fields as strings plus the page
and line position; typing the fields is left to Spark (``try_cast``), and
the caller lands the result once so later actions never fetch again.

Retry policy: ``retry_on="connection"`` retries only failures to connect or
read (an HTTP error status fails at once); ``retry_on="any"`` retries every
request error.  Retries follow each other without delay.
"""

from __future__ import annotations

import csv
import io
import json
import socket
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Python workers unpickle the source; shipping this module's code by value
# means executors need no installed copy of the package to fetch pages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 8192  # download chunk size
BATCH_LINES = 2_000  # lines of a page that are parsed and handed on together
DEFAULT_ATTEMPTS = 3
DEFAULT_TIMEOUT_SECONDS = 60.0
PAGE_COL = "_page_index"
LINE_COL = "_line_index"


class FetchFailed(RuntimeError):
    """Raised when a page could not be fetched within the allowed attempts."""


def _is_connection_error(exc: BaseException) -> bool:
    if isinstance(exc, urllib.error.HTTPError):
        return False
    return isinstance(exc, (urllib.error.URLError, ConnectionError, socket.timeout, TimeoutError))


def fetch_with_retries(
    url: str,
    attempts: int = DEFAULT_ATTEMPTS,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    retry_on: str = "connection",
    opener: Callable[..., object] = urllib.request.urlopen,
) -> bytes:
    """Download one page completely, retrying failed requests at once.

    Raises the last error after ``attempts`` failures, or immediately for an
    error the policy does not retry.
    """
    last: BaseException | None = None
    for _ in range(attempts):
        try:
            with opener(url, timeout=timeout) as response:
                buffer = io.BytesIO()
                while chunk := response.read(CHUNK_BYTES):
                    buffer.write(chunk)
                return buffer.getvalue()
        except Exception as exc:
            retryable = retry_on == "any" or _is_connection_error(exc)
            if not retryable:
                raise
            last = exc
    raise FetchFailed(f"{url}: failed {attempts} times: {last}") from last


OVERFLOW = "overflow"  # column that receives a line's surplus fields


def parse_page(body: bytes, columns: Sequence[str]) -> Iterator[tuple]:
    """Rows of one CSV page as text, in line order.

    The header names the fields; shorter lines are padded with NULL and empty
    fields are NULL.  Lines with more fields than the header are skipped,
    unless ``columns`` has an ``overflow`` column the header lacks: then the
    surplus fields, joined by commas, go there (so landing can count them).
    """
    reader = csv.reader(io.TextIOWrapper(io.BytesIO(body), "utf-8", newline=""))
    header = next(reader, None)
    if header is None:
        return
    index = {name: i for i, name in enumerate(header)}
    width = len(header)
    keep_surplus = OVERFLOW in columns and OVERFLOW not in index
    positions = [index.get(c) for c in columns]
    for line_no, fields in enumerate(reader):
        if not fields:
            continue
        surplus = None
        if len(fields) > width:
            if not keep_surplus:
                continue
            surplus = ",".join(fields[width:])
        yield tuple(
            surplus if keep_surplus and c == OVERFLOW
            else (fields[p] or None) if p is not None and p < width and p < len(fields)
            else None
            for c, p in zip(columns, positions)
        ) + (line_no,)


def page_batches(body: bytes, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The rows of one CSV page as :func:`parse_page` gives them, some thousand at a time."""
    rows = parse_page(body, columns)
    while part := list(islice(rows, BATCH_LINES)):
        fields = list(zip(*part))[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in fields], names=list(columns))


class _Page(InputPartition):
    def __init__(self, index: int, url: str):
        super().__init__(index)
        self.index = index
        self.url = url


def page_url(template: str, page: int, page_size: int) -> str:
    """URL of page ``page`` (from 0) of a feed template with ``{limit}`` and ``{offset}``."""
    return template.format(limit=page_size, offset=page * page_size, page=page)


class _PagedCsvReader(DataSourceReader):
    """Pages come from a URL list (``urls``) or a template (``url_template``,
    ``page_size``, ``pages``); with a template each URL is built on the executor."""

    def __init__(self, options: dict[str, str], columns: list[str]):
        self.urls = json.loads(options["urls"]) if "urls" in options else None
        self.template = options.get("url_template")
        self.page_size = int(options.get("page_size", 0))
        self.pages = int(options.get("pages", 0))
        self.columns = columns
        self.attempts = int(options.get("attempts", DEFAULT_ATTEMPTS))
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT_SECONDS))
        self.retry_on = options.get("retry_on", "connection")

    def partitions(self):
        if self.urls is not None:
            return [_Page(i, url) for i, url in enumerate(self.urls)]
        return [_Page(i, None) for i in range(self.pages)]

    def read(self, partition: _Page):
        url = partition.url or page_url(self.template, partition.index, self.page_size)
        body = fetch_with_retries(url, self.attempts, self.timeout, self.retry_on)
        rows = list(parse_page(body, self.columns))
        for row in rows:
            yield (*row[:-1], partition.index, row[-1])


class PagedCsvSource(DataSource):
    """``spark.read.format("paged_csv")``: one partition per page URL."""

    @classmethod
    def name(cls) -> str:
        return "paged_csv"

    def _columns(self) -> list[str]:
        return json.loads(self.options["columns"])

    def schema(self) -> str:
        fields = ", ".join(f"`{c}` string" for c in self._columns())
        return f"{fields}, {PAGE_COL} bigint, {LINE_COL} bigint"

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _PagedCsvReader(self.options, self._columns())


def read_pages(
    spark: SparkSession,
    urls: Sequence[str] | None,
    schema: T.StructType,
    attempts: int = DEFAULT_ATTEMPTS,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    retry_on: str = "connection",
    url_template: str | None = None,
    page_size: int = 0,
    pages: int = 0,
) -> DataFrame:
    """Fetch CSV pages across executors and type their fields by ``schema``.

    Pages are the given ``urls``, or ``pages`` pages of ``url_template``
    (``{limit}``/``{offset}`` filled from ``page_size``; the template must fix
    the server's sort order so pages do not overlap).  Adds the page's
    position and the line's position in its page, which together give feed
    order.  Text that does not fit a numeric field's type becomes NULL.
    """
    spark.dataSource.register(PagedCsvSource)
    reader = spark.read.format("paged_csv")
    if urls is not None:
        reader = reader.option("urls", json.dumps(list(urls)))
    elif url_template:
        reader = (
            reader.option("url_template", url_template)
            .option("page_size", str(page_size))
            .option("pages", str(pages))
        )
    else:
        raise ValueError("give page urls or a url template")
    raw = (
        reader.option("columns", json.dumps(schema.fieldNames()))
        .option("attempts", str(attempts))
        .option("timeout", str(timeout))
        .option("retry_on", retry_on)
        .load()
    )
    typed = [
        F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name)
        if not isinstance(f.dataType, T.StringType)
        else F.col(f"`{f.name}`")
        for f in schema.fields
    ]
    return raw.select(*typed, PAGE_COL, LINE_COL)


def fetch_pages(
    addresses: DataFrame,
    schema: T.StructType,
    attempts: int = DEFAULT_ATTEMPTS,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    retry_on: str = "connection",
    opener: Callable[..., object] = urllib.request.urlopen,
) -> DataFrame:
    """Fetch the CSV pages whose URLs stand in the column ``url`` of ``addresses``, spread over the executors.

    The addresses never come to the driver.  A task holds one page at a time, and parses some thousand of its lines
    at once after the page was downloaded completely.  Fields are typed by ``schema``;
    surplus fields go to its column ``overflow``.  A page that keeps failing fails the job.
    """
    names = schema.fieldNames()

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in batch.column(0):
                yield from page_batches(fetch_with_retries(url.as_py(), attempts, timeout, retry_on, opener), names)

    spread = addresses.select("url").where("url is not null").repartition(F.xxhash64("url"))
    raw = spread.mapInArrow(fetch, T.StructType([T.StructField(n, T.StringType()) for n in names]))
    return raw.select(*(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields))
