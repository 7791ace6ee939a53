"""Fetching feeds page by page from open-data web services.

Each feed endpoint is asked for its row count, the count is cut into pages
of ``page_size`` rows, and every page becomes one row of a DataFrame that
is spread over the cluster, so a large feed is fetched by many tasks at
once.  Pages are requested in ``:id`` order with ``$limit``/``$offset``,
and each record keeps its position in the feed, counted from 1.  Records are
landed with the fixed all-text schema of :mod:`farebox.sources.feeds`.
A service may send fewer rows than asked for; the rest is asked for again.
Any failed request, and any record that was counted but never comes, fails the job.

The HTTP client is replaceable: pass ``fetcher``, a picklable callable
from URL to response text.
"""

from __future__ import annotations

import csv
import io
import json
import math
import posixpath
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.text import normalize_field_name
from farebox.session import workspace
from farebox.sources.feeds import FERRY, TERMINAL_FIELDS, WIDE_FIELDS

DEFAULT_PAGE_SIZE = 1000
MOST_TASKS = 400
ROWS_AT_ONCE = 10_000
ENDPOINT_SCHEMA = "operator_id bigint, feed string, url string, format string"


def http_get(url: str, timeout: float = 60.0) -> str:
    """GET ``url`` and return its body as text; HTTP errors raise."""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return resp.read().decode("utf-8")


def resource_url(base: str, fmt: str) -> str:
    """The resource address of a feed in ``fmt`` ('json' or 'csv').

    The last part of the path names the dataset, with or without a format.  The
    address of a dataset's page (``/api/views/<id>``) leads to its resource.
    """
    address = urllib.parse.urlsplit(base)
    folder, dataset = posixpath.split(address.path.rstrip("/"))
    name, extension = posixpath.splitext(dataset)
    name = name if extension in (".json", ".csv") else dataset
    folder = "/resource" if folder == "/api/views" else folder
    return urllib.parse.urlunsplit((address.scheme, address.netloc, posixpath.join(folder, f"{name}.{fmt}"), "", ""))


def page_url(url: str, offset: int, limit: int) -> str:
    query = urllib.parse.urlencode({"$limit": limit, "$offset": offset, "$order": ":id"})
    return f"{url}?{query}"


def count_url(url: str) -> str:
    json_url = resource_url(url, "json")
    return f"{json_url}?{urllib.parse.urlencode({'$select': 'count(*)'})}"


def feed_endpoints(operators: DataFrame, terminal_services: DataFrame) -> DataFrame:
    """The feeds to fetch: wide feeds (JSON) at ``feed_url``, terminal feeds (CSV) at ``terminal_feed_url``.

    A feed without an address is not fetched.
    """
    wide = operators.select("operator_id", F.lit("wide").alias("feed"), F.col("feed_url").alias("url"),
                            F.lit("json").alias("format"))
    terminal = terminal_services.select("operator_id", F.lit("terminal").alias("feed"),
                                        F.col("terminal_feed_url").alias("url"), F.lit("csv").alias("format"))
    return wide.unionByName(terminal).filter(F.col("url").isNotNull())


def parse_records(text: str, fmt: str) -> list[dict]:
    """Records of one page as dicts of text values under normalized field names."""
    if fmt == "json":
        rows = json.loads(text)
        out = []
        for row in rows:
            rec = {}
            for k, v in row.items():
                name = normalize_field_name(k)
                if name in rec:
                    raise ValueError(f"field names collide on {name!r}")
                rec[name] = None if v is None else (v if isinstance(v, str) else json.dumps(v))
            out.append(rec)
        return out
    reader = csv.reader(io.StringIO(text))
    header = next(reader, None)
    if header is None:
        return []
    names = [normalize_field_name(h) for h in header]
    if len(set(names)) != len(names):
        raise ValueError(f"header names collide: {header!r}")
    return [{n: (v if v != "" else None) for n, v in zip(names, row)} for row in reader]


def _count_pages(fetcher: Callable[[str], str], page_size: int):
    def run(batches):
        for pdf in batches:
            totals = [count_records(fetcher, url) for url in pdf["url"]]
            pdf = pdf.assign(total=totals)
            yield pdf.assign(pages=[math.ceil(t / page_size) for t in totals])
    return run


def fetch_records(fetcher: Callable[[str], str], address: str, fmt: str, start: int, end: int) -> list[dict]:
    """The records from position ``start`` (counted from 0) up to ``end`` of one feed; fails if any is missing."""
    url = resource_url(address, fmt)
    records: list[dict] = []
    while missing := end - start - len(records):
        page = parse_records(fetcher(page_url(url, start + len(records), missing)), fmt)
        if not 0 < len(page) <= missing:
            raise ValueError(f"{url} sent {len(page)} records from {start + len(records)} on, of {end}")
        records += page
    return records


def count_records(fetcher: Callable[[str], str], address: str) -> int:
    """How many records a feed has by now."""
    body = json.loads(fetcher(count_url(address)))
    return int(next(iter(body[0].values()))) if body else 0


def _fetch_pages(fetcher: Callable[[str], str], page_size: int):
    def run(batches):
        columns = ["operator_id", "feed", "position", "record", "fetched_at"]
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                fetched = pd.Timestamp.now(tz="UTC")
                end = min(row.offset + page_size, row.total)
                for i, rec in enumerate(fetch_records(fetcher, row.url, row.format, row.offset, end)):
                    out.append((row.operator_id, row.feed, row.offset + i + 1, json.dumps(rec), fetched))
                if len(out) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            yield pd.DataFrame(out, columns=columns)
    return run


def fetch_feed_pages(endpoints: DataFrame, page_size: int = DEFAULT_PAGE_SIZE,
                     fetcher: Callable[[str], str] | None = None, pages_per_task: int = 8) -> DataFrame:
    """Fetch every page of every endpoint and land each record with its position.

    Output: feed, operator_id, position, the text fields of both feeds (null
    where a feed lacks them), transport_type ('ferry' on terminal records)
    and fetched_at.  A task fetches ``pages_per_task`` pages, or more where
    that would take over ``MOST_TASKS`` tasks.
    """
    fetcher = fetcher or http_get
    workspace(endpoints.sparkSession)
    # The count requests run once, spread over tasks; their small result is kept for the page plan.
    tasks = min(MOST_TASKS, 1 + endpoints.count() // pages_per_task)
    counted = endpoints.repartition(tasks, "operator_id", "feed").mapInPandas(_count_pages(fetcher, page_size),
                                    ENDPOINT_SCHEMA + ", total bigint, pages int").checkpoint()
    n_pages = counted.select(F.coalesce(F.sum("pages"), F.lit(0))).first()[0]
    pages = counted.select("operator_id", "feed", "url", "format", "total",
                           F.explode(F.sequence(F.lit(0), F.col("pages") - 1)).alias("page"))
    pages = pages.filter(F.col("page") >= 0).withColumn("offset", (F.col("page") * page_size).cast("long"))
    # An explicit partition count: adaptive execution would otherwise merge these
    # few bytes of page requests into one task.  Pages that follow each other stay together.
    tasks = min(MOST_TASKS, max(1, math.ceil(n_pages / pages_per_task)))
    stretch = F.floor(F.col("page") / pages_per_task)
    spread = pages.repartition(tasks, "operator_id", "feed", stretch).sortWithinPartitions("operator_id", "feed", "offset")
    raw = spread.select("operator_id", "feed", "url", "format", "total", "offset").mapInPandas(
        _fetch_pages(fetcher, page_size),
        "operator_id bigint, feed string, position bigint, record string, fetched_at timestamp")
    rec = F.from_json("record", "map<string,string>")
    wide, terminal = F.col("feed") == "wide", F.col("feed") == "terminal"
    return raw.select(
        "feed", "operator_id", "position", rec["date"].alias("date"),
        *[F.when(wide, rec[f]).alias(f) for f in WIDE_FIELDS[1:]],
        *[F.when(terminal, rec[f]).alias(f) for f in TERMINAL_FIELDS[1:]],
        F.when(terminal, F.lit(FERRY)).alias("transport_type"),
        "fetched_at")
