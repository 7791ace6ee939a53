"""Paged feeds as a Spark data source, to read once or to follow as they grow.

    spark.dataSource.register(FeedSource)
    spark.read.format("feed_pages").option("endpoints", endpoint_list(endpoints)).load()
    spark.readStream.format("feed_pages").option("endpoints", ...).load()

Every page is a partition of its own, until there are so many that each partition takes
several pages in turn.  A stream's offset is the number of records
landed of each feed, which Spark keeps in the query's checkpoint: after a restart
only later records are asked for.  A failed request fails the batch, and the batch is
asked for again when the query is restarted.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from farebox.sources import paged
from farebox.sources.feeds import FERRY, TERMINAL_FIELDS, WIDE_FIELDS

TEXT_FIELDS = {"wide": WIDE_FIELDS[1:], "terminal": TERMINAL_FIELDS[1:]}
LANDED = ["feed", "operator_id", "position", "date", *TEXT_FIELDS["wide"], *TEXT_FIELDS["terminal"], "transport_type", "fetched_at"]
KINDS = {"operator_id": "bigint", "position": "bigint", "fetched_at": "timestamp"}
COUNTS_AT_ONCE = 16
MOST_PARTITIONS = 256


@dataclass
class Page:
    """Records ``start`` (counted from 0) up to ``end`` of one feed."""

    operator_id: int
    feed: str
    url: str
    format: str
    start: int
    end: int


@dataclass
class Pages(InputPartition):
    """Pages that one task fetches in turn."""

    pages: list[Page]


class FeedPages:
    """The pages of many feeds; counts map each feed to its number of records."""

    def __init__(self, source: FeedSource):
        self.source = source
        self.feeds = {f"{x['feed']} {x['operator_id']}": x for x in json.loads(source.options["endpoints"])}
        self.page_size = int(source.options.get("pagesize", paged.DEFAULT_PAGE_SIZE))

    def counts(self) -> dict[str, int]:
        with ThreadPoolExecutor(COUNTS_AT_ONCE) as pool:
            counts = pool.map(lambda x: paged.count_records(self.source.fetch, x["url"]), self.feeds.values())
            return dict(zip(self.feeds, counts))

    def between(self, start: dict[str, int], end: dict[str, int]) -> list[Pages]:
        """The pages from ``start`` up to ``end``, in ``MOST_PARTITIONS`` partitions at most."""
        pages = [
            Page(**self.feeds[name], start=first, end=min(first + self.page_size, total))
            for name, total in end.items()
            for first in range(start.get(name, 0), total, self.page_size)
        ]
        together = max(1, math.ceil(len(pages) / MOST_PARTITIONS))
        return [Pages(pages[i: i + together]) for i in range(0, len(pages), together)]

    def read(self, partition: Pages) -> Iterator[tuple]:
        for page in partition.pages:
            yield from self.read_page(page)

    def read_page(self, page: Page) -> Iterator[tuple]:
        fetched = dt.datetime.now(dt.timezone.utc)
        known = {"feed": page.feed, "operator_id": page.operator_id, "fetched_at": fetched,
                 "transport_type": FERRY if page.feed == "terminal" else None}
        records = paged.fetch_records(self.source.fetch, page.url, page.format, page.start, page.end)
        for position, record in enumerate(records, page.start + 1):
            texts = {name: record.get(name) for name in ("date", *TEXT_FIELDS[page.feed])}
            row = {**texts, **known, "position": position}
            yield tuple(row.get(name) for name in LANDED)


class FeedReader(FeedPages, DataSourceReader):
    def partitions(self) -> list[Pages]:
        return self.between({}, self.counts())


class FeedStreamReader(FeedPages, DataSourceStreamReader):
    """Its offset maps each feed to how many of its records have landed."""

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self.counts()

    def partitions(self, start: dict, end: dict) -> list[Pages]:
        return self.between(start, end)


class FeedSource(DataSource):
    """The data source ``feed_pages``; override ``fetch`` to reach services in another way.

    Options: ``endpoints``, from :func:`endpoint_list`, and ``pageSize`` in records.
    """

    @classmethod
    def name(cls) -> str:
        return "feed_pages"

    def fetch(self, url: str) -> str:
        return paged.http_get(url)

    def schema(self) -> str:
        return ", ".join(f"{name} {KINDS.get(name, 'string')}" for name in LANDED)

    def reader(self, schema) -> FeedReader:
        return FeedReader(self)

    def streamReader(self, schema) -> FeedStreamReader:
        return FeedStreamReader(self)


def endpoint_list(endpoints: DataFrame) -> str:
    """The feeds of :func:`farebox.sources.paged.feed_endpoints`, at most two per operator, as an option's text."""
    return json.dumps([x.asDict() for x in endpoints.orderBy("feed", "operator_id").collect()])
