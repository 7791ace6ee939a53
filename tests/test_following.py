"""Paged feeds as a data source, read once and followed while a service made up for the test grows."""

from __future__ import annotations

import json
import os
import urllib.parse

import pytest

from farebox.sources import following
from farebox.streaming.feeds import follow_feed_services

FEEDS = [(1, "wide", "https://feeds.example/one.json", "json"), (1, "terminal", "https://feeds.example/t.csv", "csv"),
         (2, "wide", "https://feeds.example/two", "json")]


@pytest.fixture()
def endpoints(spark):
    return spark.createDataFrame(FEEDS, "operator_id bigint, feed string, url string, format string")


def service(folder):
    """A made-up service with as many records as ``folder``/size says; it fails while ``folder``/down exists."""

    class MadeUpFeeds(following.FeedSource):
        @classmethod
        def name(cls):
            return "made_up_feeds"

        def fetch(self, url):
            base, _, query = url.partition("?")
            asked = dict(urllib.parse.parse_qsl(query))
            with open(f"{folder}/size") as file:
                size = int(file.read())
            if "$select" in asked:
                return json.dumps([{"count": str(size)}])
            if os.path.exists(f"{folder}/down") and int(asked["$offset"]) >= 4:
                raise OSError("made-up failure")
            part = range(int(asked["$offset"]), min(size, int(asked["$offset"]) + int(asked["$limit"])))
            if base.endswith("csv"):
                return "Date, Whitehall Terminal,StGeorge Terminal\n" + "".join(f"2020-01-01,{i},\n" for i in part)
            return json.dumps([{"Date": "2020-01-01", "subways_total_estimated_ridership": str(i)} for i in part])

    return MadeUpFeeds


def resize(folder, size):
    with open(f"{folder}/size", "w") as file:
        file.write(str(size))


def landed(frame):
    return sorted((x.operator_id, x.feed, x.position, x.subways_total_estimated_ridership or x.whitehall_terminal) for x in frame.collect())


def expected(size):
    return sorted((operator, feed, i + 1, str(i)) for operator, feed, _, _ in FEEDS for i in range(size))


def test_read_once(spark, endpoints, scratch):
    resize(scratch, 7)
    spark.dataSource.register(service(scratch))
    reader = spark.read.format("made_up_feeds").option("endpoints", following.endpoint_list(endpoints)).option("pageSize", 3)
    rows = reader.load()
    assert landed(rows) == expected(7) and rows.rdd.getNumPartitions() == 9
    assert {(x.feed, x.transport_type, x.date) for x in rows.collect()} == {("wide", None, "2020-01-01"), ("terminal", "ferry", "2020-01-01")}


def test_many_pages_share_partitions(spark, endpoints, scratch):
    resize(scratch, 400)
    spark.dataSource.register(service(scratch))
    rows = spark.read.format("made_up_feeds").option("endpoints", following.endpoint_list(endpoints)).option("pageSize", 1).load()
    assert landed(rows) == expected(400) and 100 < rows.rdd.getNumPartitions() <= following.MOST_PARTITIONS


def test_follow_a_growing_service(spark, endpoints, scratch):
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"

    def run():
        follow_feed_services(endpoints, out, checkpoint, source=service(scratch), page_size=3)

    resize(scratch, 4)
    run()
    assert landed(spark.read.parquet(out)) == expected(4)
    # Nothing new: nothing lands again.
    run()
    resize(scratch, 9)
    open(f"{scratch}/down", "w").close()
    with pytest.raises(Exception, match="made-up failure"):
        run()
    assert landed(spark.read.parquet(out)) == expected(4)
    os.remove(f"{scratch}/down")
    resize(scratch, 10)
    run()
    run()
    assert landed(spark.read.parquet(out)) == expected(10)
