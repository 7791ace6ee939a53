"""Paged fetching from an open-data service, with a service made up for the test."""

from __future__ import annotations

import json
import urllib.parse

import pytest

from farebox.sources import paged
from tests.conftest import assert_same_rows


class MadeUpService:
    """A made-up service: 7 wide records for operator 1 and 3 terminal records, served by page."""

    WIDE = [{"Date": f"2020-01-0{i}T00:00:00.000", "subways_total_estimated_ridership": str(100 + i),
             "buses_total_estimated_ridersip": str(i) if i != 4 else None, "extra": "x"} for i in range(1, 8)]
    TERMINAL = ["Date, Whitehall Terminal,StGeorge Terminal", "2020-01-01T00:00:00.000,5,6",
                "2020-01-02T00:00:00.000,,7", "2020-01-02T12:00:00.000,1,1"]

    def __call__(self, url):
        base, _, query = url.partition("?")
        q = dict(urllib.parse.parse_qsl(query))
        terminal = "-terminal" in base
        n = 3 if terminal else len(self.WIDE)
        if "$select" in q:
            return json.dumps([{"count": str(n)}])
        assert q["$order"] == ":id"
        lo, k = int(q["$offset"]), int(q["$limit"])
        if terminal:
            return "\n".join([self.TERMINAL[0], *self.TERMINAL[1 + lo: 1 + lo + k]]) + "\n"
        return json.dumps([{kk: v for kk, v in r.items() if v is not None} for r in self.WIDE[lo: lo + k]])


class ShortPages(MadeUpService):
    """A made-up service that sends two records a page at most, whatever was asked for."""

    def __call__(self, url):
        return super().__call__(url.replace("limit=3", "limit=2"))


class LostRecords(MadeUpService):
    """A made-up service that counts seven records but has five."""

    WIDE = MadeUpService.WIDE[:5]

    def __call__(self, url):
        return super().__call__(url).replace('"count": "5"', '"count": "7"')


def endpoints(spark):
    operators = spark.createDataFrame([(1, "https://feeds.invalid/resource/ab-cd"), (2, None)],
                                      "operator_id bigint, feed_url string")
    services = spark.createDataFrame([(1, "https://feeds.invalid/resource/ef-terminal.csv"), (3, None)],
                                     "operator_id bigint, terminal_feed_url string")
    return paged.feed_endpoints(operators, services)


@pytest.mark.parametrize("service", [MadeUpService(), ShortPages()], ids=["full pages", "short pages"])
def test_every_page_lands_with_its_position(spark, service):
    out = paged.fetch_feed_pages(endpoints(spark), page_size=3, fetcher=service)
    got = [(r.feed, r.position, r.date, r.subways_total_estimated_ridership, r.buses_total_estimated_ridersip,
            r.whitehall_terminal, r.stgeorge_terminal, r.transport_type) for r in out.collect()]
    wide = [("wide", i, f"2020-01-0{i}T00:00:00.000", str(100 + i), str(i) if i != 4 else None, None, None, None)
            for i in range(1, 8)]
    terminal = [("terminal", 1, "2020-01-01T00:00:00.000", None, None, "5", "6", "ferry"),
                ("terminal", 2, "2020-01-02T00:00:00.000", None, None, None, "7", "ferry"),
                ("terminal", 3, "2020-01-02T12:00:00.000", None, None, "1", "1", "ferry")]
    assert_same_rows(got, wide + terminal)


def test_resource_addresses():
    assert paged.resource_url("https://h.invalid/api/views/ab-cd?x=1", "json") == "https://h.invalid/resource/ab-cd.json"
    assert paged.resource_url("https://h.invalid/resource/ab-cd.csv", "json") == "https://h.invalid/resource/ab-cd.json"
    assert "%24order=%3Aid" in paged.page_url("https://h.invalid/resource/ab-cd.json", 0, 10)


def test_colliding_field_names_fail():
    with pytest.raises(ValueError):
        paged.parse_records("Date,date \n1,2\n", "csv")


def test_missing_records_fail(spark):
    with pytest.raises(Exception, match="sent 0 records"):
        paged.fetch_feed_pages(endpoints(spark), page_size=3, fetcher=LostRecords()).collect()


def test_many_pages_share_tasks(spark, monkeypatch):
    monkeypatch.setattr(paged, "MOST_TASKS", 2)
    out = paged.fetch_feed_pages(endpoints(spark), page_size=1, fetcher=MadeUpService(), pages_per_task=1)
    assert out.rdd.getNumPartitions() == 2
    assert sorted((r.feed, r.position) for r in out.collect()) == [("terminal", i) for i in (1, 2, 3)] + [("wide", i) for i in range(1, 8)]
