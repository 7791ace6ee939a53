"""Landing both daily feeds continuously as they are fetched.

Both landed feeds are read as streams, given the landing schema and stacked
by name (as :func:`farebox.plans.feeds.union_feeds` does for tables), and
appended to one raw landing table by Spark's file sink, whose commit log
makes each record land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.feeds import union_feeds
from farebox.sources import feeds
from farebox.sources.following import FeedSource, endpoint_list
from farebox.sources.paged import DEFAULT_PAGE_SIZE


def read_feed_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    from farebox.streaming.stations import stream_source_path

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def landed_feeds_stream(wide_stream: DataFrame, terminal_stream: DataFrame) -> DataFrame:
    """The two raw feed streams landed and stacked, with ``feed`` telling the side."""
    return union_feeds(feeds.land_wide_feed(wide_stream), feeds.land_terminal_feed(terminal_stream))


def land_feeds_to(stream: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Append the landed records to the Parquet folder ``out`` (see :func:`farebox.streaming.stations.start`)."""
    from farebox.streaming.stations import start

    return start(stream.writeStream.format("parquet").option("path", out), checkpoint, every)


def follow_feed_services(endpoints: DataFrame, out: str, checkpoint: str, every: str | None = None,
                         source: type[FeedSource] = FeedSource, page_size: int = DEFAULT_PAGE_SIZE):
    """Land new records of paged feed services into the Parquet folder ``out``, each once.

    ``endpoints`` are those of :func:`farebox.sources.paged.feed_endpoints`.  The checkpoint
    remembers how many records of each feed have landed (see :func:`farebox.streaming.stations.start`).
    """
    from farebox.streaming.stations import start

    spark = endpoints.sparkSession
    spark.dataSource.register(source)
    stream = spark.readStream.format(source.name()).option("endpoints", endpoint_list(endpoints)).option("pageSize", page_size).load()
    return start(stream.writeStream.format("parquet").option("path", out), checkpoint, every)
