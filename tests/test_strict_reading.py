"""Feed text that is nearly a number, a date or a record."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.functions.dates import parse_feed_timestamp
from farebox.functions.numbers import round_half_up, to_number_lenient, to_number_strict
from farebox.sources import feeds
from farebox.sources.materialized import input_signature

NOT_NUMBERS = ["NaN", "Infinity", "-Infinity", "12d", "12f", "0x1p3", "1,000", "", "n/a", "1e400", "-1e400"]


def test_lenient_counts(spark):
    rows = spark.createDataFrame([(x,) for x in [*NOT_NUMBERS, None, "12", " 7.0 ", "-3", "1e12", ".5"]], "s string")
    found = [x[0] for x in rows.select(to_number_lenient("s")).collect()]
    assert found == [None] * (len(NOT_NUMBERS) + 1) + [12.0, 7.0, -3.0, 1e12, 0.5]


@pytest.mark.parametrize("text", NOT_NUMBERS)
def test_strict_counts_fail(spark, text):
    with pytest.raises(Exception, match="is not a number"):
        spark.createDataFrame([(text,)], "s string").select(to_number_strict("s")).collect()


def test_counts_too_large_for_the_table(spark):
    rows = spark.createDataFrame([(1e12,), (2.345,)], "n double")
    assert [x[0] for x in rows.select(round_half_up("n", strict=False)).collect()] == [None, Decimal("2.35")]
    with pytest.raises(Exception):
        rows.select(round_half_up("n")).collect()


def test_dates_do_not_depend_on_the_session_zone(spark):
    rows = spark.createDataFrame([("2024-03-10T02:30:00.000",), ("2024-03-10",), ("10.3.2024",)], "s string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [x[0] for x in rows.select(parse_feed_timestamp("s", strict=False).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == ["2024-03-10 02:30:00", "2024-03-10 00:00:00", None]


def test_colliding_csv_headers_fail(spark, scratch):
    spark.range(1).select(F.lit("Date,date,_pos,operator_id,fetched_at\n1,2,3,4,5")).coalesce(1).write.text(f"{scratch}/csv")
    with pytest.raises(ValueError, match="both normalize"):
        feeds.read_terminal_csv(spark, f"{scratch}/csv")


def test_broken_json_lines_fail(spark, scratch):
    # The second line is cut off on purpose.
    spark.createDataFrame([('{"_pos": 1, " Date\\t": "2020-01-01"}',), ('{"_pos": 2, "da',)], "s string").write.text(f"{scratch}/json")
    with pytest.raises(Exception):
        feeds.read_wide_json(spark, f"{scratch}/json").collect()


def test_signature_follows_the_files(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/a")
    first = input_signature(spark, [f"{scratch}/a"], "1")
    assert first == input_signature(spark, [f"{scratch}/a"], "1") != input_signature(spark, [f"{scratch}/a"], "2")
    spark.range(3).write.mode("append").parquet(f"{scratch}/a")
    assert first != input_signature(spark, [f"{scratch}/a"], "1")


def test_corrected_mode_leaves_the_yearly_rollup(spark, scratch):
    from farebox.streaming.stations import ENTRY_SCHEMA, StationDayStream

    day, sent = dt.date(2023, 5, 1), dt.datetime(2023, 5, 2)
    values = {"station_id": 1, "operator_id": 1, "date": day, "ridership": 10.0}
    job = StationDayStream(spark, scratch, keep="latest", totals=True)
    for batch, mode in enumerate(["bus", "ferry"]):
        row = values | {"record_id": batch, "transport_type": mode, "reported_at": sent + dt.timedelta(days=batch)}
        job.process_batch(spark.createDataFrame([tuple(row[x] for x in ENTRY_SCHEMA.fieldNames())], ENTRY_SCHEMA), batch)
    assert [x.transport_type for x in job.daily_totals().collect()] == ["ferry"]
