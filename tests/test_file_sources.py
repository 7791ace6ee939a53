"""File sources and sinks: JSON-lines and CSV feeds land exactly, CSV output reads back."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from farebox.operators import cleaning
from farebox.sources import feeds, tables
from tests.conftest import assert_same_rows

# Records made up for the test; field names use the upstream spellings and spacing.
WIDE_RECORDS = [
    {"_pos": 1, "operator_id": 7, "Date": "2020-01-01T00:00:00.000", "subways_total_estimated_ridership": "1000",
     "buses_total_estimated_ridersip": 400, "fetched_at": "2020-01-02T10:00:00Z", "remarks": "ignored"},
    {"_pos": 2, "operator_id": 7, " date ": "2020-01-02", "subways_total_estimated_ridership": "1001.0",
     "fetched_at": "2020-01-03T10:00:00Z"},
]


def test_wide_json_lands_every_record_as_text(spark, scratch):
    path = os.path.join(scratch, "wide.jsonl")
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(r) for r in WIDE_RECORDS) + "\n")
    got = feeds.read_wide_json(spark, path)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in feeds.WIDE_LANDED_SCHEMA]
    assert_same_rows(got.collect(), [
        (1, 7, "2020-01-01T00:00:00.000", "1000", "400", dt.datetime(2020, 1, 2, 10)),
        (2, 7, "2020-01-02", "1001.0", None, dt.datetime(2020, 1, 3, 10))])


def test_terminal_csv_lands_with_normalized_headers(spark, scratch):
    path = os.path.join(scratch, "terminal.csv")
    with open(path, "w") as f:
        f.write("_pos,operator_id,Date, Whitehall Terminal,StGeorge Terminal,fetched_at\n"
                "1,7,2020-01-01T00:00:00.000,30,,2020-01-02T10:00:00Z\n"
                "2,7,2020-01-01T12:00:00.000,junk,5,2020-01-02T11:00:00Z\n")
    got = feeds.read_terminal_csv(spark, path)
    assert [(f.name, f.dataType) for f in got.schema] == \
        [(f.name, f.dataType) for f in feeds.TERMINAL_LANDED_SCHEMA]
    assert_same_rows(got.collect(), [
        (1, 7, "2020-01-01T00:00:00.000", "30", None, "ferry", dt.datetime(2020, 1, 2, 10)),
        (2, 7, "2020-01-01T12:00:00.000", "junk", "5", "ferry", dt.datetime(2020, 1, 2, 11))])


def test_csv_written_reads_back_unchanged(spark, scratch):
    df = spark.createDataFrame([("2020-01-01", "subway", "1000.0"), ("2020-01-02", "bus", None)],
                               "date string, transport_type string, ridership string")
    out = os.path.join(scratch, "out_csv")
    tables.write_csv(df, out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == df.columns
    assert_same_rows(back.collect(), df.collect())


def test_rename_and_text_normalization(spark):
    df = spark.createDataFrame([(" Bus\t", 1)], "buses_total_estimated_ridersip string, n int")
    renamed = cleaning.rename_column(df, "buses_total_estimated_ridersip", "buses_total_estimated_ridership")
    assert renamed.columns == ["buses_total_estimated_ridership", "n"]
    assert cleaning.rename_column(df, "absent", "x").columns == df.columns
    assert cleaning.normalize_text_columns(df).collect()[0] == (" Bus\t".strip().lower(), 1)


def test_json_arrays_and_quoted_csv_fields(spark, scratch):
    os.mkdir(f"{scratch}/wide")
    for i, record in enumerate(WIDE_RECORDS):
        with open(f"{scratch}/wide/{i}.json", "w") as f:
            json.dump([record], f, indent=1)
    assert [x._pos for x in feeds.read_wide_json(spark, f"{scratch}/wide", arrays=True).orderBy("_pos").collect()] == [1, 2]
    with open(f"{scratch}/terminal.csv", "w") as f:
        f.write('note,_pos,operator_id,date,whitehall_terminal,stgeorge_terminal,fetched_at\n'
                '"a, ""b""\nc",1,7,2020-01-01,30,5,2020-01-02T10:00:00Z\n')
    assert [x.whitehall_terminal for x in feeds.read_terminal_csv(spark, f"{scratch}/terminal.csv").collect()] == ["30"]


@pytest.mark.parametrize("text", ['[{"date": "2020-01-01"}, {"da', "", '{"date": "2020-01-01"}'])
def test_broken_json_files_fail(spark, scratch, text):
    with open(f"{scratch}/wide.json", "w") as f:
        f.write(text or " ")
    with pytest.raises(Exception):
        feeds.read_wide_json(spark, f"{scratch}/wide.json", arrays=True).collect()


def test_short_csv_lines_fail(spark, scratch):
    with open(f"{scratch}/terminal.csv", "w") as f:
        f.write("_pos,operator_id,date,whitehall_terminal,stgeorge_terminal,fetched_at\n1,7,2020-01-01,30\n")
    with pytest.raises(Exception):
        feeds.read_terminal_csv(spark, f"{scratch}/terminal.csv").collect()
