"""Physical plans: pruning and pushdown reach the scan, no Python in the hot path; plus plan-level laws."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout

from farebox.operators import cleaning
from farebox.plans import dashboard, network, quality, stations
from farebox.sources import tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_year_filter_prunes_clean_table_folders(spark, tiny, scratch):
    written = stations.clean_station_entries_to(tables.station_entries(spark, tiny), scratch)
    clean = stations.read_clean_table(spark, written["clean"])
    picked = cleaning.filter_selection(clean, years=[2021], modes=["bus"])
    text = plan_text(picked)
    assert "PartitionFilters: [isnotnull(year" in text and "year#" in text and "= 2021" in text
    assert {r.year for r in picked.collect()} <= {2021}


def test_day_and_ridership_filters_reach_the_scan(spark, tiny):
    clean = stations.clean_station_entries(tables.station_entries(spark, tiny))
    text = plan_text(dashboard.yearly_by_mode(clean))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2020-01-01), LessThanOrEqual(date,2024-12-31)" in text
    assert "IsNotNull(ridership)" in text
    # Only the columns the question needs are read.
    assert "ReadSchema: struct<record_id:bigint,station_id:bigint,date:date,transport_type:string,ridership:double" \
           in text and "operator_id" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_in_the_dashboard_plans(spark, tiny):
    jobs = [dashboard.yearly_by_mode_job, dashboard.kpi_report_text_job, dashboard.browse_rows_job,
            dashboard.year_month_matrix_job, network.operator_kpis_job, quality.constraint_violations_job]
    for job in jobs:
        text = plan_text(job(spark, tiny))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_clean_rows_limit_before_the_shuffle(spark, tiny):
    """Only the filters limit the rows before the one shuffle: sorting there would spill the whole feed."""
    import re

    text = plan_text(stations.clean_station_entries(tables.station_entries(spark, tiny)))
    # Formatted plans number operators from the scan upwards, each with its arguments.
    nodes = re.findall(r"^\((\d+)\) (\w+)", text, re.M)
    found = {op: [int(n) for n, x in nodes if x == op] for op in ("Filter", "Exchange", "Sort", "WindowGroupLimit")}
    assert len(found["Exchange"]) == 1 and len(found["Sort"]) == 1 and not found["WindowGroupLimit"]
    assert min(found["Filter"]) < found["Exchange"][0] < found["Sort"][0]


def test_results_survive_repartitioning(spark, tiny):
    rows = stations.clean_rows(spark, tiny)
    a = sorted(dashboard.yearly_by_mode(rows).collect())
    b = sorted(dashboard.yearly_by_mode(tables.station_entries(spark, tiny).repartition(13)
                                        .transform(stations.clean_station_entries)).collect())
    assert [(r.year, r.transport_type) for r in a] == [(r.year, r.transport_type) for r in b]
    assert all(math.isclose(x.total_ridership, y.total_ridership, rel_tol=1e-12) for x, y in zip(a, b))


def test_shares_add_up_to_one_hundred(spark, tiny):
    shares = [r.percent for r in dashboard.mode_share_job(spark, tiny).collect()]
    assert math.isclose(sum(shares), 100.0, rel_tol=1e-9)
    per_op = {}
    for r in network.operator_mode_share_job(spark, tiny).collect():
        per_op[r.operator_id] = per_op.get(r.operator_id, 0.0) + r.percent
    assert all(math.isclose(v, 100.0, rel_tol=1e-9) for v in per_op.values())


def test_questions_read_the_materialized_clean_table_with_year_pruning(spark, tiny):
    rows = cleaning.filter_selection(stations.clean_rows(spark, tiny), years=[2023], modes=None)
    text = plan_text(rows)
    assert "clean-station-days" in text and "PartitionFilters: [isnotnull(year" in text
    assert "Window" not in text


def test_materialized_table_is_reused_until_the_input_changes(spark, tiny, scratch):

    from farebox.sources.materialized import materialized

    src = f"{scratch}/feed"
    spark.read.parquet(f"{tiny}/station_entries.parquet").limit(100).write.parquet(f"{src}/a")
    calls = []

    def build():
        calls.append(1)
        return spark.read.option("recursiveFileLookup", True).parquet(src)

    first = materialized(spark, "probe", [src], "v1", build)
    again = materialized(spark, "probe", [src], "v1", build)
    assert first == again and len(calls) == 1
    spark.read.parquet(f"{tiny}/station_entries.parquet").limit(5).write.parquet(f"{src}/b")
    changed = materialized(spark, "probe", [src], "v1", build)
    assert changed != first and len(calls) == 2
    assert spark.read.parquet(changed).count() == 105
    assert materialized(spark, "probe", [src], "v2", build) not in (first, changed)


def test_clean_rows_come_in_the_order_of_their_folders(spark, tiny):
    text = plan_text(stations.clean_station_entries(tables.station_entries(spark, tiny)))
    assert text.split(") Sort\n")[1].split("Arguments: [")[1].startswith("year#")
