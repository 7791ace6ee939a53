"""Loading conformed feed rows into the stored daily and yearly tables.

Incoming rows are the conformed feed rows after first-landed-wins per key
(operator, day, mode), with ridership rounded half up to two places.  A
load compares their fingerprint and row count with the stored table's and
decides:

* ``full`` when nothing is stored, or when the input changed without
  growing: the daily table becomes exactly the incoming rows;
* ``skip`` when incoming and stored rows are the same: nothing is written;
* ``incremental`` when the input grew: incoming rows whose key is not
  stored are added, stored rows stay as they are (a corrected value waits
  for the next full load).

Incremental loads compare keys, not row positions, so a new day for every
mode is added in full.  After the daily table, the yearly rollup is
recomputed and upserted, unseen modes are added to the mode dimension, and
the ledger row is appended last.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.fingerprint import fingerprint, row_hash
from farebox.functions.numbers import round_half_up
from farebox.plans import feeds as feed_plans
from farebox.plans.feeds import DAILY_KEY
from farebox.plans.stations import CLEAN_ROWS_SQL, clean_rows
from farebox.plans.warehouse import DAILY_SCHEMA, TYPES_SCHEMA, YEARLY_SCHEMA, Warehouse
from farebox.session import new_run_folder
from farebox.sources import tables

DAILY_COLUMNS = ("operator_id", "date", "transport_type", "ridership", "year")
YEARLY_KEY = ("operator_id", "year", "transport_type")
# How many times as large as the newer folders together an older one may be to be rewritten with them.
GATHER_UP_TO = 4


def incoming_daily(conformed: DataFrame, strict: bool = True) -> DataFrame:
    """First-landed row per key, rounded for storage; rows with a null key part are rejected.

    Keeps ``_pos`` of the winner.  A count too large for the table fails the job, or
    is stored as null unless ``strict``.
    """
    keyed = conformed.filter(F.col("operator_id").isNotNull() & F.col("date").isNotNull() &
                             F.col("transport_type").isNotNull())
    wins = feed_plans.first_wins(keyed)
    return wins.select("operator_id", "date", "transport_type",
                       round_half_up("ridership", strict=strict).alias("ridership"), F.year("date").alias("year"), "_pos")


def table_fingerprint(daily: DataFrame, table_name: str = "daily_ridership") -> DataFrame:
    """One row: ``table_name``, ``row_count`` and the order-insensitive ``fingerprint``."""
    fp = fingerprint(daily.select(*DAILY_COLUMNS), DAILY_COLUMNS)
    return fp.select(F.lit(table_name).alias("table_name"), "row_count", "fingerprint")


def new_keys(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming rows whose key is not stored (an anti join on the daily key)."""
    return incoming.join(stored.select(*DAILY_KEY), list(DAILY_KEY), "left_anti")


def decide(incoming_fp: dict, stored_fp: dict) -> str:
    """The load decision from two ``{row_count, fingerprint}`` records."""
    if not stored_fp or not stored_fp["row_count"]:
        return "full"
    if incoming_fp["row_count"] == stored_fp["row_count"] and incoming_fp["fingerprint"] == stored_fp["fingerprint"]:
        return "skip"
    if incoming_fp["row_count"] > stored_fp["row_count"]:
        return "incremental"
    return "full"


def decision_column(inc_rows, inc_fp, st_rows, st_fp):
    """The load decision as a column, for one comparison per row of a table."""
    return (F.when(F.coalesce(st_rows, F.lit(0)) == 0, F.lit("full"))
             .when((inc_rows == st_rows) & (inc_fp == st_fp), F.lit("skip"))
             .when(inc_rows > st_rows, F.lit("incremental"))
             .otherwise(F.lit("full")))


def compare_with_stored(incoming: DataFrame, stored: DataFrame, group_cols=()) -> DataFrame:
    """Row counts, fingerprints and new keys of ``incoming`` against ``stored``, in one pass.

    Both sides hold one row per daily key, so one full outer join on the key
    gives every figure a decision needs: ``incoming_rows``, ``_fi``,
    ``stored_rows``, ``_fs`` and ``_new`` (incoming keys not stored), per
    ``group_cols`` when given.
    """
    key = list(DAILY_KEY)
    inc = incoming.select(*key, row_hash(DAILY_COLUMNS).alias("_hi"))
    st = stored.select(*key, row_hash(DAILY_COLUMNS).alias("_hs"))
    both = inc.join(st, key, "full")
    zero = F.lit(0).cast("decimal(38,0)")
    aggs = [F.count("_hi").alias("incoming_rows"), F.coalesce(F.sum("_hi"), zero).cast("decimal(38,0)").alias("_fi"),
            F.count("_hs").alias("stored_rows"), F.coalesce(F.sum("_hs"), zero).cast("decimal(38,0)").alias("_fs"),
            F.count(F.when(F.col("_hi").isNotNull() & F.col("_hs").isNull(), 1)).alias("_new")]
    return both.groupBy(*group_cols).agg(*aggs) if group_cols else both.agg(*aggs)


def _with_decision(cmp: DataFrame, *lead) -> DataFrame:
    d = decision_column(F.col("incoming_rows"), F.col("_fi"), F.col("stored_rows"), F.col("_fs"))
    out = cmp.withColumn("decision", d)
    rows_to_add = (F.when(F.col("decision") == "skip", F.lit(0).cast("long"))
                    .when(F.col("decision") == "full", F.col("incoming_rows"))
                    .otherwise(F.col("_new")))
    return out.select(*lead, "decision", "incoming_rows", "stored_rows", rows_to_add.alias("rows_to_add"))


def load_decision(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """One row: decision, incoming_rows, stored_rows and rows_to_add."""
    return _with_decision(compare_with_stored(incoming, stored))


def operator_load_decisions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """The load decision per operator, so unchanged operators are left alone."""
    return _with_decision(compare_with_stored(incoming, stored, ["operator_id"]), "operator_id")


def insert_if_absent(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows unchanged, plus incoming rows whose key is not stored."""
    return stored.select(*DAILY_COLUMNS).unionByName(new_keys(incoming, stored).select(*DAILY_COLUMNS))


def yearly_totals(daily: DataFrame) -> DataFrame:
    """Sums of ridership per (operator, year, mode); nulls are skipped, all-null groups total null."""
    return (daily.groupBy(*YEARLY_KEY)
                 .agg(F.sum("ridership").cast("decimal(15,2)").alias("total_ridership")))


def upsert_totals(new: DataFrame, old: DataFrame, key=YEARLY_KEY) -> DataFrame:
    """Groups found in ``new`` take the new total; groups only in ``old`` keep theirs."""
    k = list(key)
    return new.unionByName(old.join(new.select(*k), k, "left_anti"))


def upsert_modes(types: DataFrame, modes: DataFrame) -> DataFrame:
    """The mode dimension plus every unseen mode, with ids counted on from the largest id.

    New ids follow the alphabetical order of the new names.  The new names
    are distinct mode names, a handful of rows, ranked in one window.
    """
    unseen = (modes.select(F.col("transport_type")).filter(F.col("transport_type").isNotNull()).distinct()
                   .join(types.select("transport_type"), "transport_type", "left_anti"))
    top = types.select(F.coalesce(F.max("transport_type_id"), F.lit(0))).scalar()
    ranked = unseen.withColumn("transport_type_id",
                               (top + F.row_number().over(Window.orderBy("transport_type"))).cast("int"))
    return types.select("transport_type_id", "transport_type").unionByName(
        ranked.select("transport_type_id", "transport_type"))


# ---------------------------------------------------------------- load jobs on a warehouse

def take_over(wh: Warehouse, daily_path: str, types: DataFrame, label: str = "import") -> dict:
    """Make the Parquet table at ``daily_path`` and ``types`` the warehouse's first version.

    The table stays where it is and isn't written to; the ledger names its folder.
    """
    stored = wh.spark.read.schema(DAILY_SCHEMA).parquet(daily_path)
    yearly_folder = wh.write_small(yearly_totals(stored), "yearly", YEARLY_SCHEMA)
    types_folder = wh.write_small(types, "transport_types", TYPES_SCHEMA)
    fp = table_fingerprint(stored).first()
    return wh.commit(decision=label, fingerprint=fp["fingerprint"], row_count=fp["row_count"],
                     daily_folders=[daily_path], yearly_folder=yearly_folder, types_folder=types_folder,
                     rows_added=fp["row_count"], label=label, **_counts(wh, yearly_folder, types_folder))


def _counts(wh: Warehouse, yearly_folder: str, types_folder: str) -> dict:
    return {"yearly_count": wh.spark.read.schema(YEARLY_SCHEMA).parquet(yearly_folder).count(),
            "types_count": wh.spark.read.schema(TYPES_SCHEMA).parquet(types_folder).count()}


def load_daily(wh: Warehouse, incoming: DataFrame, modes: DataFrame | None = None, label: str | None = None,
               force: str | None = None) -> dict:
    """Run one load of ``incoming`` (rows of :func:`incoming_daily`) into the warehouse.

    A load of the same rows as the last one is skipped, even if the tables keep
    other values for some of their keys.  ``force='full'`` replaces the tables whatever the decision would be.
    Returns the ledger row written, or the current one when the load is
    skipped.  Tables are written before the ledger row, so a failure part
    way leaves the previous version visible.
    """
    # The incoming rows feed both the fingerprint and the write; keep them for the load.
    incoming = incoming.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _load_daily(wh, incoming, modes, label, force)
    finally:
        incoming.unpersist()


def _load_daily(wh: Warehouse, incoming: DataFrame, modes: DataFrame | None, label: str | None,
                force: str | None) -> dict:
    state = wh.latest()
    stored = wh.daily(state)
    inc_fp = table_fingerprint(incoming).first().asDict()
    st_fp = {"row_count": state["row_count"], "fingerprint": state["fingerprint"]} if state else None
    repeated = state and (state["input_fingerprint"], state["input_rows"]) == (inc_fp["fingerprint"], inc_fp["row_count"])
    decision = force or ("skip" if repeated else decide(inc_fp, st_fp))
    if decision == "skip":
        return {**state, "decision": "skip", "incoming_rows": inc_fp["row_count"], "rows_added": 0, "skipped": True}
    if decision == "full":
        folders = [wh.write_daily(incoming)]
        added, fp, row_count = inc_fp["row_count"], inc_fp["fingerprint"], inc_fp["row_count"]
        yearly = yearly_totals(wh.spark.read.schema(DAILY_SCHEMA).parquet(folders[0]))
    else:
        # Work in proportion to the delta: fingerprints and sums are additive.
        delta_folder = wh.write_daily(new_keys(incoming, stored))
        delta = wh.spark.read.schema(DAILY_SCHEMA).parquet(delta_folder)
        delta_fp = table_fingerprint(delta).first()
        added = delta_fp["row_count"]
        fp = (state["fingerprint"] or 0) + delta_fp["fingerprint"]
        row_count = (state["row_count"] or 0) + added
        folders = gather_small(wh, [*state["daily_folders"], delta_folder])
        yearly = add_totals(wh.yearly(state), yearly_totals(delta))
    yearly_folder = wh.write_small(yearly, "yearly", YEARLY_SCHEMA)
    types = wh.transport_types(state)
    types_folder = wh.write_small(upsert_modes(types, modes if modes is not None else incoming), "transport_types",
                                  TYPES_SCHEMA)
    counts = _counts(wh, yearly_folder, types_folder)
    return wh.commit(decision=decision, fingerprint=fp, row_count=row_count,
                     incoming_rows=inc_fp["row_count"], rows_added=added, daily_folders=folders,
                     input_fingerprint=inc_fp["fingerprint"], input_rows=inc_fp["row_count"],
                     yearly_folder=yearly_folder, types_folder=types_folder, label=label, **counts)


def revised_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """The incoming values that ``stored`` lacks or has otherwise: change ('added' or 'revised'), old and new value."""
    old = stored.select(*DAILY_KEY, F.struct("ridership").alias("_old"))
    both = incoming.select(*DAILY_KEY, "ridership").join(old, list(DAILY_KEY), "left")
    changed = F.col("_old").isNull() | ~F.col("_old.ridership").eqNullSafe(F.col("ridership"))
    return both.filter(changed).select(
        *DAILY_KEY, F.when(F.col("_old").isNull(), "added").otherwise("revised").alias("change"),
        F.col("_old.ridership").alias("old_ridership"), F.col("ridership").alias("new_ridership"))


def merge_revisions(wh: Warehouse, incoming: DataFrame) -> DataFrame:
    """Let the stored daily table take over every value of ``incoming`` (the daily key and ridership); returns the change log.

    Stored keys that ``incoming`` lacks stay.  The new daily table, the yearly totals with
    those of the changed groups refreshed, and the log are written first; then one ledger
    row shows them to readers together.  The same input again changes nothing.
    """
    state = wh.latest()
    stored, log_folder = wh.daily(state), wh.new_folder("changes")
    tables.write_parquet(revised_rows(incoming, stored), log_folder)
    changes = wh.spark.read.parquet(log_folder)
    if changes.isEmpty():
        return changes
    new = changes.select(*DAILY_KEY, F.col("new_ridership").alias("ridership"), F.year("date").alias("year"))
    folder = wh.write_daily(stored.join(new.select(*DAILY_KEY), list(DAILY_KEY), "left_anti").unionByName(new))
    daily = wh.daily({"daily_folders": [folder]})
    groups = new.select(*YEARLY_KEY).distinct()
    yearly = upsert_totals(yearly_totals(daily.join(groups, list(YEARLY_KEY), "left_semi")), wh.yearly(state))
    yearly_folder = wh.write_small(yearly, "yearly", YEARLY_SCHEMA)
    types_folder = wh.write_small(upsert_modes(wh.transport_types(state), new), "transport_types", TYPES_SCHEMA)
    fp = table_fingerprint(daily).first()
    wh.commit(decision="revisions", fingerprint=fp["fingerprint"], row_count=fp["row_count"], daily_folders=[folder],
              yearly_folder=yearly_folder, types_folder=types_folder, rows_added=changes.filter("change = 'added'").count(),
              label="revisions", **_counts(wh, yearly_folder, types_folder))
    return changes


def add_totals(old: DataFrame, delta: DataFrame, key=YEARLY_KEY) -> DataFrame:
    """Yearly totals after adding rows whose sums per group are ``delta``.

    Groups in only one side keep that side's total; a group's total is null
    only when both sides are null (all its values null).
    """
    k = list(key)
    both = old.alias("o").join(delta.alias("d"), k, "full")
    o, d = F.col("o.total_ridership"), F.col("d.total_ridership")
    total = F.when(o.isNull() & d.isNull(), F.lit(None)).otherwise(
        F.coalesce(o, F.lit(0)) + F.coalesce(d, F.lit(0)))
    return both.select(*k, total.cast("decimal(15,2)").alias("total_ridership"))


def gather_small(wh: Warehouse, folders: list[str]) -> list[str]:
    """``folders`` (oldest first) after rewriting the newest into one if they have piled up.

    From the newest back, a folder joins as long as it isn't much larger than those
    newer together.  So there are few folders at any time, and a row is rewritten
    only a few times however many loads follow.  Old folders are left in place for
    those who read them; the caller's ledger row makes the new one visible.
    """
    sizes = [wh.spark.read.schema(DAILY_SCHEMA).parquet(x).count() for x in folders]
    start, newer = len(folders) - 1, sizes[-1]
    while start and sizes[start - 1] <= GATHER_UP_TO * newer:
        start -= 1
        newer += sizes[start]
    if len(folders) - start < 2:
        return folders
    return [*folders[:start], wh.write_daily(wh.daily({"daily_folders": folders[start:]}))]


def table_counts(wh: Warehouse, state: dict | None = None) -> DataFrame:
    """Row counts of the mode dimension, the daily table and the yearly table."""
    state = state if state is not None else wh.latest()
    rows = [("transport_types", int(state["types_count"])), ("daily_ridership", int(state["row_count"])),
            ("yearly_ridership", int(state["yearly_count"]))]
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint")


# ---------------------------------------------------------------- jobs over stored tables

def strict_incoming(spark: SparkSession, root: str) -> DataFrame:
    return incoming_daily(feed_plans.strict_rows(spark, root))


def lenient_incoming(spark: SparkSession, root: str) -> DataFrame:
    return incoming_daily(feed_plans.lenient_rows(spark, root), strict=False)


def stored_daily(spark: SparkSession, root: str) -> DataFrame:
    return tables.daily_ridership(spark, root)


def stored_warehouse(spark: SparkSession, root: str, purpose: str) -> Warehouse:
    """A new warehouse that starts from the stored daily table and mode dimension found under ``root``."""
    wh = Warehouse(spark, new_run_folder(spark, purpose))
    take_over(wh, tables.table_path(root, tables.DAILY_RIDERSHIP), tables.read_table(spark, root, tables.TRANSPORT_TYPES))
    return wh


def _station_modes(spark: SparkSession, root: str) -> DataFrame:
    return clean_rows(spark, root).select("transport_type")


def table_fingerprint_job(spark: SparkSession, root: str) -> DataFrame:
    return table_fingerprint(stored_daily(spark, root))


def load_decision_job(spark: SparkSession, root: str) -> DataFrame:
    return load_decision(strict_incoming(spark, root), stored_daily(spark, root))


def operator_load_decisions_job(spark: SparkSession, root: str) -> DataFrame:
    return operator_load_decisions(strict_incoming(spark, root), stored_daily(spark, root))


def incremental_delta_job(spark: SparkSession, root: str) -> DataFrame:
    """The strictly conformed rows an incremental load would add: keys not yet stored."""
    delta = new_keys(strict_incoming(spark, root), stored_daily(spark, root))
    return delta.select(*DAILY_COLUMNS, "_pos")


def insert_new_daily_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the strict feed rows whose key is not stored; returns the daily table after it."""
    wh = stored_warehouse(spark, root, "insert-new-daily")
    state = load_daily(wh, strict_incoming(spark, root), force="incremental", label="insert")
    return wh.daily(state)


def full_reload_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the daily table with the strict feed rows; returns the new daily table."""
    wh = stored_warehouse(spark, root, "full-reload")
    state = load_daily(wh, strict_incoming(spark, root), force="full", label="reload")
    return wh.daily(state)


def load_daily_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the strict feed rows against the stored table with change detection."""
    wh = stored_warehouse(spark, root, "load-daily")
    state = load_daily(wh, strict_incoming(spark, root), label="load")
    return wh.daily(state)


def table_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three tables after loading the strict feed rows."""
    wh = stored_warehouse(spark, root, "load-counts")
    state = load_daily(wh, strict_incoming(spark, root), label="load")
    return table_counts(wh, state)


def refresh_all_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the tables from the lenient feed rows, replacing what was stored."""
    wh = stored_warehouse(spark, root, "refresh")
    state = load_daily(wh, lenient_incoming(spark, root), force="full", label="refresh")
    return wh.daily(state)


def upsert_yearly_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Yearly totals of the strict feed rows upserted onto those of the stored table."""
    old = yearly_totals(stored_daily(spark, root))
    new = yearly_totals(strict_incoming(spark, root))
    out = new_run_folder(spark, "yearly-upsert")
    tables.write_parquet(upsert_totals(new, old), out)
    return spark.read.schema(YEARLY_SCHEMA).parquet(out)


def upsert_transport_types_job(spark: SparkSession, root: str) -> DataFrame:
    """The mode dimension plus unseen modes of the lenient feed rows and the clean station rows."""
    modes = feed_plans.lenient_rows(spark, root).select("transport_type").unionByName(_station_modes(spark, root))
    types = tables.read_table(spark, root, tables.TRANSPORT_TYPES)
    out = new_run_folder(spark, "transport-types")
    tables.write_parquet(upsert_modes(types, modes), out)
    return spark.read.schema(TYPES_SCHEMA).parquet(out)


def kpi_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The headline figures over the stored daily table (null ridership skipped)."""
    from farebox.plans.dashboard import kpi_figures
    return kpi_figures(stored_daily(spark, root), entity_col="operator_id")


# ---------------------------------------------------------------- DuckDB statements

_ROUND_SQL = "round(ridership::DECIMAL(38,8), 2)::DECIMAL(12,2)"
_HASH_SQL = """CAST(('0x' || substr(sha256(concat_ws('|', coalesce(CAST(operator_id AS VARCHAR), '\\N'),
    coalesce(strftime(date, '%Y-%m-%d'), '\\N'), coalesce(transport_type, '\\N'),
    coalesce(CAST(ridership AS VARCHAR), '\\N'), coalesce(CAST(year AS VARCHAR), '\\N'))), 1, 15)) AS UBIGINT)"""

INCOMING_SQL = feed_plans.STRICT_FIRST_WINS_SQL + f"""
, incoming AS (
  SELECT operator_id, date, transport_type, {_ROUND_SQL} AS ridership, year, _pos FROM first_wins
)
"""

TABLE_FINGERPRINT_SQL = f"""
SELECT 'daily_ridership' AS table_name, count(*)::BIGINT AS row_count,
       coalesce(sum({_HASH_SQL}), 0)::DECIMAL(38,0) AS fingerprint
FROM daily_ridership"""

INCREMENTAL_DELTA_SQL = INCOMING_SQL + """
SELECT * FROM incoming i WHERE NOT EXISTS (
  SELECT 1 FROM daily_ridership d
  WHERE d.operator_id = i.operator_id AND d.date = i.date AND d.transport_type = i.transport_type)"""

INSERT_NEW_DAILY_ROWS_SQL = INCOMING_SQL + """
SELECT operator_id, date, transport_type, ridership, year FROM daily_ridership
UNION ALL
SELECT operator_id, date, transport_type, ridership, year FROM incoming i WHERE NOT EXISTS (
  SELECT 1 FROM daily_ridership d
  WHERE d.operator_id = i.operator_id AND d.date = i.date AND d.transport_type = i.transport_type)"""

FULL_RELOAD_DAILY_SQL = INCOMING_SQL + """
SELECT operator_id, date, transport_type, ridership, year FROM incoming"""

_DECISION_SQL = INCOMING_SQL + f"""
, _fi AS (SELECT count(*) AS n, coalesce(sum({_HASH_SQL}), 0)::DECIMAL(38,0) AS fp FROM incoming),
_fs AS (SELECT count(*) AS n, coalesce(sum({_HASH_SQL}), 0)::DECIMAL(38,0) AS fp FROM daily_ridership),
_new AS (SELECT count(*) AS n FROM incoming i WHERE NOT EXISTS (
  SELECT 1 FROM daily_ridership d
  WHERE d.operator_id = i.operator_id AND d.date = i.date AND d.transport_type = i.transport_type)),
_decision AS (
  SELECT CASE WHEN _fs.n = 0 THEN 'full' WHEN _fi.n = _fs.n AND _fi.fp = _fs.fp THEN 'skip'
              WHEN _fi.n > _fs.n THEN 'incremental' ELSE 'full' END AS decision,
         _fi.n AS incoming_rows, _fs.n AS stored_rows, _new.n AS new_rows
  FROM _fi, _fs, _new
)
"""

LOAD_DECISION_SQL = _DECISION_SQL + """
SELECT decision, incoming_rows::BIGINT AS incoming_rows, stored_rows::BIGINT AS stored_rows,
       (CASE decision WHEN 'skip' THEN 0 WHEN 'full' THEN incoming_rows ELSE new_rows END)::BIGINT AS rows_to_add
FROM _decision"""

LOAD_DAILY_TABLES_SQL = _DECISION_SQL + """
SELECT operator_id, date, transport_type, ridership, year FROM daily_ridership
  WHERE (SELECT decision FROM _decision) IN ('skip', 'incremental')
UNION ALL
SELECT operator_id, date, transport_type, ridership, year FROM incoming i
  WHERE (SELECT decision FROM _decision) = 'full'
     OR ((SELECT decision FROM _decision) = 'incremental' AND NOT EXISTS (
       SELECT 1 FROM daily_ridership d
       WHERE d.operator_id = i.operator_id AND d.date = i.date AND d.transport_type = i.transport_type))"""

TABLE_ROW_COUNTS_SQL = _DECISION_SQL + """
, _after AS (
  SELECT operator_id, date, transport_type, ridership, year FROM daily_ridership
    WHERE (SELECT decision FROM _decision) IN ('skip', 'incremental')
  UNION ALL
  SELECT operator_id, date, transport_type, ridership, year FROM incoming i
    WHERE (SELECT decision FROM _decision) = 'full'
       OR ((SELECT decision FROM _decision) = 'incremental' AND NOT EXISTS (
         SELECT 1 FROM daily_ridership d
         WHERE d.operator_id = i.operator_id AND d.date = i.date AND d.transport_type = i.transport_type))
)
SELECT 'transport_types' AS table_name,
       ((SELECT count(*) FROM transport_types)
        + (SELECT count(DISTINCT transport_type) FROM incoming
           WHERE transport_type NOT IN (SELECT transport_type FROM transport_types)))::BIGINT AS row_count
UNION ALL SELECT 'daily_ridership', count(*)::BIGINT FROM _after
UNION ALL SELECT 'yearly_ridership', count(*)::BIGINT FROM (SELECT DISTINCT operator_id, year, transport_type FROM _after)"""

OPERATOR_LOAD_DECISIONS_SQL = INCOMING_SQL + f"""
, _fi AS (SELECT operator_id, count(*) AS n, sum({_HASH_SQL})::DECIMAL(38,0) AS fp FROM incoming GROUP BY 1),
_fs AS (SELECT operator_id, count(*) AS n, sum({_HASH_SQL})::DECIMAL(38,0) AS fp FROM daily_ridership GROUP BY 1),
_new AS (SELECT operator_id, count(*) AS n FROM incoming i WHERE NOT EXISTS (
  SELECT 1 FROM daily_ridership d
  WHERE d.operator_id = i.operator_id AND d.date = i.date AND d.transport_type = i.transport_type) GROUP BY 1),
_j AS (
  SELECT coalesce(_fi.operator_id, _fs.operator_id) AS operator_id, coalesce(_fi.n, 0) AS inc,
         coalesce(_fs.n, 0) AS st, _fi.fp AS fpi, _fs.fp AS fps, coalesce(_new.n, 0) AS new_rows
  FROM _fi FULL JOIN _fs ON _fi.operator_id = _fs.operator_id
  LEFT JOIN _new ON _new.operator_id = coalesce(_fi.operator_id, _fs.operator_id)
),
_d AS (
  SELECT *, CASE WHEN st = 0 THEN 'full' WHEN inc = st AND fpi = fps THEN 'skip'
                 WHEN inc > st THEN 'incremental' ELSE 'full' END AS decision FROM _j
)
SELECT operator_id, decision, inc::BIGINT AS incoming_rows, st::BIGINT AS stored_rows,
       (CASE decision WHEN 'skip' THEN 0 WHEN 'full' THEN inc ELSE new_rows END)::BIGINT AS rows_to_add
FROM _d"""

UPSERT_YEARLY_TOTALS_SQL = INCOMING_SQL + """
, _new AS (SELECT operator_id, year, transport_type, sum(ridership)::DECIMAL(15,2) AS total_ridership
           FROM incoming GROUP BY ALL),
_old AS (SELECT operator_id, year, transport_type, sum(ridership)::DECIMAL(15,2) AS total_ridership
         FROM daily_ridership GROUP BY ALL)
SELECT * FROM _new
UNION ALL
SELECT * FROM _old o WHERE NOT EXISTS (
  SELECT 1 FROM _new n WHERE n.operator_id = o.operator_id AND n.year = o.year
                         AND n.transport_type = o.transport_type)"""

REFRESH_ALL_TABLES_SQL = feed_plans.LENIENT_FIRST_WINS_SQL + f"""
SELECT operator_id, date, transport_type, {_ROUND_SQL} AS ridership, year FROM first_wins"""

KPI_SUMMARY_SQL = """
WITH _r AS (SELECT * FROM daily_ridership WHERE ridership IS NOT NULL)
SELECT coalesce((SELECT sum(ridership) FROM _r), 0)::DOUBLE AS total,
       coalesce((SELECT avg(t) FROM (SELECT sum(ridership) AS t FROM _r GROUP BY date)), 0)::DOUBLE AS avg_daily,
       p.date AS peak_date, p.transport_type AS peak_mode, p.operator_id AS peak_operator_id,
       p.ridership::DOUBLE AS peak_ridership,
       coalesce((SELECT transport_type FROM _r GROUP BY 1 ORDER BY sum(ridership) DESC, transport_type LIMIT 1),
                'N/A') AS top_mode,
       (SELECT count(*) FROM daily_ridership)::BIGINT AS rows
FROM (SELECT 1) LEFT JOIN (SELECT * FROM _r ORDER BY ridership DESC, date, transport_type, operator_id LIMIT 1) p
  ON TRUE"""

UPSERT_TRANSPORT_TYPES_SQL = CLEAN_ROWS_SQL + """
, _modes AS (
  SELECT transport_type FROM clean
  UNION SELECT transport_type FROM (""" + feed_plans.CONFORMED_LENIENT_SQL + """ SELECT transport_type FROM conformed)
),
_unseen AS (
  SELECT DISTINCT transport_type FROM _modes
  WHERE transport_type IS NOT NULL AND transport_type NOT IN (SELECT transport_type FROM transport_types)
)
SELECT transport_type_id, transport_type FROM transport_types
UNION ALL
SELECT ((SELECT coalesce(max(transport_type_id), 0) FROM transport_types)
        + row_number() OVER (ORDER BY transport_type))::INTEGER, transport_type FROM _unseen"""
