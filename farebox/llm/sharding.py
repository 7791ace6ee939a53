"""Shards of equal row counts along a Hilbert curve through several metadata columns.

Each column is cut into ``2**bits`` levels at its own quantiles, the levels of a
row name a cell of a grid, and the cells are walked in Hilbert order.  Equal
runs of that walk become the shards, so the rows of a shard lie close together
in every column and a reader can skip files by the minimum and maximum of any
of them.

Rows are numbered without a global sort: cells (at most ``2**(bits*columns)``)
are counted, their starts summed up, and rows numbered only inside one part of
a cell.  A cell that holds a large share of the rows is spread over many parts.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from farebox.session import workspace

CELL_PARTS = 64


def _curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """For every (state, corner): the corner's place on the curve, and the next state.

    A state is the corner where the curve enters a cube and the axis it leaves by.
    """
    corners, mask = 1 << dims, (1 << dims) - 1
    gray = [i ^ (i >> 1) for i in range(corners)]

    def turn(bits: int, by: int) -> int:
        by %= dims
        return ((bits << by) | (bits >> (dims - by))) & mask

    def axis(place: int) -> int:
        odd = place if place % 2 else place - 1
        return 0 if place == 0 else ((odd ^ (odd + 1)).bit_length() - 1) % dims

    places, following = [], []
    for enter in range(corners):
        for leave in range(dims):
            for corner in range(corners):
                place = gray.index(turn(corner ^ enter, -(leave + 1)))
                entry = 0 if place == 0 else gray[2 * ((place - 1) // 2)]
                places.append(place)
                next_enter = enter ^ turn(entry, leave + 1)
                following.append(next_enter * dims + (leave + axis(place) + 1) % dims)
    return places, following


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """The place of a grid cell on the Hilbert curve; ``levels`` are integers below ``2**bits``."""
    dims = len(levels)
    places, following = (F.array(*map(F.lit, steps)) for steps in _curve_steps(dims))
    corners = F.array(
        *[
            reduce(add, [F.shiftright(level, bit).bitwiseAND(F.lit(1)) * (1 << k) for k, level in enumerate(levels)])
            for bit in reversed(range(bits))
        ]
    )

    def step(at: Column, corner: Column) -> Column:
        key = (at["state"] * (1 << dims) + corner + 1).cast("int")
        return F.struct(
            (at["place"] * (1 << dims) + F.element_at(places, key)).cast("long").alias("place"),
            F.element_at(following, key).cast("int").alias("state"),
        )

    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).cast("int").alias("state"))
    return F.aggregate(corners, start, step, lambda at: at["place"])


def _with_levels(rows: DataFrame, by: list[str], bits: int) -> tuple[DataFrame, list[str]]:
    """Cut each column at its quantiles; text compares by the bytes after what all values start with."""
    texts = [c for c in by if isinstance(rows.schema[c].dataType, StringType)]
    ends = rows.agg(F.lit(0), *[f(F.substring(c, 1, 200)) for c in texts for f in (F.min, F.max)]).first()[1:]
    codes = {c: F.col(c).cast("double") for c in by}
    for c, low, high in zip(texts, ends[::2], ends[1::2]):
        shared = len(commonprefix([low or "", high or ""]).encode())
        head = F.substring(F.encode(c, "UTF-8"), shared + 1, 6)
        codes[c] = F.conv(F.rpad(F.hex(head), 12, "0"), 16, 10).cast("double")
    coded = rows.withColumns({f"_code{i}": codes[c] for i, c in enumerate(by)})
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = coded.agg(*[F.percentile_approx(f"_code{i}", cuts, 2000) for i in range(len(by))]).first()
    levels = {
        f"_level{i}": reduce(add, [F.coalesce((F.col(f"_code{i}") > b).cast("int"), F.lit(0)) for b in sorted(set(found or []))], F.lit(0))
        for i, found in enumerate(bounds)
    }
    return coded.withColumns(levels), list(levels)


def shard_along_curve(rows: DataFrame, by: list[str], key: list[str], shards: int, bits: int = 5) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards-1) and ``slot`` (0 upwards without gaps in each shard).

    Shard sizes differ by one row at most.  ``by`` are the columns that shards
    should be narrow in; nulls go to the lowest level.  ``key`` orders rows
    within a cell; rows equal in it are interchangeable.  An empty table stays
    empty, and with fewer rows than shards each row gets a shard of its own.
    Columns of ``rows`` that are already named ``shard`` or ``slot`` are replaced.
    ``rows`` is read several times, so pass a table that is cheap to read.
    """
    leveled, levels = _with_levels(rows, by, bits)
    cell = hilbert_index([F.col(c) for c in levels], bits)
    part = F.pmod(F.xxhash64(*key), F.lit(CELL_PARTS)).cast("int")
    placed = leveled.select(*rows.columns, cell.alias("_cell"), part.alias("_part")).checkpoint()
    counts = placed.groupBy("_cell", "_part").agg(F.count("*").alias("_n"))
    cells = counts.groupBy("_cell").agg(F.sum("_n").alias("_n"))
    in_order = Window.orderBy("_cell")
    cells = cells.select(
        F.col("_cell").alias("_in"),
        (F.sum("_n").over(in_order) - F.col("_n")).alias("_first"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    in_cell = Window.partitionBy("_cell").orderBy("_part")
    starts = (
        counts.withColumn("_before", F.sum("_n").over(in_cell) - F.col("_n"))
        .join(cells, F.col("_cell") == F.col("_in"))
        .select("_cell", "_part", (F.col("_first") + F.col("_before")).alias("_start"), "_total")
    )
    in_part = Window.partitionBy("_cell", "_part").orderBy(*key)
    return (
        placed.withColumn("_row", F.row_number().over(in_part))
        .join(starts, ["_cell", "_part"])
        .withColumn("_place", F.col("_start") + F.col("_row") - 1)
        .withColumn("_shard", F.expr(f"(_place * {shards}) div _total").cast("int"))
        .withColumn("_slot", F.expr(f"_place - (_shard * _total + {shards - 1}) div {shards}"))
        .select(*(c for c in rows.columns if c not in ("shard", "slot")), F.col("_shard").alias("shard"), F.col("_slot").alias("slot"))
    )


def document_shards_job(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, with its size and checksum to verify the written files.

    ``size`` is the UTF-8 length of the text plus 8; a null text counts as empty.
    """
    workspace(spark)
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        "source",
        "lang",
    )
    sharded = shard_along_curve(
        documents.checkpoint(), ["source", "lang", "size"], ["doc_id", "text_crc32", "size", "source", "lang"], shards
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
