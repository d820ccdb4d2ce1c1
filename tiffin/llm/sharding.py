"""Put documents into shards of equal size while linked documents stay together.

Balanced label propagation: every linked document moves to the shard that most of its neighbours
are in, as long as that shard has room.  What does not fit looks for its neighbours in the shards
that are still open, until all linked documents have a place; documents without links then fill
what is left.  Links are values that documents share, so a value shared by a third of all rows
costs one count per shard, not a link per pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.session import materialize
from tiffin.sources.tables import read_table

SHARDS = 8
#: Ranges into which each shard's rows are dealt to be numbered in parallel.
LINK_RANGES, ROW_RANGES = 64, 64


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (row, link, shard) with ``place``: their number from 0 within their shard.

    Rows of one link come one after the other.  They are numbered in ranges by hash, a common
    link in 64 of them, and each range begins where the counts of the earlier ones end.
    """
    spread = (
        F.pmod(F.xxhash64("link"), F.lit(LINK_RANGES)) * ROW_RANGES
        + F.pmod(F.xxhash64("row"), F.lit(ROW_RANGES))
    )
    rows = rows.withColumn("range", spread)
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy("shard", "range").agg(F.count("*").alias("n")).select(
        "shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin")
    )
    within = Window.partitionBy("shard", "range").orderBy("link", "row")
    return (
        rows.withColumn("number", F.row_number().over(within))
        .join(F.broadcast(begins), ["shard", "range"])
        .withColumn("place", F.col("begin") + F.col("number") - 1)
        .drop("range", "number", "begin")
    )


def _by_shard(values: list[int]) -> Column:
    """The value of the row's shard."""
    return F.get(F.array(*(F.lit(v).cast("long") for v in values)), F.col("shard"))


def _cell() -> Column:
    """One of the parts into which the rows of each link are dealt."""
    return F.pmod(F.xxhash64("row"), F.lit(ROW_RANGES))


def _placed_together(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` (row, link) with the ``shard``, size ``n`` and ``fits`` of their group, the ``start`` of the group among
    those of its shard, and their own ``place``.

    Rows of one link come one after the other, groups that fit in no shard first, so that they are cut into
    few parts.  The other groups are numbered in ranges by hash.  Rows are numbered
    in cells of their group, so that a common link is spread over many tasks.
    """
    spread = F.pmod(F.xxhash64("link"), F.lit(LINK_RANGES))
    groups = groups.withColumn("range", F.when(F.col("fits"), spread).otherwise(-1))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = groups.groupBy("shard", "range").agg(F.sum("n").alias("size")).select(
        "shard", "range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begin")
    )
    earlier = Window.partitionBy("shard", "range").orderBy("link").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.join(F.broadcast(begins), ["shard", "range"]).select(
        "link", "shard", "n", "fits", (F.col("begin") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("start")
    )
    rows = rows.withColumn("cell", _cell())
    lower = Window.partitionBy("link").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("link", "cell").agg(F.count("*").alias("size")).select(
        "link", "cell", F.coalesce(F.sum("size").over(lower), F.lit(0)).alias("skipped")
    ).join(starts, "link")
    within = Window.partitionBy("link", "cell").orderBy("row")
    return rows.withColumn("number", F.row_number().over(within)).join(cells, ["link", "cell"]).select(
        "row", "link", "shard", "n", "fits", "start", (F.col("start") + F.col("skipped") + F.col("number") - 1).alias("place")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of ``docs`` (row, link): ``row``, ``link``, ``shard``, ``slot``.

    ``row`` is unique; rows with equal ``link`` are linked.  Counts of two shards differ by one at
    most; slots count from 0 without gaps.  An empty table gives no rows.

    Each round moves the linked rows that have no slot yet to the shard where most of their neighbours
    are, among those with room for all of them.  Groups stay whole unless they are larger than any room
    left.  These go first, while the others wait: they fill one shard and go on in another.
    """
    # Joined by link and cell, so that the rows of a common link meet its count in many tasks.
    docs = docs.select("row", "link", _cell().alias("cell"))
    linked = F.sum("n").over(Window.partitionBy("link")) > 1
    counts = docs.groupBy("link", "cell").agg(F.count("*").alias("n")).select("link", "cell", linked.alias("linked"))
    state = materialize(
        docs.join(counts, ["link", "cell"]).select(
            "row", "link", "linked",
            F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"),
            F.lit(None).cast("long").alias("slot"),
        )
    )
    total = state.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards

    while True:
        left = [r - f for r, f in zip(room, filled)]
        groups = state.where("linked").groupBy("link").agg(
            F.count_if(F.col("slot").isNull()).alias("n"),
            *(F.count_if(F.col("shard") == s).alias(f"near{s}") for s in range(shards)),
        ).where("n > 0")
        largest = groups.agg(F.max("n")).first()[0]
        if largest is None:
            break
        choices = [
            F.struct((F.col("n") <= left[s]).alias("fits"), F.col(f"near{s}").alias("near"),
                     F.xxhash64("link", F.lit(s)).alias("draw"), F.lit(s).alias("shard"))
            for s in range(shards) if left[s]
        ]
        best = choices[0] if len(choices) == 1 else F.greatest(*choices)
        target = groups.withColumn("best", best).select("link", "n", "best.fits", "best.shard")
        waiting = state.where(F.col("linked") & F.col("slot").isNull()).select("row", "link")
        moved = _placed_together(waiting, target)
        if largest > max(left):
            fits = ~F.col("fits") & (F.col("place") < _by_shard(left))
        else:
            fits = F.col("start") + F.col("n") <= _by_shard(left)
        moved = moved.select(
            "row", "link", F.lit(True).alias("linked"), "shard",
            F.when(fits, F.col("place") + _by_shard(filled)).alias("slot"),
        )
        state = materialize(state.where(~F.col("linked") | F.col("slot").isNotNull()).unionByName(moved))
        placed = state.where(F.col("linked") & F.col("slot").isNotNull()).groupBy("shard").count().collect()
        for shard, n in placed:
            filled[shard] = n

    ends = [sum(r - f for r, f in zip(room[: s + 1], filled)) for s in range(shards)]
    alone = _numbered(state.where(~F.col("linked")).withColumn("shard", F.lit(0)))
    shard = reduce(lambda a, b: a + b, [(F.col("place") >= e).cast("int") for e in ends[:-1]])
    offset = [filled[s] - (ends[s - 1] if s else 0) for s in range(shards)]
    alone = alone.withColumn("shard", shard).withColumn("slot", F.col("place") + _by_shard(offset))
    columns = ["row", "link", "shard", "slot"]
    return state.where("linked").select(columns).unionByName(alone.select(columns))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the ``documents`` table in one of 8 shards, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = materialize(read_table(spark, root, "documents").select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("link"),
    ))
    placed = shard_documents(docs.select("row", "link")).select("row", "shard", "slot")
    return docs.join(placed, "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
