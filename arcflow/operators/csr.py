"""Compressed sparse row (CSR) decoding, validation and encoding.

A CSR graph is two tables.  Offsets ``(graph_id, pos, ptr)`` hold one row per vertex
plus a sentinel: vertex ``v`` owns arc positions ``ptr(v) <= i < ptr(v+1)``.  Targets
``(graph_id, pos, target)`` hold one row per arc position.  Spark has no row order,
so positions are explicit columns throughout.

Two Spark plans matter here:

* Pairing an offset with the next one would naturally be ``lead() OVER (ORDER BY
  pos)``, which moves a whole graph into one task.  Instead each offset row is emitted
  twice (as the start of its own slice and the end of the previous one) and the pairs
  meet in one hash aggregation keyed by ``(graph_id, vertex)``.
* Giving each target to the slice holding it is an inequality join, which Catalyst
  can only run as a nested loop.  It becomes an equi-join on fixed-width position
  buckets: a slice is exploded into the buckets it overlaps and a target joins the
  slices of its bucket, then the two bounds filter.  A hub's long slice is spread
  over many buckets, and slices longer than ``COARSE_WIDTH`` are first cut into
  coarse chunks that are redistributed before the fine explode, so no single task
  generates a hub's buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcflow.session import spread

# Width of the position buckets of the range join; a bucket holds this many arcs.
BUCKET_WIDTH = 64
# Slices longer than this are exploded in two steps with a redistribution between.
COARSE_WIDTH = 1 << 16

# Raise this when a rule changes: stored lists of sound graphs are then made anew.
VALIDATION_VERSION = 1

SOUND = "sound"


def _div(col: str, width: int) -> F.Column:
    return F.expr(f"({col}) div {int(width)}")


def vertex_slices(offsets: DataFrame) -> DataFrame:
    """Pair each offset with the next: (graph_id, src, start_idx, stop_idx, arcs).

    Identical repeated offset rows count once.  An offset without a row at
    ``pos + 1`` (the sentinel, or a gap) gives no slice.  Slices are reported as
    stored, decreasing ones included; ``arcs`` is ``max(stop - start, 0)``.
    """
    starts = offsets.select(
        "graph_id",
        F.col("pos").alias("src"),
        F.col("ptr").alias("start_idx"),
        F.lit(None).cast("long").alias("stop_idx"),
    )
    stops = offsets.select(
        "graph_id",
        (F.col("pos") - 1).alias("src"),
        F.lit(None).cast("long").alias("start_idx"),
        F.col("ptr").alias("stop_idx"),
    )
    return (
        starts.unionByName(stops)
        .repartition("graph_id", "src")
        .groupBy("graph_id", "src")
        .agg(F.max("start_idx").alias("start_idx"), F.max("stop_idx").alias("stop_idx"))
        .where(F.col("start_idx").isNotNull() & F.col("stop_idx").isNotNull())
        .withColumn("arcs", F.greatest(F.col("stop_idx") - F.col("start_idx"), F.lit(0)))
    )


def offset_stats(offsets: DataFrame) -> DataFrame:
    """Per-graph facts about the offsets, computed in one position-level pass.

    Columns: graph_id, offset_rows (distinct rows), offset_positions (distinct pos),
    min_pos, max_pos, ptr_first (ptr at pos 0), ptr_last (ptr at the largest pos),
    decreasing (slices whose end is below their start).

    Per position only the smallest and largest ``ptr`` are kept: one distinct row
    when they are equal, two (at least) otherwise.  Copies share their values, so
    this counts distinct rows exactly whenever a position holds at most two
    different rows, and always tells whether every position holds exactly one.
    """
    starts = offsets.select("graph_id", F.col("pos").alias("p"), F.col("ptr").alias("here"),
                            F.lit(None).cast("long").alias("nxt"))
    stops = offsets.select("graph_id", (F.col("pos") - 1).alias("p"),
                           F.lit(None).cast("long").alias("here"), F.col("ptr").alias("nxt"))
    per_pos = (
        spread(starts.unionByName(stops), 2 * offsets.count(), "graph_id", "p")
        .groupBy("graph_id", "p")
        .agg(F.min("here").alias("lo"), F.max("here").alias("here"), F.max("nxt").alias("nxt"))
        .where(F.col("here").isNotNull())
        .withColumn("rows_here", F.when(F.col("lo") == F.col("here"), F.lit(1)).otherwise(F.lit(2)))
    )
    return per_pos.groupBy("graph_id").agg(
        F.sum("rows_here").alias("offset_rows"),
        F.count("*").alias("offset_positions"),
        F.min("p").alias("min_pos"),
        F.max("p").alias("max_pos"),
        F.max(F.when(F.col("p") == 0, F.col("here"))).alias("ptr_first"),
        F.max_by("here", "p").alias("ptr_last"),
        F.count_if(F.col("nxt") < F.col("here")).alias("decreasing"),
    )


def target_stats(targets: DataFrame) -> DataFrame:
    """Per-graph facts about the targets: distinct rows and positions, position range,
    null targets and target range, from one position-level pass (distinct rows per
    position counted as in :func:`offset_stats`, a null target being one more value)."""
    per_pos = spread(targets, targets.count(), "graph_id", "pos").groupBy("graph_id", "pos").agg(
        F.min("target").alias("tmin"),
        F.max("target").alias("tmax"),
        F.count_if(F.col("target").isNull()).alias("nulls"),
        F.count("*").alias("n"),
    )
    values = (F.when(F.col("tmax").isNull(), F.lit(0)).when(F.col("tmin") == F.col("tmax"), F.lit(1))
              .otherwise(F.lit(2)) + F.when(F.col("nulls") > 0, F.lit(1)).otherwise(F.lit(0)))
    return per_pos.groupBy("graph_id").agg(
        F.sum(values).alias("target_rows"),
        F.count("*").alias("target_positions"),
        F.min("pos").alias("min_tpos"),
        F.max("pos").alias("max_tpos"),
        F.count_if(F.col("nulls") > 0).alias("null_targets"),
        F.min("tmin").alias("min_target"),
        F.max("tmax").alias("max_target"),
    )


def validate(meta: DataFrame, offsets: DataFrame, targets: DataFrame) -> DataFrame:
    """Classify every graph found in any of the three tables as sound or not.

    ``meta`` must hold one row per graph (graph_id, n_nodes, n_edges).  The reason is
    the first broken rule, in this order: unlisted, no_offsets, offset_positions,
    offset_order, size_mismatch, target_positions, target_null, target_range.

    Columns: graph_id, sound, reason, n_nodes, n_edges, offset_rows, target_rows.
    """
    m = meta.select("graph_id", "n_nodes", "n_edges").withColumn("_listed", F.lit(True))
    o = offset_stats(offsets).withColumn("_has_offsets", F.lit(True))
    t = target_stats(targets)
    g = m.join(o, "graph_id", "full").join(t, "graph_id", "full")
    n, e = F.col("n_nodes"), F.col("n_edges")
    trows = F.coalesce(F.col("target_rows"), F.lit(0))
    tpos = F.coalesce(F.col("target_positions"), F.lit(0))
    reason = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(F.col("_has_offsets").isNull(), F.lit("no_offsets"))
        .when(
            ~((F.col("offset_rows") == n + 1) & (F.col("offset_positions") == n + 1)
              & (F.col("min_pos") == 0) & (F.col("max_pos") == n)),
            F.lit("offset_positions"),
        )
        .when((F.col("ptr_first") != 0) | (F.col("decreasing") > 0), F.lit("offset_order"))
        .when(F.col("ptr_last") != e, F.lit("size_mismatch"))
        .when(
            ~((trows == e) & (tpos == e)
              & ((e == 0) | ((F.col("min_tpos") == 0) & (F.col("max_tpos") == e - 1)))),
            F.lit("target_positions"),
        )
        .when(F.coalesce(F.col("null_targets"), F.lit(0)) > 0, F.lit("target_null"))
        .when((F.col("min_target") < 0) | (F.col("max_target") >= n), F.lit("target_range"))
    )
    return g.select(
        "graph_id",
        reason.isNull().alias(SOUND),
        reason.alias("reason"),
        n.alias("n_nodes"),
        e.alias("n_edges"),
        F.coalesce(F.col("offset_rows"), F.lit(0)).cast("long").alias("offset_rows"),
        trows.cast("long").alias("target_rows"),
    )


def _bucketed_targets(targets: DataFrame, width: int) -> DataFrame:
    """Targets hash-partitioned by (graph_id, bucket) with copies removed.

    The copy removal groups by a superset of the partitioning key, so it needs no
    shuffle of its own, and the range join reuses the same partitioning.
    """
    bucketed = targets.withColumn("bucket", _div("pos", width))
    return spread(bucketed, targets.count(), "graph_id", "bucket").dropDuplicates(["graph_id", "bucket", "pos"])


def _exploded_slices(slices: DataFrame, width: int, coarse: int) -> DataFrame:
    """One row per (slice, bucket it overlaps), for non-empty slices."""
    s = slices.where(F.col("stop_idx") > F.col("start_idx")).select(
        "graph_id", "src", "start_idx", "stop_idx"
    )
    length = F.col("stop_idx") - F.col("start_idx")
    short = s.where(length <= coarse).withColumn(
        "bucket", F.explode(F.sequence(_div("start_idx", width), _div("stop_idx - 1", width)))
    )
    chunks = (
        s.where(length > coarse)
        .withColumn("chunk", F.explode(F.sequence(_div("start_idx", coarse), _div("stop_idx - 1", coarse))))
        .repartition("graph_id", "src", "chunk")
    )
    long = (
        chunks.withColumn("lo", F.greatest(F.col("start_idx"), F.col("chunk") * coarse))
        .withColumn("hi", F.least(F.col("stop_idx"), (F.col("chunk") + 1) * coarse) - 1)
        .withColumn("bucket", F.explode(F.sequence(_div("lo", width), _div("hi", width))))
        .drop("chunk", "lo", "hi")
    )
    return short.unionByName(long)


def decode_arcs(
    slices: DataFrame,
    targets: DataFrame,
    width: int = BUCKET_WIDTH,
    coarse: int = COARSE_WIDTH,
) -> DataFrame:
    """Give each target row to the slice that holds its position.

    Returns one row per arc position: graph_id, src, dst, pos, slot (index of the arc
    within its source's slice) and out_degree (length of that slice).  Arcs form a
    bag; nothing is mirrored or removed.  Positions outside every slice give no row.
    """
    t = _bucketed_targets(targets, width)
    b = _exploded_slices(slices, width, coarse)
    joined = t.join(b, ["graph_id", "bucket"]).where(
        (F.col("pos") >= F.col("start_idx")) & (F.col("pos") < F.col("stop_idx"))
    )
    return joined.select(
        "graph_id",
        "src",
        F.col("target").alias("dst"),
        "pos",
        (F.col("pos") - F.col("start_idx")).alias("slot"),
        (F.col("stop_idx") - F.col("start_idx")).alias("out_degree"),
    )


def sweep_arcs(slices: DataFrame, targets: DataFrame, rows: int = 0, width: int = COARSE_WIDTH) -> DataFrame:
    """Give each target row to the slice that holds its position, for slices that don't overlap.

    Returns the columns of :func:`decode_arcs`.  Slices and targets are put in order of position,
    in ranges of ``width`` positions, and each target takes the last slice that began before it, so
    every arc is looked at once.  A slice that reaches into further ranges begins anew in each.
    Copies of a target row follow each other in that order, and only the first counts.  ``rows``,
    the number of targets as far as known, keeps the tasks small.
    """
    begun = slices.where("stop_idx > start_idx").select(
        "graph_id", "src", "start_idx", "stop_idx",
        F.explode(F.sequence(_div("start_idx", width), _div("stop_idx - 1", width))).alias("bucket"))
    begun = begun.select(
        "graph_id", "bucket", F.greatest("start_idx", F.col("bucket") * width).alias("pos"),
        F.struct("src", "start_idx", "stop_idx").alias("slice"), F.lit(None).cast("long").alias("target"))
    arrived = targets.select("graph_id", _div("pos", width).alias("bucket"), "pos",
                             F.lit(None).cast(begun.schema["slice"].dataType).alias("slice"), "target")
    order = Window.partitionBy("graph_id", "bucket").orderBy("pos", F.col("slice").isNull())
    is_arc = F.col("slice").isNull()
    before = F.lag(F.when(is_arc, F.col("pos"))).over(order)
    held = spread(begun.unionByName(arrived), rows, "graph_id", "bucket").select(
        "graph_id", "pos", "target", (is_arc & ~before.eqNullSafe(F.col("pos"))).alias("arc"),
        F.last("slice", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("slice"))
    return held.where("arc AND pos < slice.stop_idx").select(
        "graph_id", "slice.src", F.col("target").alias("dst"), "pos",
        F.expr("pos - slice.start_idx").alias("slot"), F.expr("slice.stop_idx - slice.start_idx").alias("out_degree"))


def vertex_range(sizes: DataFrame) -> DataFrame:
    """Vertex table of every graph: (graph_id, id) for id in 0..n_nodes-1.

    Generated per graph with ``sequence`` + ``explode``; a large graph is first cut
    into ranges of ``COARSE_WIDTH`` ids that are redistributed, so its ids are
    generated by many tasks.
    """
    g = sizes.where(F.col("n_nodes") > 0).select("graph_id", "n_nodes")
    chunks = g.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), _div("n_nodes - 1", COARSE_WIDTH)))
    ).repartition("graph_id", "chunk")
    lo = F.col("chunk") * COARSE_WIDTH
    hi = F.least(F.col("n_nodes"), lo + COARSE_WIDTH) - 1
    return chunks.select("graph_id", F.explode(F.sequence(lo, hi)).alias("id"))


def encode_csr(arcs: DataFrame, sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write arcs back as CSR: returns (targets, offsets).

    targets: (graph_id, pos, src, target), arcs numbered from 0 per graph in ascending
    (src, dst) order.  offsets: (graph_id, pos, ptr) for pos in 0..n_nodes with
    ptr(v) = number of arcs whose src is below v.

    Numbering is distributed: arcs are counted per (graph_id, src) (one aggregation,
    map-side combined), running totals of those counts give each source's first
    position, and only then does a window number arcs within one source.  The window
    is partitioned by (graph_id, src, share) where a hub's arcs are split into shares
    of ``COARSE_WIDTH`` by dst order, so no task numbers a hub alone.
    """
    return encode_pairs(arcs.groupBy("graph_id", "src", "dst").agg(F.count("*").alias("copies")), sizes)


def encode_pairs(pairs: DataFrame, sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As :func:`encode_csr`, from the copies of each pair: (graph_id, src, dst, copies).

    Both results read ``pairs`` several times, so it should be stored or persisted.
    """
    per_src = pairs.groupBy("graph_id", "src").agg(F.sum("copies").alias("deg"))
    verts = vertex_range(sizes)
    deg = verts.join(per_src.withColumnRenamed("src", "id"), ["graph_id", "id"], "left").fillna(0, ["deg"])
    # ptr(v) = arcs with src < v: a running sum over vertices, done per block of ids so
    # each graph's vertices spread over tasks; block totals are small and summed first.
    block = _div("id", COARSE_WIDTH)
    deg = deg.withColumn("block", block)
    block_tot = deg.groupBy("graph_id", "block").agg(F.sum("deg").alias("block_deg"))
    wb = Window.partitionBy("graph_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_base = block_tot.withColumn("base", F.coalesce(F.sum("block_deg").over(wb), F.lit(0)))
    wv = Window.partitionBy("graph_id", "block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    ptrs = (
        deg.join(block_base.select("graph_id", "block", "base"), ["graph_id", "block"])
        .withColumn("ptr", (F.col("base") + F.coalesce(F.sum("deg").over(wv), F.lit(0))).cast("long"))
        .select("graph_id", F.col("id").alias("pos"), "ptr", "deg")
    )
    sentinel = sizes.select(
        "graph_id", F.col("n_nodes").alias("pos"), F.lit(None).cast("long").alias("ptr_s")
    )
    total = per_src.groupBy("graph_id").agg(F.sum("deg").alias("m"))
    sentinel = sentinel.join(total, "graph_id", "left").select(
        "graph_id", "pos", F.coalesce(F.col("m"), F.lit(0)).cast("long").alias("ptr")
    )
    offsets = ptrs.select("graph_id", "pos", "ptr").unionByName(sentinel)
    # Number arcs within a source: position of a pair's first copy among the source's
    # arcs, by running sums over pairs in dst order.  A source's pairs are cut into
    # shares by dst range, so a hub's pairs are numbered by many small windows.
    ranked = pairs.withColumn("share", _div("dst", COARSE_WIDTH))
    share_tot = ranked.groupBy("graph_id", "src", "share").agg(F.sum("copies").alias("share_arcs"))
    ws = Window.partitionBy("graph_id", "src").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    share_base = share_tot.withColumn("sbase", F.coalesce(F.sum("share_arcs").over(ws), F.lit(0)))
    wp = Window.partitionBy("graph_id", "src", "share").orderBy("dst").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (
        ranked.join(share_base.select("graph_id", "src", "share", "sbase"), ["graph_id", "src", "share"])
        .withColumn("first", F.col("sbase") + F.coalesce(F.sum("copies").over(wp), F.lit(0)))
        .join(ptrs.select("graph_id", F.col("pos").alias("src"), F.col("ptr").alias("src_ptr")),
              ["graph_id", "src"])
    )
    targets = numbered.select(
        "graph_id",
        F.explode(F.sequence(F.col("src_ptr") + F.col("first"),
                             F.col("src_ptr") + F.col("first") + F.col("copies") - 1)).alias("pos"),
        "src",
        F.col("dst").alias("target"),
    )
    return targets, offsets
