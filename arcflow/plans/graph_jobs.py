"""Graph jobs: catalog reads, CSR checks and export, vertex tables, degree statistics.

Every public function takes ``(spark, base_dir)``, reads the input tables from
``base_dir`` and returns a DataFrame; jobs that also write output take ``out_dir``
(default: a folder under ``spark.checkpoint.dir``).  Only sound graphs (see
:func:`csr_validation`) are decoded and ranked.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.utils import AnalysisException

from arcflow.operators import components, csr, degrees as deg, sketches
from arcflow.operators.graph import CsrCatalog, SoundGraphs, restrict_to_graphs
from arcflow.operators.skew import split_hot_join
from arcflow.session import durable_root, fingerprint, input_fingerprint, join_small, spread
from arcflow.sources import catalog

# Graphs are exported in batches holding about this many arcs (a larger graph alone).
EXPORT_BATCH_ARCS = 200_000_000
# Raise this when the exported tables change: graphs are then written anew.
EXPORT_VERSION = 1


def job_home(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The job's own folder: ``out_dir`` or one under ``spark.checkpoint.dir``."""
    return (out_dir or f"{durable_root(spark)}/arcflow/output/{job}").rstrip("/")


def job_output(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """A new folder for one run of a job, inside the job's folder.  Runs never write
    into each other's folders, so nothing a user or an earlier run wrote is replaced."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{job_home(spark, job, out_dir)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def sound_graphs(spark: SparkSession, base_dir: str) -> SoundGraphs:
    return CsrCatalog.read(spark, base_dir).sound()


# ---------------------------------------------------------------- catalog and CSR


def graph_catalog_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per catalogued graph: graph_id, name, n_nodes, n_edges, directed (null -> false)."""
    m = catalog.graph_meta(spark, base_dir)
    return m.select(
        "graph_id",
        "name",
        F.col("n_nodes").cast("long"),
        F.col("n_edges").cast("long"),
        F.coalesce(F.col("directed"), F.lit(False)).alias("directed"),
    )


def csr_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   write: bool = True) -> DataFrame:
    """Classify every stored graph as sound or name the first rule it breaks.

    Writes the sound-graph list and quarantines the CSR rows of unsound graphs (with
    their reason) under ``out_dir``.
    """
    cat = CsrCatalog.read(spark, base_dir)
    v = cat.validation()
    if write:
        out = job_output(spark, "csr_validation", out_dir)
        v = v.checkpoint()
        v.where(F.col("sound")).select("graph_id", "n_nodes", "n_edges").write.parquet(f"{out}/sound_graphs")
        quarantine(cat, v, f"{out}/quarantine")
    return v


def quarantine(cat: CsrCatalog, validation: DataFrame, folder: str) -> None:
    """Write the CSR rows of unsound graphs with the rule that each graph breaks."""
    # One row per unsound graph; broadcast after a row-count check.
    bad = validation.where(~F.col("sound")).select("graph_id", "reason")
    join_small(cat.offsets, bad, "graph_id").write.parquet(f"{folder}/offsets")
    join_small(cat.targets, bad, "graph_id").write.parquet(f"{folder}/targets")


def csr_vertex_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every offset paired with the next: graph_id, src, start_idx, stop_idx, arcs."""
    return csr.vertex_slices(catalog.csr_offsets(spark, base_dir))


def vertex_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertex ids 0..n_nodes-1 of every catalogued graph, exported or not."""
    return csr.vertex_range(catalog.graph_sizes(spark, base_dir))


def _export_batches(rows: list, budget: int) -> list[list[int]]:
    batches, cur, size = [], [], 0
    for r in sorted(rows, key=lambda r: -(r["n_edges"] or 0)):
        e = r["n_edges"] or 0
        if cur and size + e > budget:
            batches.append(cur)
            cur, size = [], 0
        cur.append(r["graph_id"])
        size += e
    if cur:
        batches.append(cur)
    return batches


def export_graphs(spark: SparkSession, base_dir: str, out_dir: str | None = None
                  ) -> tuple[dict[int, str], SoundGraphs]:
    """Decode every sound graph and write its vertex and arc tables as Parquet folders.

    Graphs are written in batches, each batch to a new folder
    ``batch=<id>/{vertices,edges}/graph_id=G``; once a batch is complete its graphs are
    recorded in ``_exported`` with the key of the inputs.  A later export of the same
    inputs reuses the recorded folders and writes only graphs not yet recorded, so a
    stopped export redoes only what it had not finished; changed inputs get new folders
    that replace the old ones for readers.  Nothing is deleted.  The rows of unsound graphs
    are written once per inputs to a folder recorded in ``_quarantined``.

    Returns the folder of every sound graph (graph id -> batch folder) and the graphs.
    """
    home = job_home(spark, "csr_export_job", out_dir)
    cat = CsrCatalog.read(spark, base_dir)
    v = cat.validation().checkpoint()
    sg = cat.sound(v)
    key = fingerprint(input_fingerprint(cat.offsets, cat.targets, cat.sizes), EXPORT_VERSION, csr.VALIDATION_VERSION)
    try:
        recorded = spark.read.parquet(f"{home}/_exported").where(F.col("key") == key)
        folders = {r.graph_id: r.folder for r in recorded.groupBy("graph_id").agg(
            F.max("folder").alias("folder")).collect()}
    except AnalysisException:
        folders = {}
    try:
        held = spark.read.parquet(f"{home}/_quarantined").where(F.col("key") == key).count() > 0
    except AnalysisException:
        held = False
    if not held:
        folder = f"{home}/quarantine={uuid.uuid4().hex[:8]}"
        quarantine(cat, v, folder)
        spark.createDataFrame([(key, folder)], "key string, folder string").coalesce(1).write.mode("append").parquet(
            f"{home}/_quarantined")
    todo = [r for r in v.where(F.col("sound")).select("graph_id", "n_nodes", "n_edges").collect()
            if r["graph_id"] not in folders]
    for batch in _export_batches(todo, EXPORT_BATCH_ARCS):
        folder = f"{home}/batch={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        restrict_to_graphs(sg.vertices, batch).write.partitionBy("graph_id").parquet(f"{folder}/vertices")
        restrict_to_graphs(sg.arc_pairs(), batch).write.partitionBy("graph_id").parquet(f"{folder}/edges")
        # A partitioned write makes no folder for a graph without rows; such graphs get
        # an empty folder that still carries the schema.
        for r in todo:
            if r["graph_id"] not in set(batch):
                continue
            if (r["n_edges"] or 0) == 0:
                spark.createDataFrame([], "src long, dst long").write.parquet(
                    f"{folder}/edges/graph_id={r['graph_id']}")
            if (r["n_nodes"] or 0) == 0:
                spark.createDataFrame([], "id long").write.parquet(f"{folder}/vertices/graph_id={r['graph_id']}")
        spark.createDataFrame([(g, key, folder) for g in batch], "graph_id long, key string, folder string") \
            .coalesce(1).write.mode("append").parquet(f"{home}/_exported")
        folders.update({g: folder for g in batch})
    return folders, sg


def exported_table(spark: SparkSession, folders: dict[int, str], name: str) -> DataFrame:
    """The ``vertices`` or ``edges`` rows of the exported graphs, with graph_id."""
    by_folder: dict[str, list[int]] = {}
    for g, f in folders.items():
        by_folder.setdefault(f, []).append(g)
    out = None
    for f, gs in sorted(by_folder.items()):
        part = restrict_to_graphs(
            spark.read.parquet(f"{f}/{name}").withColumn("graph_id", F.col("graph_id").cast("long")), sorted(gs))
        out = part if out is None else out.unionByName(part)
    return out


def csr_export_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every sound graph as Parquet folders and return the written arcs
    (graph_id, src, dst): one row per stored arc position, nothing mirrored."""
    folders, _ = export_graphs(spark, base_dir, out_dir)
    if not folders:
        return spark.createDataFrame([], "graph_id long, src long, dst long")
    return exported_table(spark, folders, "edges").select("graph_id", "src", "dst")


def csr_from_edges(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode the decoded arcs back as CSR; writes the offsets and returns the targets
    (graph_id, pos, src, target), arcs numbered by (src, dst) within each graph."""
    sg = sound_graphs(spark, base_dir)
    arcs = spread(sg.arc_pairs(), sg.n_arcs, "graph_id", "src", "dst")
    # Both tables are made from the pairs, which would else be decoded anew for each use.
    pairs = deg.arc_pair_counts(arcs).persist(StorageLevel.MEMORY_AND_DISK)
    targets, offsets = csr.encode_pairs(pairs, sg.sizes)
    out = job_output(spark, "csr_from_edges", out_dir)
    offsets.write.parquet(f"{out}/csr_indptr")
    targets.write.parquet(f"{out}/csr_indices")
    pairs.unpersist()
    return spark.read.parquet(f"{out}/csr_indices").select("graph_id", "pos", "src", "target")


def read_graph_folders(spark: SparkSession, folders: dict[int, str]) -> tuple[DataFrame, list[int]]:
    """Read the vertex and edge folders of exported graphs (graph id -> batch folder).

    A graph whose vertex folder lacks a 64-bit ``id`` or whose edge folder lacks
    64-bit ``src`` and ``dst`` is rejected before any of its rows are read.  Returns
    per-graph row counts of the accepted graphs and the rejected ids.
    """
    accepted, rejected = {}, []
    for g, f in sorted(folders.items()):
        try:
            vs = spark.read.parquet(f"{f}/vertices/graph_id={g}").schema
            es = spark.read.parquet(f"{f}/edges/graph_id={g}").schema
        except AnalysisException:
            rejected.append(g)
            continue
        ok = (
            "id" in vs.names and isinstance(vs["id"].dataType, LongType)
            and all(c in es.names and isinstance(es[c].dataType, LongType) for c in ("src", "dst"))
        )
        if ok:
            accepted[g] = f
        else:
            rejected.append(g)
    ids = spark.createDataFrame([(g,) for g in sorted(accepted)], "graph_id long")
    if not accepted:
        return ids.select("graph_id", F.lit(0).cast("long").alias("vertex_count"),
                          F.lit(0).cast("long").alias("edge_count")), rejected
    vc = exported_table(spark, accepted, "vertices").groupBy("graph_id").agg(F.count("*").alias("vertex_count"))
    ec = exported_table(spark, accepted, "edges").groupBy("graph_id").agg(F.count("*").alias("edge_count"))
    counts = ids.join(vc, "graph_id", "left").join(ec, "graph_id", "left").select(
        "graph_id", F.coalesce("vertex_count", F.lit(0)).cast("long").alias("vertex_count"),
        F.coalesce("edge_count", F.lit(0)).cast("long").alias("edge_count"))
    return counts, rejected


def graph_parquet_read(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the exported vertex and edge folders with a schema check: one row per graph
    read, with its vertex and arc counts."""
    folders, _ = export_graphs(spark, base_dir, out_dir)
    counts, _ = read_graph_folders(spark, folders)
    return counts


# ---------------------------------------------------------------- people behind vertices


def user_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arcs of sound graphs relabelled to user ids; arcs with an unmapped end are dropped.

    A source's slice takes the person's id before arcs are decoded, so only the targets need a join
    of all arcs.  That join splits hot vertices (a hub receiving many arcs) into a broadcast join,
    so the hub's arcs are not sent to one task.
    """
    sg = sound_graphs(spark, base_dir)
    nm = restrict_to_graphs(catalog.node_map(spark, base_dir), sg.ids).where(F.col("user_id").isNotNull())
    nm = nm.dropDuplicates(["graph_id", "node_id"])
    mapped = sorted(r.graph_id for r in nm.select("graph_id").distinct().collect())
    sources = nm.select("graph_id", F.col("node_id").alias("src"), "user_id")
    slices = restrict_to_graphs(sg.slices, mapped).join(sources.hint("merge"), ["graph_id", "src"]).select(
        "graph_id", F.col("user_id").alias("src"), "start_idx", "stop_idx")
    arcs = csr.sweep_arcs(slices, restrict_to_graphs(sg.targets, mapped), sg.n_arcs)
    # Stored, so that the join, which reads the arcs several times, doesn't decode them each time.
    arcs = arcs.select("graph_id", F.col("src").alias("src_user"), "dst").checkpoint()
    d = split_hot_join(arcs, nm.select("graph_id", F.col("node_id").alias("dst"), F.col("user_id").alias("dst_user")),
                       ["graph_id", "dst"], ["graph_id", "dst"])
    return d.select("graph_id", "src_user", "dst_user")


def unmapped_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mapped graph: vertices, mapped (to a person), unmapped, and mapped without a profile."""
    sizes = catalog.graph_sizes(spark, base_dir)
    nm = catalog.node_map(spark, base_dir).join(sizes.select("graph_id", "n_nodes"), "graph_id")
    graphs = nm.select("graph_id").distinct()
    mapped_rows = nm.where(
        F.col("user_id").isNotNull() & (F.col("node_id") >= 0) & (F.col("node_id") < F.col("n_nodes"))
    ).dropDuplicates(["graph_id", "node_id"])
    profiles = catalog.user_profiles(spark, base_dir, ("user_id",)).withColumn("_has", F.lit(True))
    with_p = mapped_rows.join(profiles, "user_id", "left")
    per = with_p.groupBy("graph_id").agg(
        F.count("*").alias("mapped"), F.count_if(F.col("_has").isNull()).alias("without_profile"))
    out = graphs.join(sizes.select("graph_id", F.col("n_nodes").alias("vertices")), "graph_id").join(
        per, "graph_id", "left")
    z = F.lit(0).cast("long")
    return out.select(
        "graph_id", "vertices", F.coalesce("mapped", z).alias("mapped"),
        (F.col("vertices") - F.coalesce("mapped", z)).alias("unmapped"),
        F.coalesce("without_profile", z).alias("without_profile"),
    )


# ---------------------------------------------------------------- load profile


def literal_arcs(cat: CsrCatalog, graph_ids: list[int] | DataFrame) -> DataFrame:
    """Arcs decoded literally: every offset with a successor owns its positions and each
    target row there is an arc, whatever its value (null and out-of-range included).

    Slices are cut to the positions that have targets, so a corrupt offset costs nothing."""
    offs = restrict_to_graphs(cat.offsets, graph_ids)
    tg = restrict_to_graphs(cat.targets, graph_ids)
    ends = tg.groupBy("graph_id").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    slices = join_small(csr.vertex_slices(offs), ends, "graph_id").withColumns({
        "start_idx": F.greatest("start_idx", "first"), "stop_idx": F.least("stop_idx", F.col("last") + 1)})
    return csr.decode_arcs(slices.drop("first", "last"), tg)


def load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared sizes beside measured vertex, arc and degree counts for every listed graph
    with offsets, sound or not."""
    cat = CsrCatalog.read(spark, base_dir)
    v = cat.validation()
    graphs = v.where(F.col("reason").isNull() | ~F.col("reason").isin("unlisted", "no_offsets"))
    ids = sorted(r.graph_id for r in graphs.select("graph_id").collect())
    arcs = literal_arcs(cat, ids)
    # Both ends of an arc come from one row, so the arcs are decoded once.
    ends = arcs.select("graph_id", F.posexplode(F.array("src", "dst")).alias("end", "v"))
    by_vertex = ends.groupBy("graph_id", "v").agg(
        F.count("*").alias("ends"), F.count_if(F.col("end") == 0).alias("arcs"))
    per = by_vertex.groupBy("graph_id").agg(
        F.sum("arcs").alias("edge_count"), F.count("v").alias("degree_count"),
        F.sum(F.when(F.col("v").isNotNull(), F.col("ends"))).alias("degree_sum"))
    stats = csr.offset_stats(restrict_to_graphs(cat.offsets, ids)).join(
        csr.target_stats(restrict_to_graphs(cat.targets, ids)), "graph_id", "left")
    sizes = restrict_to_graphs(cat.sizes, ids)
    z = F.lit(0).cast("long")
    n, e = F.col("n_nodes"), F.col("n_edges")
    tpos_ok = ((F.coalesce("target_rows", z) == e) & (F.coalesce("target_positions", z) == e)
               & ((e == 0) | ((F.col("min_tpos") == 0) & (F.col("max_tpos") == e - 1))))
    opos_ok = ((F.col("offset_rows") == n + 1) & (F.col("offset_positions") == n + 1)
               & (F.col("min_pos") == 0) & (F.col("max_pos") == n))
    out = sizes.join(stats, "graph_id", "left").join(per, "graph_id", "left")
    res = out.select(
        "graph_id", "n_nodes", "n_edges", "directed",
        F.col("n_nodes").alias("vertex_count"),
        F.coalesce("edge_count", z).alias("edge_count"),
        F.coalesce("degree_count", z).alias("degree_count"),
        F.coalesce("degree_sum", z).alias("degree_sum"),
        ((F.coalesce("edge_count", z) == e) & opos_ok & F.coalesce(tpos_ok, F.lit(False))).alias("consistent"),
    )
    return res


def load_profile_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole load job: export the sound graphs as the export job does, then profile every
    listed graph and write the profile as run records (JSON lines)."""
    export_graphs(spark, base_dir, None if out_dir is None else f"{out_dir.rstrip('/')}/export")
    out = job_output(spark, "load_profile_job", out_dir)
    prof = load_profile(spark, base_dir)
    prof.withColumn("engine", F.lit("load_profile")).write.json(f"{out}/records")
    return spark.read.schema(prof.schema).json(f"{out}/records").select(*prof.columns)


# ---------------------------------------------------------------- degrees


def degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    sg = sound_graphs(spark, base_dir)
    return deg.degrees(sg.arrivals, sg.out_degrees)


def in_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.in_degrees(sound_graphs(spark, base_dir).arrivals)


def out_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    return sound_graphs(spark, base_dir).out_degrees


def degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.degree_histogram(degrees(spark, base_dir))


def top_degree_vertices(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return deg.top_degree_vertices(degrees(spark, base_dir), k)


def vertex_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    sg = sound_graphs(spark, base_dir)
    return deg.vertex_roles(sg.arcs, sg.out_degrees, sg.sizes)


def arc_multiplicity(spark: SparkSession, base_dir: str) -> DataFrame:
    sg = sound_graphs(spark, base_dir)
    return deg.arc_multiplicity(spread(sg.arc_pairs(), sg.n_arcs, "graph_id", "src", "dst"))


def undirected_symmetry_check(spark: SparkSession, base_dir: str) -> DataFrame:
    sg = sound_graphs(spark, base_dir)
    return deg.symmetry(sg.arcs, sg.sizes)


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """(graph_id, id, component) for every vertex of every sound graph, arcs read without
    direction; component is the smallest vertex reachable, the vertex itself if isolated."""
    sg = sound_graphs(spark, base_dir)
    linked = components.connected_components(sg.arc_pairs(), by=["graph_id"]).withColumnRenamed("vertex", "id")
    return sg.vertices.join(linked, ["graph_id", "id"], "left").select(
        "graph_id", "id", F.coalesce("component", "id").alias("component"))


# ---------------------------------------------------------------- bounded-memory summaries

# Misra-Gries counters kept per graph and partition: estimates are within m / 2001.
HEAVY_HITTER_COUNTERS = 2000
HEAVY_SHARE = 0.01


def approx_distinct_arcs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct (src, dst) pairs per sound graph with arcs (HyperLogLog++)."""
    est = sketches.distinct_pairs(sound_graphs(spark, base_dir).arcs, ["graph_id"], "src", "dst")
    return est.select("graph_id", F.col("distinct_estimate").alias("distinct_arcs_estimate"))


def approx_degree_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of total degree per sound graph."""
    return sketches.quantiles(degrees(spark, base_dir), ["graph_id"], "degree",
                              {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def heavy_hitter_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices receiving at least 1 % of their graph's arcs, with Misra-Gries estimates.

    Every vertex at or above 1 % is reported (its estimate undercounts by less than
    0.05 % of the arcs) and none below 0.5 %.
    """
    arcs = sound_graphs(spark, base_dir).arrivals
    est = sketches.heavy_hitters(arcs, "graph_id", "dst", HEAVY_HITTER_COUNTERS)
    m = arcs.groupBy("graph_id").agg(F.count("*").alias("m"))
    slack = 1.0 / (HEAVY_HITTER_COUNTERS + 1)
    j = join_small(est, m, "graph_id")
    return j.where(F.col("est") >= (HEAVY_SHARE - slack) * F.col("m")).select(
        "graph_id", F.col("dst").alias("id"), F.col("est").alias("est_in_degree"))


# ---------------------------------------------------------------- embedded database


def csr_catalog_from_database(spark: SparkSession, db_path: str, rows_per_partition: int | None = None) -> CsrCatalog:
    """The catalog, offsets and targets read from a DuckDB file or a folder of them in parallel."""
    from arcflow.sources.duckdb_csr import read_duckdb_table

    meta = read_duckdb_table(spark, db_path, "graph_meta", rows_per_partition)
    sizes = meta.select(
        "graph_id", F.col("n_nodes").cast("long"), F.col("n_edges").cast("long"),
        F.coalesce(F.col("directed").cast("boolean"), F.lit(False)).alias("directed"),
    ).dropDuplicates(["graph_id"])
    offsets = read_duckdb_table(spark, db_path, "csr_indptr", rows_per_partition).select(
        F.col("graph_id").cast("long"), F.col("pos").cast("long"), F.col("ptr").cast("long"))
    targets = read_duckdb_table(spark, db_path, "csr_indices", rows_per_partition).select(
        F.col("graph_id").cast("long"), F.col("pos").cast("long"), F.col("target").cast("long"))
    return CsrCatalog(sizes, offsets, targets)


def csr_database_source(spark: SparkSession, db_path: str, rows_per_partition: int | None = None) -> DataFrame:
    """Arcs (graph_id, src, dst) of the sound graphs stored in DuckDB database files.

    The tables are read straight from the file, or the folder of files, by parallel tasks, then
    validated and decoded as the export job does.
    """
    return csr_catalog_from_database(spark, db_path, rows_per_partition).sound().arc_pairs()


# ---------------------------------------------------------------- skew report


def slice_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sound graph with arcs: arcs, the largest out-slice, its share of the arcs, and
    the number of join chunks the ranking splits that hub into.

    Read off the offsets alone (no arc is decoded), so it is a cheap check before
    ranking a new graph: a large share means one source dominates the send step.
    """
    from arcflow.operators.vertex_program import SALT_CHUNK

    sg = sound_graphs(spark, base_dir)
    s = sg.slices.where(F.col("arcs") > 0)
    per = s.groupBy("graph_id").agg(
        F.sum("arcs").alias("arcs"),
        F.max("arcs").alias("max_out_degree"),
        F.max_by("src", F.struct(F.col("arcs"), (-F.col("src")).alias("neg"))).alias("hub"),
    )
    return per.select(
        "graph_id", "arcs", "hub", "max_out_degree",
        (F.col("max_out_degree") / F.col("arcs")).alias("hub_share"),
        F.expr(f"(max_out_degree - 1) div {SALT_CHUNK} + 1").alias("hub_chunks"),
    )
