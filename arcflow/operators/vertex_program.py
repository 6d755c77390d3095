"""Vertex programs: message passing whose rules the caller writes as expressions.

A program gives every vertex some values, and says what a vertex sends along its out-arcs, how
the messages that meet at a vertex are combined, what its values become, and whether it votes to
go on.  All graphs run at once; each stops after the first round in which none of its vertices
votes to go on, by a rule of its own, or at a cap on the rounds.

Shortest paths from marked vertices, for instance::

    hops = VertexProgram(
        values={"hops": ("if(seed, 0L, NULL)", "least(hops, message)")},
        message="hops + 1",
        combine="min(message)",
        start_active="seed",
        active="new_hops IS DISTINCT FROM hops",
        only_active_send=True,
    )
    run_program(spark, graphs, hops, attributes=seeds).final

Plan per round: the arcs are persisted once, hash-partitioned by ``(graph_id, src, salt)``, so only
vertex-sized state and partially combined messages move.  ``salt`` splits a hub's out-arcs into
chunks of ``SALT_CHUNK``, and the hub's message is repeated once per chunk, so no task joins more
than ``SALT_CHUNK`` arcs of one source.  Messages are combined before they are shuffled, as far as
the aggregate that the caller names can be split.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.operators.csr import vertex_range
from arcflow.operators.graph import SoundGraphs
from arcflow.operators.rounds import RoundResult, iterate_by_graph
from arcflow.session import durable_root, input_fingerprint

# Out-arcs of one source handled by one join key; a hub's arcs are split in chunks.
SALT_CHUNK = 1 << 16
# Rounds between durable state writes (the round in which the last graph stops is always durable).
CHECKPOINT_EVERY = 5
# Columns that every vertex has besides the program's values.
VERTEX_COLUMNS = ("graph_id", "id", "out_degree", "n")

Rule = Column | str


def _column(rule: Rule) -> Column:
    return F.expr(rule) if isinstance(rule, str) else rule


@dataclass(frozen=True)
class VertexProgram:
    """The rules of a message-passing computation, as columns or SQL expressions.

    Every rule sees ``id``, ``out_degree`` and ``n`` (the graph's declared number of vertices).

    * ``values``: name -> (start, update).  ``start`` also sees the caller's vertex attributes.
      ``update`` sees the current values, the combined ``message`` (null if none arrived) and, as
      ``new_<name>``, the new value of each name listed before.  None keeps the start value.
    * ``message``: what a vertex sends along each out-arc, from its values.  Null sends nothing.
    * ``combine``: an aggregate over ``message``.  With ``count_equal`` equal messages to a vertex
      are counted first, and the aggregate also sees their number, ``copies``; this keeps aggregates
      that must know all messages small at a hub.
    * ``active``: the vote to go on; sees what an update sees and all new values.  With
      ``only_active_send`` only vertices that voted so (at first: ``start_active``) send.
    * ``stop``: an aggregate over a graph's new values and ``active`` that replaces the vote.
    * ``summary``: name -> aggregate over a graph's new values, kept for each round.
    """

    values: Mapping[str, tuple[Rule, Rule | None]]
    message: Rule
    combine: Rule
    active: Rule = "true"
    start_active: Rule = "true"
    only_active_send: bool = False
    count_equal: bool = False
    stop: Rule = "count_if(active) = 0"
    summary: Mapping[str, Rule] = field(default_factory=dict)

    def __post_init__(self) -> None:
        taken = {*VERTEX_COLUMNS, "active", "message", "copies", "src", "dst", "salt"}
        if clash := taken & {name.lower() for name in self.values}:
            raise ValueError(f"these names have a meaning of their own: {sorted(clash)}")
        if clash := {"graph_id", "round", "stop", "state_path"} & {name.lower() for name in self.summary}:
            raise ValueError(f"these names have a meaning of their own: {sorted(clash)}")

    def key(self) -> list[str]:
        """Text of all rules, to tell the stored state of one program from another's."""
        return [f"{name}={value}" for name, value in vars(self).items()]


@dataclass(frozen=True)
class ArcGraphs:
    """Graphs given as an arc table (graph_id, src, dst) and declared sizes, without CSR.

    Out-degrees are counted from the arcs.  Only sources with more than ``SALT_CHUNK`` out-arcs, at
    most one for as many arcs, are joined back to them.
    """

    ids: list[int]
    sizes: DataFrame
    arc_table: DataFrame

    @cached_property
    def out_degrees(self) -> DataFrame:
        """(graph_id, id, out_degree); stored, since both the vertices and the arcs need them."""
        durable_root(self.arc_table.sparkSession)
        return self.arc_table.groupBy("graph_id", F.col("src").alias("id")).agg(
            F.count("*").alias("out_degree")).checkpoint()

    @cached_property
    def vertices(self) -> DataFrame:
        return vertex_range(self.sizes)

    @cached_property
    def arcs(self) -> DataFrame:
        """(graph_id, src, dst, salts), the last being the number of chunks of the source's out-arcs."""
        # Two keys would cost a broadcast a whole page of the driver's memory.  Of two hubs with the
        # same hash one is left out: its arcs then all go to the first chunk.
        hubs = self.out_degrees.where(F.col("out_degree") > SALT_CHUNK).select(
            F.xxhash64("graph_id", "id").alias("hash"), F.struct("graph_id", F.col("id").alias("src")).alias("hub"),
            F.expr(f"(out_degree - 1) div {SALT_CHUNK} + 1").alias("salts")).dropDuplicates(["hash"])
        known = self.arc_table.sparkSession.createDataFrame(hubs.collect(), hubs.schema)
        salts = F.when(F.col("hub") == F.struct("graph_id", "src"), F.col("salts")).otherwise(F.lit(1))
        return self.arc_table.join(F.broadcast(known), F.xxhash64("graph_id", "src") == F.col("hash"), "left").select(
            "graph_id", "src", "dst", salts.alias("salts"))

    def key_parts(self) -> list:
        return [self.ids, input_fingerprint(self.arc_table, self.sizes)]


def both_ways(graphs: SoundGraphs) -> ArcGraphs:
    """The same graphs with every stored arc once in each direction, a self-loop twice."""
    ends = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    # Both directions come from one row, so the arcs are decoded once.
    return ArcGraphs(ids=graphs.ids, sizes=graphs.sizes, arc_table=graphs.arc_pairs().select("graph_id", F.inline(ends)))


def salted_arcs(arcs: DataFrame) -> DataFrame:
    """(graph_id, src, salt, dst) partitioned by the join key of the send step.

    Arcs decoded from CSR carry ``slot`` (their index in the source's slice), so a
    hub's arcs are cut into consecutive chunks.  Other arc sets carry only the number
    of their source's chunks, ``salts``; their arcs are spread over these by a hash of
    the destination.
    """
    if "slot" in arcs.columns:
        salt = F.expr(f"slot div {SALT_CHUNK}")
    else:
        salt = F.pmod(F.xxhash64("dst"), "salts")
    # Sorted within partitions once, so the sort-merge join of every round finds the
    # cached arcs already in key order and sorts only the (vertex-sized) sender side.
    return (arcs.select("graph_id", "src", salt.alias("salt"), "dst")
            .repartition("graph_id", "src", "salt")
            .sortWithinPartitions("graph_id", "src", "salt"))


def deliver(arcs_salted: DataFrame, senders: DataFrame, combine: Column, count_equal: bool = False) -> DataFrame:
    """Combined messages per destination: (graph_id, id, message).

    ``senders`` holds (graph_id, id, out_degree, message) for vertices that send; each
    sender row is repeated once per salt chunk of its out-arcs.
    """
    s = senders.select(
        "graph_id",
        F.col("id").alias("src"),
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.expr(f"(out_degree - 1) div {SALT_CHUNK}"))).alias("salt"),
        "message",
    )
    # Senders can be as many as the vertices, and stored ones look smaller than they are.
    received = arcs_salted.join(s.hint("merge"), ["graph_id", "src", "salt"]).select(
        "graph_id", F.col("dst").alias("id"), "message")
    if count_equal:
        received = received.groupBy("graph_id", "id", "message").agg(F.count("*").alias("copies"))
    return received.groupBy("graph_id", "id").agg(combine.alias("message"))


@dataclass
class ProgramInputs:
    """What every round needs: the vertex rows, the salted arcs, and the identity of both."""

    vertices: DataFrame   # graph_id, id, out_degree, n
    arcs: DataFrame       # graph_id, src, salt, dst (persisted)
    key_parts: list


def program_inputs(graphs: SoundGraphs | ArcGraphs, all_vertices: bool) -> ProgramInputs:
    """Vertex rows with out-degree and N, and the salted arcs, for the given graphs."""
    sizes = graphs.sizes.select("graph_id", F.col("n_nodes").alias("n"))
    if all_vertices:
        # Spark takes the generated vertices for as few as the graphs.  Without the hint it would
        # broadcast all of them, through the driver's memory.
        v = graphs.vertices.join(graphs.out_degrees.hint("merge"), ["graph_id", "id"], "left").fillna(
            0, ["out_degree"])
    else:
        v = graphs.out_degrees
    # One row per graph, and the graph list is known: a proven bound for broadcasting.
    v = v.join(F.broadcast(sizes) if len(graphs.ids) <= 100_000 else sizes, "graph_id")
    arcs = salted_arcs(graphs.arcs).persist(StorageLevel.MEMORY_AND_DISK)
    return ProgramInputs(vertices=v.select(*VERTEX_COLUMNS), arcs=arcs, key_parts=graphs.key_parts())


def start_state(vertices: DataFrame, program: VertexProgram) -> DataFrame:
    """Vertex columns, the start values and ``active``."""
    values = [_column(start).alias(name) for name, (start, _) in program.values.items()]
    active = F.coalesce(_column(program.start_active), F.lit(False))
    return vertices.select(*VERTEX_COLUMNS, *values, active.alias("active"))


def next_state(arcs_salted: DataFrame, state: DataFrame, program: VertexProgram) -> DataFrame:
    """One round: send, combine, update and vote.  The combined ``message`` comes last."""
    sending = F.col("out_degree") > 0
    if program.only_active_send:
        sending &= F.col("active")
    senders = state.where(sending).select(
        "graph_id", "id", "out_degree", _column(program.message).alias("message")).where("message IS NOT NULL")
    messages = deliver(arcs_salted, senders, _column(program.combine), program.count_equal)
    # Few messages would be broadcast, in every round, each time at the cost of a page of the driver's memory.
    new = state.join(messages.hint("merge"), ["graph_id", "id"], "left")
    for name, (_, update) in program.values.items():
        new = new.withColumn(f"new_{name}", F.col(name) if update is None else _column(update))
    values = [F.col(f"new_{name}").cast(state.schema[name].dataType).alias(name) for name in program.values]
    active = F.coalesce(_column(program.active), F.lit(False))
    return new.select(*VERTEX_COLUMNS, *values, active.alias("active"), "message")


def run_program(
    spark: SparkSession,
    graphs: SoundGraphs | ArcGraphs,
    program: VertexProgram,
    *,
    attributes: DataFrame | None = None,
    all_vertices: bool = True,
    max_rounds: int | None = None,
    checkpoint_every: int = CHECKPOINT_EVERY,
    job: str = "vertex_program",
) -> RoundResult:
    """Run the program on every graph; ``final`` has the vertex columns, the values and ``active``.

    ``attributes`` holds further columns of vertices, at most one row per (graph_id, id), for the
    start rules; they are null for vertices that it lacks.  Without ``all_vertices`` only vertices
    with an out-arc take part, and messages to others are lost.  A stopped run of the same program
    over the same stored inputs resumes after its last durable round.
    """
    inputs = program_inputs(graphs, all_vertices)
    vertices, key = inputs.vertices, [inputs.key_parts, program.key(), all_vertices, max_rounds]
    if attributes is not None:
        vertices = vertices.join(attributes.hint("merge"), ["graph_id", "id"], "left")
        key.append(input_fingerprint(attributes))

    def summarize(state: DataFrame, r: int) -> DataFrame:
        aggregates = [_column(rule).alias(name) for name, rule in program.summary.items()]
        stop = F.coalesce(_column(program.stop), F.lit(False))
        return state.groupBy("graph_id").agg(*aggregates, stop.alias("stop"))

    result = iterate_by_graph(
        spark, job=job, key_parts=key, init=start_state(vertices, program),
        step=lambda state, r: next_state(inputs.arcs, state, program).drop("message"),
        summarize=summarize, max_rounds=max_rounds, checkpoint_every=checkpoint_every)
    inputs.arcs.unpersist()
    return result
