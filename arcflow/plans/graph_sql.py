"""Cross-check SQL (DuckDB dialect) for the graph jobs, used by the tests as a second opinion.

Each constant computes the same rows as the job of the same name in
:mod:`arcflow.plans.graph_jobs` over tables registered as views under their names.
``SOUND_ARCS`` is the shared prefix: catalog copies removed, the validation rules in
order, and the arcs of sound graphs decoded by a plain range join.
"""

SOUND_ARCS = """
WITH meta AS (
    SELECT graph_id, any_value(name) AS name, any_value(n_nodes)::BIGINT AS n_nodes,
           any_value(n_edges)::BIGINT AS n_edges, coalesce(any_value(directed), false) AS directed
    FROM graph_meta GROUP BY graph_id
),
o AS (SELECT DISTINCT graph_id, pos, ptr FROM csr_indptr),
t AS (SELECT DISTINCT graph_id, pos, target FROM csr_indices),
nxt AS (
    SELECT a.graph_id, a.pos AS src, a.ptr AS start_idx, b.ptr AS stop_idx
    FROM o a JOIN o b ON a.graph_id = b.graph_id AND b.pos = a.pos + 1
),
os AS (
    SELECT graph_id, count(*) AS offset_rows, count(DISTINCT pos) AS offset_positions,
           min(pos) AS min_pos, max(pos) AS max_pos,
           max(CASE WHEN pos = 0 THEN ptr END) AS ptr_first, arg_max(ptr, pos) AS ptr_last
    FROM o GROUP BY graph_id
),
dec AS (SELECT graph_id, count(*) FILTER (WHERE stop_idx < start_idx) AS decreasing FROM nxt GROUP BY graph_id),
ts AS (
    SELECT graph_id, count(*) AS target_rows, count(DISTINCT pos) AS target_positions,
           min(pos) AS min_tpos, max(pos) AS max_tpos,
           count(*) FILTER (WHERE target IS NULL) AS null_targets,
           min(target) AS min_target, max(target) AS max_target
    FROM t GROUP BY graph_id
),
ids AS (SELECT graph_id FROM meta UNION SELECT graph_id FROM o UNION SELECT graph_id FROM t),
validation AS (
    SELECT ids.graph_id, meta.n_nodes, meta.n_edges,
           coalesce(os.offset_rows, 0)::BIGINT AS offset_rows,
           coalesce(ts.target_rows, 0)::BIGINT AS target_rows,
           CASE
             WHEN meta.graph_id IS NULL THEN 'unlisted'
             WHEN os.graph_id IS NULL THEN 'no_offsets'
             WHEN NOT (os.offset_rows = meta.n_nodes + 1 AND os.offset_positions = meta.n_nodes + 1
                       AND os.min_pos = 0 AND os.max_pos = meta.n_nodes) THEN 'offset_positions'
             WHEN os.ptr_first <> 0 OR coalesce(dec.decreasing, 0) > 0 THEN 'offset_order'
             WHEN os.ptr_last <> meta.n_edges THEN 'size_mismatch'
             WHEN NOT (coalesce(ts.target_rows, 0) = meta.n_edges AND coalesce(ts.target_positions, 0) = meta.n_edges
                       AND (meta.n_edges = 0 OR (ts.min_tpos = 0 AND ts.max_tpos = meta.n_edges - 1)))
                  THEN 'target_positions'
             WHEN coalesce(ts.null_targets, 0) > 0 THEN 'target_null'
             WHEN ts.min_target < 0 OR ts.max_target >= meta.n_nodes THEN 'target_range'
           END AS reason
    FROM ids LEFT JOIN meta USING (graph_id) LEFT JOIN os USING (graph_id)
         LEFT JOIN dec USING (graph_id) LEFT JOIN ts USING (graph_id)
),
sound AS (SELECT meta.* FROM meta JOIN validation v USING (graph_id) WHERE v.reason IS NULL),
slices AS (SELECT * FROM nxt WHERE graph_id IN (SELECT graph_id FROM sound)),
arcs AS (
    SELECT s.graph_id, s.src, t.target AS dst, t.pos, s.stop_idx - s.start_idx AS out_degree
    FROM slices s JOIN t ON s.graph_id = t.graph_id AND t.pos >= s.start_idx AND t.pos < s.stop_idx
),
outd AS (SELECT graph_id, src AS id, stop_idx - start_idx AS out_degree FROM slices WHERE stop_idx > start_idx),
ind AS (SELECT graph_id, dst AS id, count(*) AS in_degree FROM arcs GROUP BY graph_id, dst),
deg AS (
    SELECT graph_id, id, sum(d)::BIGINT AS degree FROM (
        SELECT graph_id, src AS id, 1 AS d FROM arcs UNION ALL SELECT graph_id, dst AS id, 1 AS d FROM arcs
    ) GROUP BY graph_id, id
)
"""

GRAPH_CATALOG_CURRENT_SQL = SOUND_ARCS + "SELECT graph_id, name, n_nodes, n_edges, directed FROM meta"

CSR_VALIDATION_SQL = SOUND_ARCS + """
SELECT graph_id, reason IS NULL AS sound, reason, n_nodes, n_edges, offset_rows, target_rows FROM validation
"""

CSR_VERTEX_SLICES_SQL = SOUND_ARCS + """
SELECT graph_id, src, start_idx, stop_idx, greatest(stop_idx - start_idx, 0)::BIGINT AS arcs FROM nxt
"""

VERTEX_RANGE_SQL = SOUND_ARCS + """
SELECT graph_id, r.range AS id FROM meta, range(meta.n_nodes) r WHERE meta.n_nodes > 0
"""

CSR_EXPORT_SQL = SOUND_ARCS + "SELECT graph_id, src, dst FROM arcs"

CSR_FROM_EDGES_SQL = SOUND_ARCS + """
SELECT graph_id, (row_number() OVER (PARTITION BY graph_id ORDER BY src, dst) - 1)::BIGINT AS pos,
       src, dst AS target
FROM arcs
"""

GRAPH_PARQUET_READ_SQL = SOUND_ARCS + """
SELECT graph_id, n_nodes AS vertex_count, n_edges AS edge_count FROM sound
"""

DEGREES_SQL = SOUND_ARCS + "SELECT graph_id, id, degree FROM deg"

IN_DEGREES_SQL = SOUND_ARCS + "SELECT graph_id, id, in_degree FROM ind"

OUT_DEGREES_SQL = SOUND_ARCS + "SELECT graph_id, id, out_degree FROM outd"

DEGREE_HISTOGRAM_SQL = SOUND_ARCS + """
SELECT graph_id, degree, count(*) AS vertices FROM deg GROUP BY graph_id, degree
"""

TOP_DEGREE_VERTICES_SQL = SOUND_ARCS + """
SELECT graph_id, position::INTEGER AS position, id, degree FROM (
    SELECT *, row_number() OVER (PARTITION BY graph_id ORDER BY degree DESC, id) AS position FROM deg
) WHERE position <= 10
"""

VERTEX_ROLES_SQL = SOUND_ARCS + """,
io AS (
    SELECT graph_id, id, sum(o)::BIGINT AS o, sum(i)::BIGINT AS i FROM (
        SELECT graph_id, id, out_degree AS o, 0 AS i FROM outd
        UNION ALL SELECT graph_id, id, 0 AS o, in_degree AS i FROM ind
    ) GROUP BY graph_id, id
),
per AS (
    SELECT graph_id, count(*) FILTER (WHERE o >= 1) AS with_out_arcs,
           count(*) FILTER (WHERE o = 0 AND i >= 1) AS sinks,
           count(*) FILTER (WHERE i = 0 AND o >= 1) AS sources_only,
           count(*) AS touched
    FROM io GROUP BY graph_id
),
loops AS (SELECT graph_id, count(*) FILTER (WHERE src = dst) AS self_loop_arcs FROM arcs GROUP BY graph_id)
SELECT s.graph_id, s.n_nodes AS vertices, coalesce(with_out_arcs, 0) AS with_out_arcs,
       coalesce(sinks, 0) AS sinks, coalesce(sources_only, 0) AS sources_only,
       s.n_nodes - coalesce(touched, 0) AS isolated, coalesce(self_loop_arcs, 0) AS self_loop_arcs
FROM sound s LEFT JOIN per USING (graph_id) LEFT JOIN loops USING (graph_id)
"""

ARC_MULTIPLICITY_SQL = SOUND_ARCS + """,
pairs AS (SELECT graph_id, src, dst, count(*) AS copies FROM arcs GROUP BY graph_id, src, dst)
SELECT graph_id, sum(copies)::BIGINT AS arcs, count(*) AS distinct_arcs,
       (sum(copies) - count(*))::BIGINT AS repeated_arcs,
       coalesce(sum(copies) FILTER (WHERE src = dst), 0)::BIGINT AS self_loops,
       max(copies) AS max_multiplicity
FROM pairs GROUP BY graph_id
"""

UNDIRECTED_SYMMETRY_SQL = SOUND_ARCS + """,
und AS (SELECT graph_id FROM sound WHERE NOT directed),
c AS (SELECT graph_id, src, dst, count(*) AS n FROM arcs WHERE src <> dst GROUP BY graph_id, src, dst),
asym AS (
    SELECT c.graph_id, sum(greatest(c.n - coalesce(r.n, 0), 0))::BIGINT AS asymmetric_arcs
    FROM c LEFT JOIN c r ON r.graph_id = c.graph_id AND r.src = c.dst AND r.dst = c.src
    GROUP BY c.graph_id
),
tot AS (SELECT graph_id, count(*) AS arcs FROM arcs GROUP BY graph_id)
SELECT u.graph_id, coalesce(tot.arcs, 0) AS arcs, coalesce(asym.asymmetric_arcs, 0) AS asymmetric_arcs,
       coalesce(asym.asymmetric_arcs, 0) = 0 AS symmetric
FROM und u LEFT JOIN tot USING (graph_id) LEFT JOIN asym USING (graph_id)
"""

USER_EDGES_SQL = SOUND_ARCS + """,
nm AS (SELECT DISTINCT graph_id, node_id, user_id FROM node_map WHERE user_id IS NOT NULL)
SELECT a.graph_id, s.user_id AS src_user, d.user_id AS dst_user
FROM arcs a JOIN nm s ON s.graph_id = a.graph_id AND s.node_id = a.src
            JOIN nm d ON d.graph_id = a.graph_id AND d.node_id = a.dst
"""

UNMAPPED_VERTICES_SQL = SOUND_ARCS + """,
nm AS (SELECT DISTINCT graph_id, node_id, user_id FROM node_map),
g AS (SELECT DISTINCT nm.graph_id, meta.n_nodes FROM nm JOIN meta USING (graph_id)),
m AS (
    SELECT DISTINCT nm.graph_id, nm.node_id, nm.user_id FROM nm JOIN g USING (graph_id)
    WHERE nm.user_id IS NOT NULL AND nm.node_id >= 0 AND nm.node_id < g.n_nodes
),
per AS (
    SELECT m.graph_id, count(DISTINCT m.node_id) AS mapped,
           count(DISTINCT m.node_id) FILTER (WHERE p.user_id IS NULL) AS without_profile
    FROM m LEFT JOIN user_profiles p ON p.user_id = m.user_id GROUP BY m.graph_id
)
SELECT g.graph_id, g.n_nodes AS vertices, coalesce(mapped, 0) AS mapped, g.n_nodes - coalesce(mapped, 0) AS unmapped,
       coalesce(without_profile, 0) AS without_profile
FROM g LEFT JOIN per USING (graph_id)
"""

LOAD_PROFILE_SQL = SOUND_ARCS + """,
lg AS (SELECT graph_id FROM validation WHERE reason IS NULL OR reason NOT IN ('unlisted', 'no_offsets')),
lit AS (
    SELECT s.graph_id, s.src, t.target AS dst
    FROM nxt s JOIN t ON s.graph_id = t.graph_id AND t.pos >= s.start_idx AND t.pos < s.stop_idx
    WHERE s.graph_id IN (SELECT graph_id FROM lg)
),
ec AS (SELECT graph_id, count(*) AS edge_count FROM lit GROUP BY graph_id),
ends AS (SELECT graph_id, src AS v FROM lit UNION ALL SELECT graph_id, dst AS v FROM lit),
dc AS (SELECT graph_id, count(DISTINCT v) AS degree_count, count(v) AS degree_sum FROM ends WHERE v IS NOT NULL GROUP BY graph_id)
SELECT m.graph_id, m.n_nodes, m.n_edges, m.directed, m.n_nodes AS vertex_count,
       coalesce(ec.edge_count, 0) AS edge_count, coalesce(dc.degree_count, 0) AS degree_count,
       coalesce(dc.degree_sum, 0) AS degree_sum,
       (coalesce(ec.edge_count, 0) = m.n_edges
        AND os.offset_rows = m.n_nodes + 1 AND os.offset_positions = m.n_nodes + 1
        AND os.min_pos = 0 AND os.max_pos = m.n_nodes
        AND coalesce(ts.target_rows, 0) = m.n_edges AND coalesce(ts.target_positions, 0) = m.n_edges
        AND (m.n_edges = 0 OR (ts.min_tpos = 0 AND ts.max_tpos = m.n_edges - 1))) AS consistent
FROM lg JOIN meta m USING (graph_id) LEFT JOIN os USING (graph_id) LEFT JOIN ts USING (graph_id)
     LEFT JOIN ec USING (graph_id) LEFT JOIN dc USING (graph_id)
"""

PAGERANK_EDGE_WEIGHTS_SQL = SOUND_ARCS + """
SELECT graph_id, src, dst, 1.0::DOUBLE / out_degree AS weight FROM arcs
"""

MESSAGE_ROUND_SQL = SOUND_ARCS + """,
st AS (SELECT o.graph_id, o.id, o.out_degree, s.n_nodes::DOUBLE AS n FROM outd o JOIN sound s USING (graph_id)),
msg AS (
    SELECT a.graph_id, a.dst AS id, sum((1.0 / st.n) / st.out_degree) AS msg_sum
    FROM arcs a JOIN st ON st.graph_id = a.graph_id AND st.id = a.src GROUP BY a.graph_id, a.dst
)
SELECT st.graph_id, st.id, msg.msg_sum,
       0.15 / st.n + 0.85 * coalesce(msg.msg_sum, 0.0) AS rank,
       abs(0.15 / st.n + 0.85 * coalesce(msg.msg_sum, 0.0) - 1.0 / st.n) > 0.01 AS active
FROM st LEFT JOIN msg USING (graph_id, id)
"""

SLICE_SKEW_SQL = SOUND_ARCS + """,
ranked AS (
    SELECT graph_id, id, out_degree,
           row_number() OVER (PARTITION BY graph_id ORDER BY out_degree DESC, id) AS k,
           sum(out_degree) OVER (PARTITION BY graph_id) AS arcs
    FROM outd
)
SELECT graph_id, arcs::BIGINT AS arcs, id AS hub, out_degree AS max_out_degree,
       out_degree::DOUBLE / arcs AS hub_share, (out_degree - 1) // 65536 + 1 AS hub_chunks
FROM ranked WHERE k = 1
"""
