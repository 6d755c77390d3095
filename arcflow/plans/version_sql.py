"""Cross-check SQL (DuckDB dialect) for comparisons of exports and for the graph of people.

All exports are put through the checks of the stored graphs by giving each (graph, version) an id of
its own, ``graph_id * 1000 + version``, which is unique for the small tables of the tests.
"""

from arcflow.plans.graph_sql import SOUND_ARCS, USER_EDGES_SQL

_EXPORTS = """
WITH graph_meta AS (
    SELECT graph_id * 1000 + 1 AS graph_id, n_nodes, n_edges, directed, '' AS name FROM main.graph_meta
    UNION ALL SELECT graph_id * 1000 + version, n_nodes, n_edges, directed, '' FROM graph_versions WHERE version >= 2
),
csr_indptr AS (
    SELECT graph_id * 1000 + 1 AS graph_id, pos, ptr FROM main.csr_indptr
    UNION ALL SELECT graph_id * 1000 + version, pos, ptr FROM version_indptr WHERE version >= 2
),
csr_indices AS (
    SELECT graph_id * 1000 + 1 AS graph_id, pos, target FROM main.csr_indices
    UNION ALL SELECT graph_id * 1000 + version, pos, target FROM version_indices WHERE version >= 2
),
""" + SOUND_ARCS.strip().removeprefix("WITH") + """,
exports AS (SELECT graph_id AS export, graph_id // 1000 AS graph_id, graph_id % 1000 AS version, n_nodes FROM sound),
copies AS (SELECT graph_id AS export, src, dst, count(*) AS n FROM arcs GROUP BY ALL)
"""

GRAPH_SNAPSHOT_DIFF_SQL = _EXPORTS + """,
steps AS (
    SELECT graph_id, version, export, lag(version) OVER w AS base_version, lag(export) OVER w AS base
    FROM exports WINDOW w AS (PARTITION BY graph_id ORDER BY version)
),
ends AS (
    SELECT s.graph_id, s.version, s.base_version, c.src, c.dst, 0 AS before, c.n AS after
    FROM steps s JOIN copies c USING (export) WHERE s.base IS NOT NULL
    UNION ALL
    SELECT s.graph_id, s.version, s.base_version, c.src, c.dst, c.n, 0 FROM steps s JOIN copies c ON c.export = s.base
)
SELECT graph_id, version, base_version, src, dst, CASE WHEN sum(after) > sum(before) THEN 'add' ELSE 'remove' END AS op,
       sum(before)::BIGINT AS copies_before, sum(after)::BIGINT AS copies_after
FROM ends GROUP BY ALL HAVING sum(before) <> sum(after)
"""

CHANGE_STREAM_AUDIT_SQL = _EXPORTS + """,
audited AS (
    SELECT e.*, one.export AS stored, v.exported_at
    FROM exports e JOIN exports one ON one.graph_id = e.graph_id AND one.version = 1
         JOIN (SELECT DISTINCT graph_id, version, exported_at FROM graph_versions) v
              ON v.graph_id = e.graph_id AND v.version = e.version
    WHERE e.version > 1
),
latest AS (
    SELECT a.export, c.src, c.dst, arg_max(lower(trim(c.op)), (c.event_time, c.change_id)) AS op
    FROM arc_changes c JOIN audited a ON a.graph_id = c.graph_id
    WHERE c.event_time <= a.exported_at AND c.src BETWEEN 0 AND a.n_nodes - 1 AND c.dst BETWEEN 0 AND a.n_nodes - 1
    GROUP BY ALL
),
expected AS (
    SELECT a.export, c.src, c.dst FROM audited a JOIN copies c ON c.export = a.stored
    ANTI JOIN latest l ON l.export = a.export AND l.src = c.src AND l.dst = c.dst
    UNION ALL SELECT export, src, dst FROM latest WHERE op = 'add'
),
found AS (SELECT export, src, dst FROM copies WHERE export IN (SELECT export FROM audited))
SELECT export // 1000 AS graph_id, export % 1000 AS version, src, dst, 'missing' AS fault
FROM (SELECT * FROM expected EXCEPT SELECT * FROM found)
UNION ALL
SELECT export // 1000, export % 1000, src, dst, 'unexpected' FROM (SELECT * FROM found EXCEPT SELECT * FROM expected)
"""

PEOPLE_GRAPH_SQL = f"""
SELECT e.src_user AS src, e.dst_user AS dst, count(*) AS arcs, count(DISTINCT e.graph_id) AS graphs
FROM ({USER_EDGES_SQL}) e
WHERE e.src_user IN (SELECT user_id FROM user_profiles) AND e.dst_user IN (SELECT user_id FROM user_profiles)
GROUP BY ALL
"""
