"""Cross-check SQL (DuckDB dialect) for hops, centred ranks, communities and triangles."""

from arcflow.plans.graph_sql import SOUND_ARCS

_SEEDS = """,
v AS (SELECT s.graph_id, r.range AS id, s.n_nodes::DOUBLE AS n FROM sound s, range(s.n_nodes) r),
seeds AS (
    SELECT DISTINCT r.graph_id, r.node_id AS id FROM rank_seeds r JOIN sound s USING (graph_id)
    WHERE r.node_id >= 0 AND r.node_id < s.n_nodes
)
"""

# UNION drops pairs already found, so the walk ends though graphs have cycles; the shortest one counts.
HOPS_SQL = SOUND_ARCS + _SEEDS + """,
walk AS (
    WITH RECURSIVE walk(graph_id, id, hops) USING KEY (graph_id, id) AS (
        SELECT graph_id, id, 0::BIGINT FROM seeds
        UNION
        SELECT DISTINCT a.graph_id, a.dst, w.hops + 1
        FROM walk w JOIN arcs a ON a.graph_id = w.graph_id AND a.src = w.id
        WHERE NOT EXISTS (SELECT 1 FROM recurring.walk k WHERE k.graph_id = a.graph_id AND k.id = a.dst)
    )
    SELECT * FROM walk
)
SELECT v.graph_id, v.id, walk.hops FROM v LEFT JOIN walk USING (graph_id, id)
"""

PERSONALISED_RANKS_SQL = SOUND_ARCS + _SEEDS + """,
p AS (
    SELECT v.graph_id, v.id, coalesce(o.out_degree, 0) AS od,
           CASE WHEN s.id IS NULL THEN 0.0 ELSE 1.0 / c.n END::DOUBLE AS p
    FROM v JOIN (SELECT graph_id, count(*) AS n FROM seeds GROUP BY graph_id) c USING (graph_id)
         LEFT JOIN seeds s USING (graph_id, id) LEFT JOIN outd o USING (graph_id, id)
),
pr AS (
    WITH RECURSIVE pr AS (
        SELECT graph_id, id, p, od, p AS rank, false AS done FROM p
        UNION ALL
        SELECT q.graph_id, q.id, q.p, q.od, 0.15 * q.p + 0.85 * coalesce(m.msg, 0.0),
               sqrt(sum(power(0.15 * q.p + 0.85 * coalesce(m.msg, 0.0) - q.rank, 2))
                    OVER (PARTITION BY q.graph_id)) <= 0.01
        FROM pr q LEFT JOIN (
            SELECT x.graph_id, a.dst AS id, sum(x.rank / x.od) AS msg
            FROM pr x JOIN arcs a ON a.graph_id = x.graph_id AND a.src = x.id
            WHERE NOT x.done GROUP BY x.graph_id, a.dst
        ) m ON m.graph_id = q.graph_id AND m.id = q.id
        WHERE NOT q.done
    )
    SELECT * FROM pr
)
SELECT graph_id, id, rank / sum(rank) OVER (PARTITION BY graph_id) AS rank FROM pr WHERE done
"""

LABEL_ROUNDS = 5


def _label_round(i: int) -> str:
    return f""",
label{i + 1} AS (
    SELECT l.graph_id, l.id, coalesce(m.community, l.community) AS community
    FROM label{i} l LEFT JOIN (
        SELECT graph_id, id, arg_max(community, (copies, -community)) AS community FROM (
            SELECT w.graph_id, w.dst AS id, x.community, count(*) AS copies
            FROM ways w JOIN label{i} x ON x.graph_id = w.graph_id AND x.id = w.src
            GROUP BY w.graph_id, w.dst, x.community
        ) GROUP BY graph_id, id
    ) m USING (graph_id, id)
)"""


LABEL_COMMUNITIES_SQL = SOUND_ARCS + """,
ways AS (SELECT graph_id, src, dst FROM arcs UNION ALL SELECT graph_id, dst, src FROM arcs),
label0 AS (SELECT s.graph_id, r.range AS id, r.range AS community FROM sound s, range(s.n_nodes) r)
""" + "".join(_label_round(i) for i in range(LABEL_ROUNDS)) + f"""
SELECT graph_id, id, community FROM label{LABEL_ROUNDS}
"""

TRIANGLE_COUNTS_SQL = SOUND_ARCS + """,
e AS (SELECT DISTINCT graph_id, least(src, dst) AS a, greatest(src, dst) AS b FROM arcs WHERE src <> dst),
tri AS (
    SELECT x.graph_id, x.a, x.b, y.b AS c
    FROM e x JOIN e y ON y.graph_id = x.graph_id AND y.a = x.b
             JOIN e z ON z.graph_id = x.graph_id AND z.a = x.a AND z.b = y.b
),
per AS (
    SELECT graph_id, unnest([a, b, c]) AS id FROM tri
)
SELECT s.graph_id, r.range AS id, count(per.id) AS triangles
FROM (SELECT graph_id, unnest(range(n_nodes)) AS range FROM sound) r JOIN sound s USING (graph_id)
     LEFT JOIN per ON per.graph_id = s.graph_id AND per.id = r.range
GROUP BY s.graph_id, r.range
"""
