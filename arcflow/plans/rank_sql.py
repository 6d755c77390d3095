"""Cross-check SQL (DuckDB dialect) for the ranking jobs: recursive CTEs, one row per
vertex and round, each graph stopping on its own rule.  Used by the tests."""

from arcflow.plans.graph_sql import SOUND_ARCS

_ALL_VERTICES = """,
v AS (SELECT s.graph_id, r.range AS id, s.n_nodes::DOUBLE AS n FROM sound s, range(s.n_nodes) r),
vo AS (SELECT v.graph_id, v.id, v.n, coalesce(o.out_degree, 0) AS od FROM v LEFT JOIN outd o USING (graph_id, id))
"""

# Norm-stopped: all vertices, stop after the first round with L2 change <= 0.01.
_NORM_CTES = """,
pr AS (
    WITH RECURSIVE pr AS (
        SELECT graph_id, id, n, od, 1.0 / n AS rank, NULL::DOUBLE AS prev, 0 AS it, false AS done FROM vo
        UNION ALL
        SELECT p.graph_id, p.id, p.n, p.od, 0.15 / p.n + 0.85 * coalesce(m.msg, 0.0), p.rank, p.it + 1,
               sqrt(sum(power(0.15 / p.n + 0.85 * coalesce(m.msg, 0.0) - p.rank, 2))
                    OVER (PARTITION BY p.graph_id)) <= 0.01
        FROM pr p LEFT JOIN (
            SELECT q.graph_id, a.dst AS id, sum(q.rank / q.od) AS msg
            FROM pr q JOIN arcs a ON a.graph_id = q.graph_id AND a.src = q.id
            WHERE NOT q.done GROUP BY q.graph_id, a.dst
        ) m ON m.graph_id = p.graph_id AND m.id = p.id
        WHERE NOT p.done
    )
    SELECT * FROM pr
),
norm AS (SELECT graph_id, id, rank / sum(rank) OVER (PARTITION BY graph_id) AS rank FROM pr WHERE done)
"""
_NORM = SOUND_ARCS + _ALL_VERTICES + _NORM_CTES

NORM_RANKS_SQL = _NORM + "SELECT graph_id, id, rank FROM norm"

PAGERANK_STATS_SQL = _NORM + """
SELECT s.graph_id, coalesce(max(pr.it), 0)::INTEGER AS iterations, s.n_nodes AS score_count
FROM sound s LEFT JOIN pr ON pr.graph_id = s.graph_id GROUP BY s.graph_id, s.n_nodes
"""

CONVERGENCE_TRACE_SQL = _NORM + """
SELECT graph_id, it::INTEGER AS round, sum(rank) AS mass, sqrt(sum(power(rank - prev, 2))) AS l2_change,
       max(abs(rank - prev)) AS max_change
FROM pr WHERE it > 0 GROUP BY graph_id, it
"""

# Vote-stopped: vertices with out-arcs, stop after the first round where no vertex moved more than 0.01.
_VOTE_CTES = """,
vs AS (SELECT o.graph_id, o.id, s.n_nodes::DOUBLE AS n, o.out_degree AS od FROM outd o JOIN sound s USING (graph_id)),
vr AS (
    WITH RECURSIVE vr AS (
        SELECT graph_id, id, n, od, 1.0 / n AS rank, 0 AS it, false AS done FROM vs
        UNION ALL
        SELECT p.graph_id, p.id, p.n, p.od, 0.15 / p.n + 0.85 * coalesce(m.msg, 0.0), p.it + 1,
               max(abs(0.15 / p.n + 0.85 * coalesce(m.msg, 0.0) - p.rank)) OVER (PARTITION BY p.graph_id) <= 0.01
        FROM vr p LEFT JOIN (
            SELECT q.graph_id, a.dst AS id, sum(q.rank / q.od) AS msg
            FROM vr q JOIN arcs a ON a.graph_id = q.graph_id AND a.src = q.id
            WHERE NOT q.done GROUP BY q.graph_id, a.dst
        ) m ON m.graph_id = p.graph_id AND m.id = p.id
        WHERE NOT p.done
    )
    SELECT * FROM vr
),
vote AS (SELECT graph_id, id, od AS out_degree, rank FROM vr WHERE done)
"""
_VOTE = SOUND_ARCS + _VOTE_CTES

VOTE_RANKS_SQL = _VOTE + "SELECT graph_id, id, out_degree, rank FROM vote"

RANK_MASS_SQL = _VOTE + """
SELECT s.graph_id, count(vote.id) AS ranked, s.n_nodes - count(vote.id) AS dropped,
       coalesce(sum(vote.rank), 0.0) AS rank_sum, 1.0 - coalesce(sum(vote.rank), 0.0) AS leaked
FROM sound s LEFT JOIN vote USING (graph_id) GROUP BY s.graph_id, s.n_nodes
"""

# Fixed rounds: r = 1, ten rounds of r = 0.15 + 0.85 * S, rescaled to sum to N.
FIXED_RANKS_SQL = SOUND_ARCS + _ALL_VERTICES + """,
fr AS (
    WITH RECURSIVE fr AS (
        SELECT graph_id, id, n, od, 1.0::DOUBLE AS rank, 0 AS it FROM vo
        UNION ALL
        SELECT p.graph_id, p.id, p.n, p.od, 0.15 + 0.85 * coalesce(m.msg, 0.0), p.it + 1
        FROM fr p LEFT JOIN (
            SELECT q.graph_id, a.dst AS id, sum(q.rank / q.od) AS msg
            FROM fr q JOIN arcs a ON a.graph_id = q.graph_id AND a.src = q.id
            GROUP BY q.graph_id, a.dst
        ) m ON m.graph_id = p.graph_id AND m.id = p.id
        WHERE p.it < 10
    )
    SELECT * FROM fr
)
SELECT graph_id, id, rank * n / sum(rank) OVER (PARTITION BY graph_id) AS rank FROM fr WHERE it = 10
"""

# Delta propagation: r = d = 0.15 in round 1; later only vertices updated in the previous
# round with d > 0.01 send d / out_degree; stop when nothing would be sent.
DELTA_RANKS_SQL = SOUND_ARCS + _ALL_VERTICES + """,
dr AS (
    WITH RECURSIVE dr AS (
        SELECT graph_id, id, n, od, 0.15::DOUBLE AS rank, 0.15::DOUBLE AS d, true AS upd, 1 AS it,
               count(*) FILTER (WHERE od > 0 AND 0.15 > 0.01) OVER (PARTITION BY graph_id) = 0 AS done
        FROM vo
        UNION ALL
        SELECT p.graph_id, p.id, p.n, p.od,
               CASE WHEN m.msg IS NOT NULL THEN p.rank + 0.85 * m.msg ELSE p.rank END,
               CASE WHEN m.msg IS NOT NULL THEN 0.85 * m.msg ELSE p.d END,
               m.msg IS NOT NULL, p.it + 1,
               count(*) FILTER (WHERE m.msg IS NOT NULL AND 0.85 * m.msg > 0.01 AND p.od > 0)
                   OVER (PARTITION BY p.graph_id) = 0
        FROM dr p LEFT JOIN (
            SELECT q.graph_id, a.dst AS id, sum(q.d / q.od) AS msg
            FROM dr q JOIN arcs a ON a.graph_id = q.graph_id AND a.src = q.id
            WHERE NOT q.done AND q.upd AND q.d > 0.01 GROUP BY q.graph_id, a.dst
        ) m ON m.graph_id = p.graph_id AND m.id = p.id
        WHERE NOT p.done
    )
    SELECT * FROM dr
)
SELECT graph_id, id, rank * n / sum(rank) OVER (PARTITION BY graph_id) AS rank FROM dr WHERE done
"""

_MAPPED_NORM = _NORM + """,
nm AS (SELECT DISTINCT graph_id, node_id, user_id FROM node_map),
mapped AS (SELECT DISTINCT graph_id FROM nm WHERE graph_id IN (SELECT graph_id FROM sound)),
mr AS (SELECT * FROM norm WHERE graph_id IN (SELECT graph_id FROM mapped))
"""

TOP_USERS_SQL = _MAPPED_NORM + """
SELECT t.graph_id, t.position::INTEGER AS position, t.id, t.rank, nm.user_id, p.handle
FROM (
    SELECT *, row_number() OVER (PARTITION BY graph_id ORDER BY rank DESC, id) AS position FROM mr
) t
LEFT JOIN nm ON nm.graph_id = t.graph_id AND nm.node_id = t.id
LEFT JOIN user_profiles p ON p.user_id = nm.user_id
WHERE t.position <= 10
"""

RANK_BY_COUNTRY_SQL = _MAPPED_NORM + """
SELECT mr.graph_id, upper(trim(p.country)) AS country, count(*) AS vertices, sum(mr.rank) AS rank_sum
FROM mr LEFT JOIN nm ON nm.graph_id = mr.graph_id AND nm.node_id = mr.id
LEFT JOIN user_profiles p ON p.user_id = nm.user_id
GROUP BY mr.graph_id, upper(trim(p.country))
"""

VARIANT_AGREEMENT_SQL = SOUND_ARCS + _ALL_VERTICES + _NORM_CTES + _VOTE_CTES + """,
tv AS (SELECT graph_id, id FROM (
    SELECT *, row_number() OVER (PARTITION BY graph_id ORDER BY rank DESC, id) AS k FROM vote) WHERE k <= 100),
tn AS (SELECT graph_id, id FROM (
    SELECT *, row_number() OVER (PARTITION BY graph_id ORDER BY rank DESC, id) AS k FROM norm) WHERE k <= 100),
cv AS (SELECT graph_id, count(*) AS nv FROM tv GROUP BY graph_id),
cn AS (SELECT graph_id, count(*) AS nn FROM tn GROUP BY graph_id),
ov AS (SELECT graph_id, count(*) AS overlap FROM tv JOIN tn USING (graph_id, id) GROUP BY graph_id)
SELECT s.graph_id, least(coalesce(nv, 0), coalesce(nn, 0)) AS compared, coalesce(overlap, 0) AS overlap,
       CASE WHEN least(coalesce(nv, 0), coalesce(nn, 0)) > 0
            THEN coalesce(overlap, 0)::DOUBLE / least(coalesce(nv, 0), coalesce(nn, 0)) END AS agreement
FROM sound s LEFT JOIN cv USING (graph_id) LEFT JOIN cn USING (graph_id) LEFT JOIN ov USING (graph_id)
"""
