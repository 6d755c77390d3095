r"""Cross-check SQL (DuckDB dialect) for the run-analytics and arc-change jobs.

Each constant computes the same rows as the job of the same name over tables
registered as views under their names; the tests compare the two.
"""

from arcflow.plans.graph_sql import SOUND_ARCS

RECORDS = r"""
WITH s AS (SELECT DISTINCT run_id, tick, pid, rss_bytes, sampled_at FROM rss_samples),
ticks AS (
    SELECT run_id, tick, coalesce(sum(rss_bytes), 0)::BIGINT AS tick_sum, min(sampled_at) AS tick_time
    FROM s GROUP BY run_id, tick
),
peaks AS (SELECT run_id, max(tick_sum)::BIGINT AS peak_rss_bytes, count(*) AS samples FROM ticks GROUP BY run_id),
l AS (SELECT DISTINCT run_id, line_no, line FROM run_logs),
rl AS (
    SELECT run_id,
           max(line_no) FILTER (WHERE starts_with(line, 'RESULT_JSON=')) AS result_line_no,
           arg_max(line, line_no) FILTER (WHERE starts_with(line, 'RESULT_JSON=')) AS line
    FROM l GROUP BY run_id
),
rt AS (
    SELECT run_id, result_line_no,
           regexp_replace(substr(line, 13), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS txt
    FROM rl
),
results AS (
    SELECT run_id, result_line_no,
           CASE WHEN json_valid(txt) THEN CASE WHEN json_type(txt::JSON) = 'OBJECT' THEN txt END END AS payload
    FROM rt
),
rec0 AS (
    SELECT b.run_id, b.engine, b.graph_id, b.returncode::INTEGER AS returncode, b.driver_memory,
           coalesce(p.peak_rss_bytes, 0)::BIGINT AS peak_rss_bytes, coalesce(p.samples, 0)::BIGINT AS samples,
           CASE WHEN b.returncode IS NULL OR b.returncode <> 0 THEN 'child process failed' END AS error,
           r.payload
    FROM bench_runs b LEFT JOIN peaks p USING (run_id) LEFT JOIN results r USING (run_id)
),
records AS (
    SELECT *,
        CASE WHEN peak_rss_bytes >= 1099511627776 THEN printf('%.2f TiB', peak_rss_bytes / 1099511627776.0)
             WHEN peak_rss_bytes >= 1073741824 THEN printf('%.2f GiB', peak_rss_bytes / 1073741824.0)
             WHEN peak_rss_bytes >= 1048576 THEN printf('%.2f MiB', peak_rss_bytes / 1048576.0)
             WHEN peak_rss_bytes >= 1024 THEN printf('%.2f KiB', peak_rss_bytes / 1024.0)
             ELSE printf('%.2f B', peak_rss_bytes::DOUBLE) END AS peak_rss_human,
        CASE WHEN json_type(payload, '$.n_nodes') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(payload, '$.n_nodes') AS BIGINT) END AS n_nodes,
        CASE WHEN json_type(payload, '$.n_edges') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(payload, '$.n_edges') AS BIGINT) END AS n_edges,
        CASE WHEN json_type(payload, '$.directed') = 'BOOLEAN'
             THEN json_extract_string(payload, '$.directed') = 'true' END AS directed,
        CASE WHEN json_type(payload, '$.total_seconds') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(payload, '$.total_seconds') AS DOUBLE) END AS total_seconds,
        CASE WHEN json_type(payload, '$.score_count') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(payload, '$.score_count') AS BIGINT) END AS score_count,
        CASE WHEN json_type(payload, '$.iterations') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(payload, '$.iterations') AS BIGINT) END AS iterations,
        CASE WHEN regexp_extract(lower(trim(driver_memory)), '^([0-9]+(\.[0-9]+)?)([gm])$', 3) = 'g'
             THEN regexp_extract(lower(trim(driver_memory)), '^([0-9]+(\.[0-9]+)?)([gm])$', 1)::DOUBLE
             WHEN regexp_extract(lower(trim(driver_memory)), '^([0-9]+(\.[0-9]+)?)([gm])$', 3) = 'm'
             THEN regexp_extract(lower(trim(driver_memory)), '^([0-9]+(\.[0-9]+)?)([gm])$', 1)::DOUBLE / 1024
        END AS heap_gib
    FROM rec0
)
"""

PEAK_MEMORY_SQL = RECORDS + "SELECT run_id, peak_rss_bytes, samples FROM peaks"

LAST_RESULT_SQL = RECORDS + "SELECT run_id, result_line_no, payload FROM results"

RUN_RECORDS_SQL = RECORDS + """
SELECT run_id, engine, returncode, peak_rss_bytes, peak_rss_human, samples, error,
       n_nodes, n_edges, directed, total_seconds, score_count, iterations, payload
FROM records
"""

RUN_STATUS_SQL = RECORDS + """
SELECT run_id, engine, CASE WHEN returncode = 0 THEN 'ok' ELSE 'failed' END AS status, peak_rss_human,
       CASE WHEN total_seconds IS NULL THEN 'n/a' ELSE printf('%.2fs', total_seconds) END AS total_text
FROM records
"""

RESULTS_SCHEMA_UNION_SQL = RECORDS + """,
k AS (
    SELECT run_id,
           ['engine', 'returncode', 'peak_rss_bytes', 'peak_rss_human', 'samples']
           || coalesce(json_keys(payload), []::VARCHAR[])
           || CASE WHEN error IS NOT NULL THEN ['error'] ELSE []::VARCHAR[] END AS keys
    FROM records
),
e AS (SELECT run_id, unnest(keys) AS key, unnest(generate_series(1, len(keys))) AS idx FROM k),
f AS (SELECT key, min(run_id * 100000 + idx) AS first_seen FROM e GROUP BY key)
SELECT (row_number() OVER (ORDER BY first_seen))::INTEGER AS position, key AS column_name FROM f
"""

MEMORY_BY_CONFIG_SQL = RECORDS + """
SELECT engine, heap_gib, count(*) AS runs,
       count(*) FILTER (WHERE returncode IS NULL OR returncode <> 0) AS failed,
       (count(*) FILTER (WHERE returncode IS NULL OR returncode <> 0))::DOUBLE / count(*) AS failure_rate,
       max(p.peak_rss_bytes) AS max_peak_rss_bytes
FROM records r LEFT JOIN peaks p USING (run_id)
GROUP BY engine, heap_gib
"""

RERUN_COMPARISON_SQL = RECORDS + """,
ok AS (
    SELECT r.*, b.shuffle_partitions, b.reset_probability, b.tol, b.max_iter, b.started_at
    FROM records r JOIN bench_runs b USING (run_id) WHERE r.returncode = 0
)
SELECT run_id, lag(run_id) OVER w AS previous_run_id,
       nullif(total_seconds, 0) / nullif(lag(total_seconds) OVER w, 0) AS time_ratio,
       nullif(peak_rss_bytes, 0) / nullif(lag(peak_rss_bytes) OVER w, 0) AS memory_ratio
FROM ok
WINDOW w AS (PARTITION BY engine, graph_id, heap_gib, shuffle_partitions, reset_probability, tol, max_iter
             ORDER BY started_at, run_id)
QUALIFY lag(run_id) OVER w IS NOT NULL
"""

RESULT_CONSISTENCY_SQL = RECORDS + """,
meta AS (SELECT graph_id, any_value(n_nodes) AS n_nodes, any_value(n_edges) AS n_edges FROM graph_meta GROUP BY graph_id)
SELECT r.run_id, r.graph_id, r.n_nodes AS payload_n_nodes, m.n_nodes AS declared_n_nodes,
       r.n_edges AS payload_n_edges, m.n_edges AS declared_n_edges,
       coalesce(r.n_nodes = m.n_nodes AND r.n_edges = m.n_edges, false) AS consistent
FROM records r LEFT JOIN meta m USING (graph_id)
WHERE r.payload IS NOT NULL
"""

LOG_ERROR_CLASSES_SQL = RECORDS + r""",
fe AS (
    SELECT run_id, min(line_no) AS line_no, arg_min(line, line_no) AS line
    FROM l WHERE contains(line, 'Error:') GROUP BY run_id
)
SELECT run_id, line_no, regexp_extract(line, '([A-Za-z0-9._$]*)Error:', 1) || 'Error' AS error_class,
       regexp_replace(substr(line, instr(line, 'Error:') + 6), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS message
FROM fe
"""

SLOWEST_RUNS_SQL = RECORDS + """
SELECT engine, position::INTEGER AS position, run_id, graph_id, total_seconds FROM (
    SELECT *, row_number() OVER (PARTITION BY engine ORDER BY total_seconds DESC, run_id) AS position
    FROM records WHERE returncode = 0 AND total_seconds IS NOT NULL
) WHERE position <= 5
"""

SAMPLING_COVERAGE_SQL = RECORDS + """
SELECT run_id, count(DISTINCT tick) AS ticks, max(tick) AS max_tick,
       max(tick) + 1 - count(DISTINCT tick) AS missing_ticks, count(DISTINCT pid) AS processes,
       count(*) FILTER (WHERE rss_bytes IS NULL) AS unreadable
FROM (SELECT DISTINCT run_id, tick, pid, rss_bytes FROM rss_samples) GROUP BY run_id
"""

RSS_PER_SECOND_SQL = RECORDS + """,
t0 AS (SELECT run_id, min(tick_time) AS t0 FROM ticks GROUP BY run_id)
SELECT run_id, floor((epoch_us(tick_time) - epoch_us(t0)) / 1000000)::BIGINT AS second,
       max(tick_sum) AS rss_bytes, count(*) AS ticks
FROM ticks JOIN t0 USING (run_id) GROUP BY ALL
"""

PHASE_DURATIONS_SQL = """
WITH m AS (SELECT DISTINCT run_id, seq, trim(phase) AS phase, ts FROM phase_marks WHERE ts IS NOT NULL),
w AS (SELECT *, lag(ts) OVER (PARTITION BY run_id ORDER BY seq) AS prev FROM m),
ps AS (
    SELECT run_id, phase, sum((epoch_us(ts) - epoch_us(prev)) / 1e6) AS secs
    FROM w WHERE prev IS NOT NULL GROUP BY run_id, phase
),
mp AS (SELECT run_id, map_from_entries(list(struct_pack(k := phase, v := secs))) AS phase_seconds FROM ps GROUP BY run_id),
pr AS (
    SELECT run_id, count(*) AS marks, arg_min(phase, seq) AS first_phase, arg_max(phase, seq) AS last_phase,
           (epoch_us(arg_max(ts, seq)) - epoch_us(arg_min(ts, seq))) / 1e6 AS total_seconds
    FROM m GROUP BY run_id
)
SELECT pr.*, coalesce(mp.phase_seconds, MAP {}::MAP(VARCHAR, DOUBLE)) AS phase_seconds
FROM pr LEFT JOIN mp USING (run_id)
"""

PHASE_TIME_SHARE_SQL = """
WITH m AS (SELECT DISTINCT run_id, seq, trim(phase) AS phase, ts FROM phase_marks WHERE ts IS NOT NULL),
w AS (SELECT *, lag(ts) OVER (PARTITION BY run_id ORDER BY seq) AS prev FROM m),
ps AS (
    SELECT run_id, phase, sum((epoch_us(ts) - epoch_us(prev)) / 1e6) AS secs
    FROM w WHERE prev IS NOT NULL GROUP BY run_id, phase
),
pr AS (
    SELECT run_id, (epoch_us(arg_max(ts, seq)) - epoch_us(arg_min(ts, seq))) / 1e6 AS total_seconds
    FROM m GROUP BY run_id
),
ok AS (
    SELECT b.run_id, b.engine, pr.total_seconds FROM bench_runs b JOIN pr USING (run_id)
    WHERE b.returncode = 0 AND pr.total_seconds > 0
),
tot AS (SELECT engine, sum(total_seconds) AS engine_total FROM ok GROUP BY engine)
SELECT ok.engine, ps.phase, count(DISTINCT ok.run_id) AS runs, sum(ps.secs) / any_value(tot.engine_total) AS share
FROM ok JOIN ps USING (run_id) JOIN tot USING (engine)
GROUP BY ok.engine, ps.phase
"""

PEAK_TICK_BREAKDOWN_SQL = RECORDS + """,
pk AS (
    SELECT run_id, tick, tick_sum FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY tick_sum DESC, tick) AS rn FROM ticks
    ) WHERE rn = 1
)
SELECT s.run_id, s.pid, s.tick, s.rss_bytes,
       CASE WHEN pk.tick_sum <> 0 THEN s.rss_bytes / pk.tick_sum END AS share
FROM (SELECT DISTINCT run_id, tick, pid, rss_bytes FROM rss_samples) s
JOIN pk ON pk.run_id = s.run_id AND pk.tick = s.tick
WHERE s.rss_bytes IS NOT NULL
"""

ENGINE_SPEEDUP_SQL = RECORDS + """,
med AS (
    SELECT graph_id, engine, count(*) AS ok_runs, quantile_cont(total_seconds, 0.5) AS median_total_seconds
    FROM records WHERE returncode = 0 AND total_seconds IS NOT NULL GROUP BY graph_id, engine
)
SELECT m.graph_id, m.engine, m.ok_runs, m.median_total_seconds,
       n.median_total_seconds / m.median_total_seconds AS speedup_vs_native
FROM med m LEFT JOIN med n ON n.graph_id = m.graph_id AND n.engine = 'native_csr'
"""

MEMORY_ALERTS_SQL = RECORDS + """,
h AS (SELECT run_id, heap_gib * 1073741824.0 AS heap FROM records WHERE heap_gib IS NOT NULL),
hit AS (SELECT t.run_id, t.tick, t.tick_sum, h.heap FROM ticks t JOIN h USING (run_id) WHERE t.tick_sum >= 0.9 * h.heap)
SELECT run_id, min(tick) AS tick, arg_min(tick_sum, tick) AS rss_bytes, floor(any_value(heap))::BIGINT AS heap_bytes
FROM hit GROUP BY run_id
"""

BENCHMARK_COMPARE_SQL = RECORDS + """
SELECT graph_id, engine, count(*) AS runs,
       count(*) FILTER (WHERE returncode IS NULL OR returncode <> 0) AS failed,
       count(*) FILTER (WHERE returncode = 0) AS ok_runs,
       min(total_seconds) FILTER (WHERE returncode = 0) AS best_total_seconds,
       max(peak_rss_bytes) AS max_peak_rss_bytes,
       count(*) FILTER (WHERE returncode IS NULL OR returncode <> 0) = 0 AS all_ok
FROM records GROUP BY graph_id, engine
"""

CHANGES = """
WITH ch AS (
    SELECT change_id, any_value(graph_id) AS graph_id, any_value(src) AS src, any_value(dst) AS dst,
           lower(trim(any_value(op))) AS op, any_value(event_time) AS event_time,
           any_value(ingest_time) AS ingest_time
    FROM arc_changes GROUP BY change_id
)
"""

ARC_CHANGE_DEDUP_SQL = CHANGES + "SELECT change_id, graph_id, src, dst, op, event_time, ingest_time FROM ch"

STREAMING_DEGREE_COUNTS_SQL = CHANGES + """
SELECT graph_id, id,
       count(*) FILTER (WHERE role = 'out' AND op = 'add') AS adds_out,
       count(*) FILTER (WHERE role = 'out' AND op = 'remove') AS removes_out,
       count(*) FILTER (WHERE role = 'in' AND op = 'add') AS adds_in,
       count(*) FILTER (WHERE role = 'in' AND op = 'remove') AS removes_in
FROM (
    SELECT graph_id, src AS id, 'out' AS role, op FROM ch
    UNION ALL SELECT graph_id, dst AS id, 'in' AS role, op FROM ch
) GROUP BY graph_id, id
"""

WINDOWED_ARC_ACTIVITY_SQL = CHANGES + """
SELECT graph_id, date_trunc('hour', event_time) AS window_start,
       count(*) FILTER (WHERE NOT late AND op = 'add') AS adds,
       count(*) FILTER (WHERE NOT late AND op = 'remove') AS removes,
       count(*) FILTER (WHERE late) AS late
FROM (SELECT *, ingest_time - event_time > INTERVAL 2 HOUR AS late FROM ch)
GROUP BY graph_id, window_start
"""

DAILY_ARC_CHANGES_SQL = CHANGES + """
SELECT graph_id, event_time::DATE AS day,
       count(*) FILTER (WHERE op = 'add') AS adds,
       count(*) FILTER (WHERE op = 'remove') AS removes,
       count(DISTINCT src) AS active_sources
FROM ch GROUP BY graph_id, day
"""

ARC_CHANGES_APPLY_SQL = SOUND_ARCS + """,
ch AS (
    SELECT change_id, any_value(graph_id) AS graph_id, any_value(src) AS src, any_value(dst) AS dst,
           lower(trim(any_value(op))) AS op, any_value(event_time) AS event_time
    FROM arc_changes GROUP BY change_id
),
g AS (SELECT graph_id, n_nodes FROM sound WHERE graph_id IN (SELECT graph_id FROM ch)),
start_pairs AS (SELECT DISTINCT graph_id, src, dst FROM arcs WHERE graph_id IN (SELECT graph_id FROM g)),
valid AS (
    SELECT ch.* FROM ch JOIN g USING (graph_id)
    WHERE ch.src >= 0 AND ch.src < g.n_nodes AND ch.dst >= 0 AND ch.dst < g.n_nodes
),
latest AS (
    SELECT graph_id, src, dst, op FROM (
        SELECT *, row_number() OVER (PARTITION BY graph_id, src, dst ORDER BY event_time DESC, change_id DESC) AS rn
        FROM valid
    ) WHERE rn = 1
)
SELECT graph_id, src, dst FROM start_pairs ANTI JOIN latest USING (graph_id, src, dst)
UNION ALL
SELECT graph_id, src, dst FROM latest WHERE op = 'add'
"""

CHANGED_GRAPH_RANK_SQL = ARC_CHANGES_APPLY_SQL.rsplit("SELECT graph_id, src, dst FROM start_pairs", 1)[0] + """,
cur AS (
    SELECT graph_id, src, dst FROM start_pairs ANTI JOIN latest USING (graph_id, src, dst)
    UNION ALL
    SELECT graph_id, src, dst FROM latest WHERE op = 'add'
),
cod AS (SELECT graph_id, src AS id, count(*) AS od FROM cur GROUP BY graph_id, src),
cv AS (
    SELECT g.graph_id, r.range AS id, g.n_nodes::DOUBLE AS n, coalesce(cod.od, 0) AS od
    FROM g, range(g.n_nodes) r LEFT JOIN cod ON cod.graph_id = g.graph_id AND cod.id = r.range
),
cr AS (
    WITH RECURSIVE cr AS (
        SELECT graph_id, id, n, od, 1.0 / n AS rank, 0 AS it, false AS done FROM cv
        UNION ALL
        SELECT p.graph_id, p.id, p.n, p.od, 0.15 / p.n + 0.85 * coalesce(m.msg, 0.0), p.it + 1,
               sqrt(sum(power(0.15 / p.n + 0.85 * coalesce(m.msg, 0.0) - p.rank, 2))
                    OVER (PARTITION BY p.graph_id)) <= 0.01
        FROM cr p LEFT JOIN (
            SELECT q.graph_id, a.dst AS id, sum(q.rank / q.od) AS msg
            FROM cr q JOIN cur a ON a.graph_id = q.graph_id AND a.src = q.id
            WHERE NOT q.done GROUP BY q.graph_id, a.dst
        ) m ON m.graph_id = p.graph_id AND m.id = p.id
        WHERE NOT p.done
    )
    SELECT * FROM cr
)
SELECT graph_id, id, rank / sum(rank) OVER (PARTITION BY graph_id) AS rank FROM cr WHERE done
"""
