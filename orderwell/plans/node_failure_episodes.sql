-- Unbroken series of a node's failed production runs, with the run that ended each.
WITH uploads AS (
    SELECT DISTINCT run_id, generated_at, document FROM run_results WHERE target_name = 'prod' AND json_valid(document)
),
nodes AS (
    SELECT run_id, generated_at, n ->> 'unique_id' AS unique_id, n ->> 'status' AS status
    FROM (SELECT run_id, generated_at, unnest(CAST(json_extract(document, '$.results') AS JSON[])) AS n FROM uploads)
),
seen AS (
    SELECT unique_id, run_id, generated_at, bool_or(status IN ('error', 'fail')) AS failed
    FROM nodes WHERE unique_id IS NOT NULL AND status IN ('error', 'fail', 'success', 'pass', 'warn')
    GROUP BY ALL
),
series AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY unique_id ORDER BY generated_at, run_id) AS good_before FROM seen
)
SELECT unique_id, arg_min(run_id, (generated_at, run_id)) FILTER (failed) AS first_failed_run,
       min(generated_at) FILTER (failed) AS failing_since, count(*) FILTER (failed) AS failed_runs,
       (SELECT min(g.generated_at) FROM series g
        WHERE g.unique_id = s.unique_id AND NOT g.failed AND g.good_before = s.good_before + 1) AS recovered_at
FROM series s GROUP BY unique_id, good_before HAVING count(*) FILTER (failed) > 0
