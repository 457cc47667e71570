-- The five slowest nodes of each run, named by the third dotted part of the id.
WITH flat AS (
WITH docs AS (
    SELECT DISTINCT run_id, document FROM run_results WHERE json_valid(document)
),
parsed AS (
    SELECT run_id,
           from_json(document, '{"results": [{"unique_id": "VARCHAR", "status": "VARCHAR",
                                "execution_time": "DOUBLE", "message": "VARCHAR"}]}') AS doc
    FROM docs
),
nodes AS (
    SELECT run_id, unnest(range(len(doc.results))) AS position, doc FROM parsed
)
SELECT DISTINCT run_id, position::INTEGER AS position,
       doc.results[position + 1].unique_id AS unique_id,
       doc.results[position + 1].status AS status,
       doc.results[position + 1].execution_time AS execution_time,
       doc.results[position + 1].message AS message
FROM nodes
),
ranked AS (
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY execution_time DESC NULLS LAST, position) AS rank,
           split_part(unique_id, '.', 3) AS node, execution_time
    FROM flat
)
SELECT run_id, rank::INTEGER AS rank, CASE WHEN node = '' THEN NULL ELSE node END AS node, execution_time
FROM ranked WHERE rank <= 5
