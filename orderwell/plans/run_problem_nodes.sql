-- Nodes that did not succeed, with upper-case status and the first 80 characters of the message.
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
)
SELECT run_id, upper(status) AS status, unique_id, left(coalesce(message, ''), 80) AS message
FROM flat WHERE status IS NULL OR status NOT IN ('success', 'pass')
