-- Run ids whose uploaded run-result document is not valid JSON.
SELECT DISTINCT run_id FROM run_results WHERE NOT json_valid(document)
