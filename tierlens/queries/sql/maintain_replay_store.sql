SELECT 2 AS version, id, title, players, stat_values
FROM stored_documents
WHERE fetched_at IS NULL OR epoch(fetched_at) < epoch(TIMESTAMP '2025-01-10')
UNION ALL
SELECT 4, id, title, players, stat_values FROM stored_documents
