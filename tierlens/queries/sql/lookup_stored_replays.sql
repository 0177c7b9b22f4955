SELECT kind, term, count(id) OVER (PARTITION BY kind, term) AS matches,
    id AS replay_id, title, match_time, players, stat_values
FROM (
    SELECT 'id' AS kind, replay_id AS term FROM analysis_requests
    UNION SELECT 'id', unnest(hits).id FROM search_pages
    UNION SELECT 'name', caller_name FROM analysis_requests
) LEFT JOIN (
    SELECT 'id' AS kind, id AS term, * FROM stored_documents
    UNION ALL SELECT 'name', unnest(list_distinct(names)), * FROM stored_documents
) USING (kind, term)
WHERE term IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, term ORDER BY match_time DESC NULLS LAST, id) = 1
