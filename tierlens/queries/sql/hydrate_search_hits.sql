SELECT h.search_id, h.position, f.fetch_id, f.id AS replay_id, f.playlist_id,
    try_cast(f.doc ->> '$.season' AS BIGINT) AS season, f.tier
FROM listed_hits h JOIN fetches f USING (link)
WHERE f.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY h.search_id, h.position ORDER BY f.fetched_at, f.fetch_id) = 1
