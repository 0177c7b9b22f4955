SELECT id, fetch_id, playlist_id, title, tier, len(roster)::INT AS players
FROM unseen_fetches
WHERE link IN (
    SELECT h.link
    FROM listed_hits h JOIN grid g USING (season, playlist_id)
    WHERE h.pro AND h.min_rank = g.rank_id AND h.max_rank = g.rank_id
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) = 1
