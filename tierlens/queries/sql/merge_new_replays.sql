SELECT *, (SELECT count(*) FROM fetches f WHERE f.id = store.id) AS copies
FROM (
    SELECT id, 'stored' AS origin, NULL::BIGINT AS fetch_id, playlist_id, title FROM replays
    UNION ALL
    SELECT id, 'new', fetch_id, playlist_id, title FROM first_copies
) store
