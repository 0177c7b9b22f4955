SELECT link, count(*) AS listings, timezone('UTC', min(searched_at)) AS first_listed_at,
    (SELECT count(*) FROM fetches f WHERE f.link = h.link) AS attempts,
    (SELECT f.status_code FROM fetches f WHERE f.link = h.link
        ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1) AS last_status
FROM listed_hits h
WHERE link IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM replays r WHERE r.id = h.id)
    AND NOT EXISTS (SELECT 1 FROM fetches f WHERE f.link = h.link AND f.id IS NOT NULL)
GROUP BY link
