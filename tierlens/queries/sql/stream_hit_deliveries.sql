SELECT DISTINCT search_id, fetch_id, link, (epoch_us(fetched_at) - epoch_us(searched_at)) / 1e6 AS wait_seconds
FROM listed_hits JOIN replay_fetches f USING (link)
WHERE f.status_code = 200 AND wait_seconds BETWEEN 0 AND 3600
