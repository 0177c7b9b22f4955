SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', fetched_at)) - to_minutes(15 * back) AS period_start,
    count(*) AS fetches,
    count(*) FILTER (status_code IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (status_code = 429) AS throttled,
    count(*) / 490 AS budget_used
FROM replay_fetches, range(4) AS t(back)
GROUP BY period_start
