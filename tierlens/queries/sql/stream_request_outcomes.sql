SELECT date_trunc('hour', timezone('UTC', requested_at)) AS hour_start, endpoint, status,
    count(*) AS requests, timezone('UTC', max(requested_at)) AS last_requested_at
FROM request_statuses
GROUP BY hour_start, endpoint, status
