SELECT id AS replay_id, match_guid, uploaded_at,
    first(id) OVER (PARTITION BY match_guid ORDER BY uploaded_at NULLS LAST, id) AS original_id,
    count(*) OVER (PARTITION BY match_guid) AS uploads
FROM (
    SELECT id, match_guid, CASE
        WHEN regexp_full_match(created, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN timezone('UTC', try_cast(created AS TIMESTAMPTZ))
        WHEN regexp_full_match(created, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(created AS TIMESTAMP)
    END AS uploaded_at
    FROM replays
    WHERE match_guid != ''
)
QUALIFY replay_id != original_id
