SELECT fetch_id,
    CASE
        WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
        WHEN doc IS NULL THEN 'malformed'
        WHEN f.id IS NULL THEN 'no_id'
        ELSE 'ok'
    END AS outcome,
    d.* EXCLUDE (fetch_id, date)
FROM fetches f LEFT JOIN (
    SELECT fetch_id, id, playlist_id, title, tier,
        try_cast(doc ->> '$.blue.stats.core.goals' AS BIGINT) AS blue_goals,
        try_cast(doc ->> '$.orange.stats.core.goals' AS BIGINT) AS orange_goals,
        doc ->> '$.date' AS date,
        CASE
            WHEN regexp_full_match(date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN timezone('UTC', try_cast(date AS TIMESTAMPTZ))
            WHEN regexp_full_match(date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(date AS TIMESTAMP)
        END AS match_time,
        len(roster)::INT AS players,
        len(list_filter(
            flatten(list_transform(roster, lambda p: json_extract_string(p, [${statistic_paths}]))),
            lambda v: v IN ('true', 'false') OR NOT isnan(try_cast(v AS DOUBLE))
        ))::INT AS stat_values
    FROM fetches
    WHERE id IS NOT NULL
) d USING (fetch_id)
