WITH teams AS (
    SELECT id AS replay_id, unnest(['blue', 'orange']) AS team, unnest([blue, orange]) AS side FROM replays
), checks AS (
    SELECT replay_id, team, field, (to_json(side.stats.core) ->> field)::BIGINT AS team_value,
        list_transform(coalesce(side.players, []), lambda p: (to_json(p.stats.core) ->> field)::BIGINT) AS own
    FROM teams, unnest(['goals', 'shots', 'saves', 'assists', 'score']) AS t(field)
)
SELECT replay_id, team, field, team_value, coalesce(list_sum(own), 0)::BIGINT AS player_sum,
    (len(own) - list_count(own))::INT AS players_missing
FROM checks
WHERE team_value != player_sum
