WITH listed AS (
    SELECT replay_id, slot, p.playlist_id, player_id, nullif(match_guid, '') AS match_guid
    FROM players p JOIN replays r ON r.id = p.replay_id
),
tested AS (FROM listed SEMI JOIN test_rows USING (replay_id, player_id)),
training AS (
    FROM listed ANTI JOIN test_rows USING (replay_id, player_id) ANTI JOIN population USING (replay_id, player_id)
)
SELECT t.replay_id, t.slot, t.playlist_id,
    count(*) FILTER (o.replay_id = t.replay_id) AS same_replay,
    count(*) FILTER (o.replay_id != t.replay_id AND o.match_guid = t.match_guid) AS same_match,
    count(*) FILTER (o.player_id = t.player_id) AS same_account,
    CASE
        WHEN bool_or(o.replay_id != t.replay_id AND o.match_guid = t.match_guid AND o.player_id = t.player_id)
            THEN 'copy'
        WHEN same_replay + same_match > 0 THEN 'match'
        WHEN same_account > 0 THEN 'account'
        ELSE 'none'
    END AS leak
FROM tested t LEFT JOIN training o ON o.playlist_id = t.playlist_id
GROUP BY t.replay_id, t.slot, t.playlist_id
