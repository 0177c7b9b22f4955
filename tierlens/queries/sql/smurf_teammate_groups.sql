WITH RECURSIVE links AS (
    SELECT a.player_id, b.player_id AS mate
    FROM players a JOIN players b USING (replay_id, team)
    WHERE a.player_id != b.player_id
    GROUP BY ALL
    HAVING count(DISTINCT replay_id) >= 2
), reach AS (
    SELECT player_id, player_id AS origin FROM links GROUP BY player_id HAVING player_id < min(mate)
    UNION
    SELECT mate, origin FROM reach JOIN links USING (player_id) WHERE mate > origin
), members AS (
    SELECT player_id, min(origin) AS group_id,
        (SELECT count(*) FROM links l WHERE l.player_id = r.player_id) AS mates,
        player_id IN (SELECT player_id FROM predictions WHERE predicted_tier - tier > 5) AS flagged
    FROM reach r
    GROUP BY player_id
)
SELECT player_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, mates, flagged,
    count(*) FILTER (flagged) OVER (PARTITION BY group_id) AS flagged_in_group
FROM members
