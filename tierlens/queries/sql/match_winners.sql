SELECT id AS replay_id, blue_goals, orange_goals, winning_team AS winner, blue_goals = orange_goals AS is_draw
FROM matches
WHERE blue_goals IS NOT NULL AND orange_goals IS NOT NULL
