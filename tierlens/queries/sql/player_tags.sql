SELECT replay_id, slot, position, t[1] AS tag, t[2] AS description
FROM (SELECT replay_id, slot, generate_subscripts(earned, 1)::INT AS position, unnest(earned) AS t FROM tagged)
