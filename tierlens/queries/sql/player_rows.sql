SELECT replay_id, slot, id, date, playlist_id, team, tier, mvp, winner,
    list_count(numbers)::INT AS value_count, coalesce(list_sum(numbers), 0) AS value_sum
FROM (SELECT *, [duration, start_time, end_time, ${statistic_values}] AS numbers FROM players)
