SELECT playlist_id, statistic, count(*) AS player_rows, count(*) - count(value) AS null_count,
    null_count / player_rows AS null_rate,
    printf('%.2f%%', floor(10000 * null_count / player_rows + 0.5) / 100) AS rate_text,
    null_count * 50 > player_rows AS dropped
FROM player_values
GROUP BY playlist_id, statistic
