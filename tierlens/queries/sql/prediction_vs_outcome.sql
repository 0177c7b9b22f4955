WITH decided AS (
    SELECT s.playlist_id, s.replay_id,
        avg(predicted_tier) FILTER (winner) AS winners,
        avg(predicted_tier) FILTER (NOT winner) AS losers,
        bool_or(is_best AND winner) AS best_won,
        bool_or(is_best AND stats_core_mvp) AS best_was_mvp
    FROM scored s JOIN matches m ON m.id = s.replay_id
    WHERE m.blue_goals != m.orange_goals
    GROUP BY ALL
)
SELECT playlist_id, count(*) AS matches,
    count(*) FILTER (winners != losers) AS with_favourite,
    count(*) FILTER (winners > losers) AS favourite_wins,
    favourite_wins / nullif(with_favourite, 0) AS favourite_win_rate,
    count(*) FILTER (best_won) AS best_on_winner,
    count(*) FILTER (best_was_mvp) AS best_is_mvp
FROM decided
WHERE winners IS NOT NULL AND losers IS NOT NULL
GROUP BY playlist_id
