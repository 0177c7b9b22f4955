SELECT playlist_id, count(*) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
    CASE
        WHEN count(*) = 1 THEN NULL
        WHEN min(tier) = max(tier) THEN (avg(e * e) = 0)::DOUBLE
        ELSE 1 - avg(e * e) / var_pop(tier)
    END AS r2,
    CASE
        WHEN min(tier) = max(tier) THEN (min(e) = max(e))::DOUBLE
        ELSE 1 - var_pop(e) / var_pop(tier)
    END AS explained_variance,
    max(abs(e)) AS max_error,
    avg((round_even(raw_prediction, 0) = tier)::INT) AS accuracy
FROM (SELECT *, tier - raw_prediction AS e FROM predictions)
SEMI JOIN test_rows USING (replay_id, player_id)
GROUP BY playlist_id
