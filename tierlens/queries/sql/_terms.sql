WITH RECURSIVE
-- Every replay with both rosters as one list, its match time, and what makes it invalid, if anything.
matches AS (
    SELECT *,
        coalesce(blue.players, []) || coalesce(orange.players, []) AS roster,
        coalesce(len(blue.players), 0) AS blue_size,
        blue.stats.core.goals AS blue_goals,
        orange.stats.core.goals AS orange_goals,
        CASE WHEN blue_goals > orange_goals THEN 'blue' ELSE 'orange' END AS winning_team,
        CASE
            WHEN regexp_full_match(date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN timezone('UTC', try_cast(date AS TIMESTAMPTZ))
            WHEN regexp_full_match(date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(date AS TIMESTAMP)
        END AS match_time,
        CASE
            WHEN playlist_id IS NULL THEN 'no_playlist'
            WHEN min_rank.tier IS NULL THEN 'no_tier'
            WHEN blue_goals IS NULL OR orange_goals IS NULL THEN 'no_goals'
            WHEN len(roster) = 0 THEN 'no_players'
            WHEN len(list_filter(roster, lambda x: x.id.platform IS NULL OR x.id.id IS NULL)) > 0
                THEN 'no_player_id'
        END AS flaw
    FROM replays
),
routes AS (
    SELECT id AS replay_id, playlist_id, winning_team,
        CASE WHEN playlist_id NOT IN (SELECT playlist_id FROM tier_models)
            THEN 'unsupported_playlist' ELSE flaw END AS reason
    FROM matches
),
entries AS (
    SELECT id AS replay_id, playlist_id, date, duration, min_rank.tier AS tier, match_time, flaw,
        winning_team, blue_size, unnest(roster) AS p, (generate_subscripts(roster, 1) - 1)::INT AS slot
    FROM matches
),
players AS (
    SELECT replay_id, slot, playlist_id, tier, date, duration, match_time, p.name AS name,
        p.id.platform || '.' || p.id.id AS player_id,
        replay_id || '.' || player_id AS id,
        CASE WHEN slot < blue_size THEN 'blue' ELSE 'orange' END AS team,
        team = winning_team AS winner,
        coalesce(p.mvp, false) AS mvp,
        nullif(p.start_time, 'NaN'::DOUBLE) AS start_time,
        nullif(p.end_time, 'NaN'::DOUBLE) AS end_time,
        ${flat_statistics}
    FROM entries
    WHERE flaw IS NULL
),
player_values AS (
    SELECT replay_id, slot, playlist_id, tier,
        unnest([${statistic_names}]) AS statistic, unnest([${statistic_values}]) AS value
    FROM players
),
peer_values AS (
    SELECT playlist_id, tier,
        unnest([${statistic_names}]) AS statistic, unnest([${statistic_values}]) AS value
    FROM population
),
peer_lists AS (
    SELECT playlist_id, tier, statistic, list(value) AS peers
    FROM peer_values
    WHERE value IS NOT NULL
    GROUP BY ALL
),
-- A value's average rank, as a share, when it alone is added to its cohort.
cohort_ranks AS NOT MATERIALIZED (
    SELECT replay_id, slot, statistic,
        CASE WHEN value IS NULL THEN NULL WHEN peers IS NULL THEN 1 ELSE
            (len(list_filter(peers, lambda x: x < value))
                + len(list_filter(peers, lambda x: x <= value)) + 2) / (2 * len(peers) + 2)
        END AS percentile
    FROM player_values LEFT JOIN peer_lists USING (playlist_id, tier, statistic)
),
-- A value's average rank, as a share, among all player rows of its playlist and tier.
corpus_ranks AS NOT MATERIALIZED (
    SELECT replay_id, slot, statistic,
        CASE WHEN value IS NOT NULL THEN
            (rank() OVER (series ORDER BY value) + count(value) OVER (series ORDER BY value))
                / (2 * count(value) OVER series)
        END AS percentile
    FROM player_values
    WINDOW series AS (PARTITION BY playlist_id, tier, statistic)
),
role_percentiles AS (
    SELECT replay_id, slot,
        max(percentile) FILTER (statistic = 'stats_core_goals') AS goals_pct,
        max(percentile) FILTER (statistic = 'stats_core_saves') AS saves_pct,
        max(percentile) FILTER (statistic = 'stats_core_assists') AS assists_pct
    FROM cohort_ranks
    WHERE statistic IN ('stats_core_goals', 'stats_core_saves', 'stats_core_assists')
    GROUP BY ALL
),
-- Each player row that has a model, with that model's features in its order.
model_inputs AS (
    SELECT replay_id, slot, playlist_id, list_transform(places, lambda place: numbers[place]) AS inputs
    FROM (
        SELECT replay_id, slot, playlist_id,
            [duration, start_time, end_time, mvp::INT, winner::INT, tier, slot, ${statistic_values}] AS numbers
        FROM players
    ) JOIN (
        SELECT playlist_id, list_transform(features, lambda f: list_position(
            ['duration', 'start_time', 'end_time', 'mvp', 'winner', 'tier', 'slot', ${statistic_names}], f
        )) AS places
        FROM tier_models
    ) USING (playlist_id)
),
tree_nodes AS (
    SELECT playlist_id, tree, generate_subscripts(t.nodes, 1) - 1 AS node, unnest(t.nodes, recursive := true)
    FROM (SELECT playlist_id, generate_subscripts(trees, 1) AS tree, unnest(trees) AS t FROM tier_models)
),
walks AS (
    SELECT replay_id, slot, playlist_id, tree, node
    FROM model_inputs JOIN tree_nodes USING (playlist_id)
    WHERE node = 0
    UNION ALL
    SELECT replay_id, slot, playlist_id, tree,
        CASE WHEN coalesce(inputs[feature + 1], 0) <= threshold THEN left_child ELSE right_child END
    FROM walks
    JOIN tree_nodes USING (playlist_id, tree, node)
    JOIN model_inputs USING (replay_id, slot, playlist_id)
    WHERE feature IS NOT NULL
),
predictions AS (
    SELECT *,
        (len(inputs) - list_count(inputs))::INT AS missing,
        CASE WHEN missing <= 3 THEN round_even(raw_prediction, 0)::INT END AS predicted_tier
    FROM players
    JOIN model_inputs USING (replay_id, slot, playlist_id)
    JOIN (
        SELECT replay_id, slot, sum(value) / count(*) AS raw_prediction
        FROM walks JOIN tree_nodes USING (playlist_id, tree, node)
        WHERE feature IS NULL
        GROUP BY ALL
    ) USING (replay_id, slot)
),
scored AS (
    SELECT *,
        predicted_tier IS NOT NULL AND 1 = row_number() OVER (
            PARTITION BY replay_id
            ORDER BY predicted_tier DESC NULLS LAST, stats_core_score DESC NULLS LAST, slot
        ) AS is_best,
        round_even(avg(predicted_tier) OVER (PARTITION BY replay_id), 0)::INT AS match_tier
    FROM predictions
),
tagged AS (
    SELECT *,
        list_filter([
            CASE WHEN stats_core_mvp THEN ['MVP', 'Highest score of the match!'] END,
            CASE WHEN winner THEN ['Winner', 'Winner of the match.'] END,
            CASE WHEN predicted_tier - tier > 5
                THEN ['Smurf ?', (predicted_tier - tier) || ' tiers predicted above the real rank!'] END,
            CASE WHEN goals_pct > 0.85
                THEN ['Striker', 'This player scored ' || stats_core_goals || ' goals!'] END,
            CASE WHEN saves_pct > 0.85
                THEN ['Goalkeaper', 'This player saved ' || stats_core_saves || ' shots!'] END,
            CASE WHEN assists_pct > 0.85
                THEN ['Playmaker', 'This player assisted ' || stats_core_assists || ' gols!'] END,
            CASE WHEN is_best THEN ['Analyzer MVP', 'Best player by analyzer!'] END
        ], lambda t: t IS NOT NULL AND predicted_tier IS NOT NULL) AS earned,
        list_transform(earned, lambda t: t[1]) AS tag_list,
        coalesce(array_to_string(tag_list, ', '), '') AS tags
    FROM scored JOIN role_percentiles USING (replay_id, slot)
),
analyzed_matches AS (
    SELECT replay_id, max(match_tier) AS match_tier, sum(len(tag_list))::INT AS tag_count,
        max(slot) FILTER (is_best) AS best_slot, max(player_id) FILTER (is_best) AS best_player_id
    FROM tagged
    GROUP BY ALL
),
last_matches AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS replay_count
    FROM (SELECT DISTINCT p.name AS name, replay_id, match_time, playlist_id FROM entries)
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY match_time DESC NULLS LAST, replay_id) = 1
),
request_statuses AS (
    SELECT q.request_id, q.requested_at, q.endpoint, r.replay_id AS found_id, r.winning_team,
        CASE
            WHEN q.caller_name IS NULL THEN 401
            WHEN r.replay_id IS NULL THEN 404
            WHEN r.reason IN ('no_playlist', 'unsupported_playlist') THEN 400
            WHEN r.reason IS NOT NULL THEN 422
            ELSE 200
        END AS status
    FROM (SELECT DISTINCT * FROM analysis_requests) q
    LEFT JOIN last_matches l ON l.name = q.caller_name
    LEFT JOIN routes r ON r.replay_id = CASE
        WHEN q.caller_name IS NULL THEN NULL
        WHEN q.endpoint = 'replay' THEN q.replay_id
        WHEN q.endpoint = 'last' THEN l.replay_id
    END
),
-- Every fetch with its body, if that is one JSON object, and the body's id.
fetches AS (
    SELECT *,
        CASE WHEN status_code = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
            -- json_valid lets a comma before a closing bracket pass.
            AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]')
            THEN body END AS doc,
        doc ->> '$.id' AS id,
        doc ->> '$.playlist_id' AS playlist_id,
        doc ->> '$.title' AS title,
        try_cast(doc ->> '$.min_rank.tier' AS INT) AS tier,
        json_extract(doc, '$.blue.players[*]') || json_extract(doc, '$.orange.players[*]') AS roster
    FROM replay_fetches
),
unseen_fetches AS (
    SELECT * FROM fetches WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM replays)
),
first_copies AS (
    SELECT * FROM unseen_fetches
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) = 1
),
-- Every document of the store after a merge. Those that it started with have no fetched_at.
stored_documents AS (
    SELECT * EXCLUDE (roster), len(roster)::INT AS players,
        list_transform(roster, lambda p: json_extract_string(p, '$.name')) AS names,
        len(list_filter(
            flatten(list_transform(roster, lambda p: json_extract_string(p, [${statistic_paths}]))),
            lambda x: x != 'NaN'
        ))::INT AS stat_values
    FROM (
        SELECT id, NULL AS fetched_at, link, playlist_id, title, season, pro, min_rank.tier AS tier,
            max_rank.tier AS max_tier, match_time, list_transform(roster, lambda p: to_json(p)) AS roster
        FROM matches
        UNION ALL
        SELECT id, fetched_at, doc ->> '$.link', playlist_id, title, try_cast(doc ->> '$.season' AS BIGINT),
            try_cast(doc ->> '$.pro' AS BOOLEAN), tier, try_cast(doc ->> '$.max_rank.tier' AS INT),
            CASE
                WHEN regexp_full_match(date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                    THEN timezone('UTC', try_cast(date AS TIMESTAMPTZ))
                WHEN regexp_full_match(date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                    THEN try_cast(date AS TIMESTAMP)
            END,
            roster
        FROM (SELECT *, doc ->> '$.date' AS date FROM first_copies)
    )
),
listed_hits AS (
    SELECT * EXCLUDE (hits), generate_subscripts(hits, 1)::INT AS position, unnest(hits, recursive := true)
    FROM search_pages
    WHERE status_code = 200
),
grid AS (
    SELECT season, playlist_id, rank_id, tier
    FROM (VALUES ('f14'), ('f15')) AS s(season),
        (VALUES ('ranked-doubles'), ('ranked-duels'), ('ranked-standard')) AS p(playlist_id),
        rank_names
),
grid_replays AS (
    SELECT g.*, m.id AS replay_id, m.match_time
    FROM grid g JOIN matches m ON m.pro AND g.season = 'f' || m.season AND g.playlist_id = m.playlist_id
        AND g.tier = m.min_rank.tier AND g.tier = m.max_rank.tier
),
strata AS (
    SELECT playlist_id, tier, count(DISTINCT id) AS size,
        (SELECT count(DISTINCT tier) FROM players)::INT AS tier_count
    FROM players
    GROUP BY playlist_id, tier
),
-- The roster entries of the valid replays that a merge adds.
fetched_players AS (
    SELECT id, playlist_id, tier, (p ->> '$.id.platform') || '.' || (p ->> '$.id.id') AS player_id,
        try_cast(p ->> '$.stats.core.goals' AS BIGINT) AS goals
    FROM first_copies, unnest(roster) AS t(p)
    WHERE playlist_id IS NOT NULL AND tier IS NOT NULL
        AND try_cast(doc ->> '$.blue.stats.core.goals' AS BIGINT) IS NOT NULL
        AND try_cast(doc ->> '$.orange.stats.core.goals' AS BIGINT) IS NOT NULL
    QUALIFY bool_and(player_id IS NOT NULL) OVER (PARTITION BY id)
)
