-- Every player's games and means with and without each teammate of a season and team.
WITH r AS (
    SELECT *, printf('%d-%02d', y, (y + 1) % 100) AS season FROM (
        SELECT *, CASE WHEN regexp_matches(minutes, '^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$') THEN CAST(regexp_extract(minutes, '^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) * 60 + CAST(regexp_extract(minutes, '^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$', 2) AS BIGINT) END AS secs,
            (year(game_date) - CASE WHEN month(game_date) < 10 THEN 1 ELSE 0 END) AS y
        FROM game_logs WHERE game_date IS NOT NULL AND team_id IS NOT NULL
    ) WHERE secs > 0
),
roster AS (SELECT DISTINCT season, team_id, person_id AS teammate_id FROM r),
pairs AS (
    SELECT r.*, t.teammate_id,
        EXISTS (SELECT 1 FROM r m WHERE m.game_id = r.game_id AND m.team_id = r.team_id AND m.person_id = t.teammate_id) AS met
    FROM r JOIN roster t ON r.season = t.season AND r.team_id = t.team_id AND r.person_id <> t.teammate_id
)
SELECT season, team_id, person_id, teammate_id, count(*) FILTER (met) AS with_games, count(*) FILTER (NOT met) AS without_games,
    round_even(sum(secs) FILTER (met)::DOUBLE / (count(secs) FILTER (met) * 60)::DOUBLE * 100, 0) / 100 + 0.0 AS with_minutes,
    round_even(sum(points) FILTER (met)::DOUBLE / (count(points) FILTER (met) * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS with_points,
    round_even(sum(rebounds_total) FILTER (met)::DOUBLE / (count(rebounds_total) FILTER (met) * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS with_rebounds,
    round_even(sum(assists) FILTER (met)::DOUBLE / (count(assists) FILTER (met) * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS with_assists,
    round_even(sum(secs) FILTER (NOT met)::DOUBLE / (count(secs) FILTER (NOT met) * 60)::DOUBLE * 100, 0) / 100 + 0.0 AS without_minutes,
    round_even(sum(points) FILTER (NOT met)::DOUBLE / (count(points) FILTER (NOT met) * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS without_points,
    round_even(sum(rebounds_total) FILTER (NOT met)::DOUBLE / (count(rebounds_total) FILTER (NOT met) * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS without_rebounds,
    round_even(sum(assists) FILTER (NOT met)::DOUBLE / (count(assists) FILTER (NOT met) * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS without_assists
FROM pairs GROUP BY season, team_id, person_id, teammate_id
