-- Exact, rounded means over each player's game and up to four games before it.
WITH r AS (
    SELECT *, CASE WHEN regexp_matches(minutes, '^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$') THEN CAST(regexp_extract(minutes, '^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) * 60 + CAST(regexp_extract(minutes, '^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$', 2) AS BIGINT) END AS secs
    FROM game_logs WHERE game_date IS NOT NULL
)
SELECT person_id, game_id, game_date, count(*) OVER w AS games,
    round_even(sum(secs) OVER w::DOUBLE / (count(secs) OVER w * 60)::DOUBLE * 100, 0) / 100 + 0.0 AS minutes_pg,
    round_even(sum(points) OVER w::DOUBLE / (count(points) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS points,
    round_even(sum(field_goals_made) OVER w::DOUBLE / (count(field_goals_made) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS field_goals_made,
    round_even(sum(field_goals_attempted) OVER w::DOUBLE / (count(field_goals_attempted) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS field_goals_attempted,
    round_even(sum(CAST(field_goals_percentage * 1000000 AS BIGINT)) OVER w::DOUBLE / (count(CAST(field_goals_percentage * 1000000 AS BIGINT)) OVER w * 1000000)::DOUBLE * 100, 0) / 100 + 0.0 AS field_goals_percentage,
    round_even(sum(three_pointers_made) OVER w::DOUBLE / (count(three_pointers_made) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS three_pointers_made,
    round_even(sum(three_pointers_attempted) OVER w::DOUBLE / (count(three_pointers_attempted) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS three_pointers_attempted,
    round_even(sum(CAST(three_pointers_percentage * 1000000 AS BIGINT)) OVER w::DOUBLE / (count(CAST(three_pointers_percentage * 1000000 AS BIGINT)) OVER w * 1000000)::DOUBLE * 100, 0) / 100 + 0.0 AS three_pointers_percentage,
    round_even(sum(free_throws_made) OVER w::DOUBLE / (count(free_throws_made) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS free_throws_made,
    round_even(sum(free_throws_attempted) OVER w::DOUBLE / (count(free_throws_attempted) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS free_throws_attempted,
    round_even(sum(CAST(free_throws_percentage * 1000000 AS BIGINT)) OVER w::DOUBLE / (count(CAST(free_throws_percentage * 1000000 AS BIGINT)) OVER w * 1000000)::DOUBLE * 100, 0) / 100 + 0.0 AS free_throws_percentage,
    round_even(sum(rebounds_offensive) OVER w::DOUBLE / (count(rebounds_offensive) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS rebounds_offensive,
    round_even(sum(rebounds_defensive) OVER w::DOUBLE / (count(rebounds_defensive) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS rebounds_defensive,
    round_even(sum(rebounds_total) OVER w::DOUBLE / (count(rebounds_total) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS rebounds_total,
    round_even(sum(assists) OVER w::DOUBLE / (count(assists) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS assists,
    round_even(sum(steals) OVER w::DOUBLE / (count(steals) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS steals,
    round_even(sum(blocks) OVER w::DOUBLE / (count(blocks) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS blocks,
    round_even(sum(turnovers) OVER w::DOUBLE / (count(turnovers) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS turnovers,
    round_even(sum(fouls_personal) OVER w::DOUBLE / (count(fouls_personal) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS fouls_personal,
    round_even(sum(plus_minus_points) OVER w::DOUBLE / (count(plus_minus_points) OVER w * 1)::DOUBLE * 100, 0) / 100 + 0.0 AS plus_minus_points
FROM r WINDOW w AS (PARTITION BY person_id ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
