-- Each player's exact, rounded means of the 20 stats over the games since 2025-10-21.
WITH r AS (
    SELECT person_id,
        CASE WHEN regexp_matches(minutes, '^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$') THEN
            CAST(regexp_extract(minutes, '^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) * 60
            + CAST(regexp_extract(minutes, '^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$', 2) AS BIGINT)
        END AS secs,
        *
    FROM game_logs
    WHERE game_date >= DATE '2025-10-21'
)
SELECT person_id,
    round_even(sum(secs)::DOUBLE / (count(secs) * 60)::DOUBLE * 100, 0) / 100 + 0.0 AS minutes_pg,
    round_even(sum(points)::DOUBLE / count(points)::DOUBLE * 100, 0) / 100 + 0.0 AS points,
    round_even(sum(field_goals_made)::DOUBLE / count(field_goals_made)::DOUBLE * 100, 0) / 100 + 0.0 AS field_goals_made,
    round_even(sum(field_goals_attempted)::DOUBLE / count(field_goals_attempted)::DOUBLE * 100, 0) / 100 + 0.0 AS field_goals_attempted,
    round_even(sum(CAST(field_goals_percentage * 1000000 AS BIGINT))::DOUBLE / (count(field_goals_percentage) * 1000000)::DOUBLE * 100, 0) / 100 + 0.0 AS field_goals_percentage,
    round_even(sum(three_pointers_made)::DOUBLE / count(three_pointers_made)::DOUBLE * 100, 0) / 100 + 0.0 AS three_pointers_made,
    round_even(sum(three_pointers_attempted)::DOUBLE / count(three_pointers_attempted)::DOUBLE * 100, 0) / 100 + 0.0 AS three_pointers_attempted,
    round_even(sum(CAST(three_pointers_percentage * 1000000 AS BIGINT))::DOUBLE / (count(three_pointers_percentage) * 1000000)::DOUBLE * 100, 0) / 100 + 0.0 AS three_pointers_percentage,
    round_even(sum(free_throws_made)::DOUBLE / count(free_throws_made)::DOUBLE * 100, 0) / 100 + 0.0 AS free_throws_made,
    round_even(sum(free_throws_attempted)::DOUBLE / count(free_throws_attempted)::DOUBLE * 100, 0) / 100 + 0.0 AS free_throws_attempted,
    round_even(sum(CAST(free_throws_percentage * 1000000 AS BIGINT))::DOUBLE / (count(free_throws_percentage) * 1000000)::DOUBLE * 100, 0) / 100 + 0.0 AS free_throws_percentage,
    round_even(sum(rebounds_offensive)::DOUBLE / count(rebounds_offensive)::DOUBLE * 100, 0) / 100 + 0.0 AS rebounds_offensive,
    round_even(sum(rebounds_defensive)::DOUBLE / count(rebounds_defensive)::DOUBLE * 100, 0) / 100 + 0.0 AS rebounds_defensive,
    round_even(sum(rebounds_total)::DOUBLE / count(rebounds_total)::DOUBLE * 100, 0) / 100 + 0.0 AS rebounds_total,
    round_even(sum(assists)::DOUBLE / count(assists)::DOUBLE * 100, 0) / 100 + 0.0 AS assists,
    round_even(sum(steals)::DOUBLE / count(steals)::DOUBLE * 100, 0) / 100 + 0.0 AS steals,
    round_even(sum(blocks)::DOUBLE / count(blocks)::DOUBLE * 100, 0) / 100 + 0.0 AS blocks,
    round_even(sum(turnovers)::DOUBLE / count(turnovers)::DOUBLE * 100, 0) / 100 + 0.0 AS turnovers,
    round_even(sum(fouls_personal)::DOUBLE / count(fouls_personal)::DOUBLE * 100, 0) / 100 + 0.0 AS fouls_personal,
    round_even(sum(plus_minus_points)::DOUBLE / count(plus_minus_points)::DOUBLE * 100, 0) / 100 + 0.0 AS plus_minus_points
FROM r
GROUP BY person_id
