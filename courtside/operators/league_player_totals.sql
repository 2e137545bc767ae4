-- Every player's season totals, one row per stat, ranked in the league with shared ranks.
WITH r AS (
    SELECT *, CASE WHEN regexp_matches(minutes, '^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$') THEN CAST(regexp_extract(minutes, '^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) * 60 + CAST(regexp_extract(minutes, '^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$', 2) AS BIGINT) END AS secs,
        (year(game_date) - CASE WHEN month(game_date) < 10 THEN 1 ELSE 0 END) AS y
    FROM game_logs WHERE game_date IS NOT NULL
),
totals AS (
    SELECT printf('%d-%02d', y, (y + 1) % 100) AS season, person_id,
        sum(secs)::DOUBLE / 60 AS minutes_pg,
        sum(points)::DOUBLE AS points,
        sum(field_goals_made)::DOUBLE AS field_goals_made,
        sum(field_goals_attempted)::DOUBLE AS field_goals_attempted,
        sum(field_goals_made) FILTER (field_goals_attempted IS NOT NULL)::DOUBLE / nullif(sum(field_goals_attempted) FILTER (field_goals_made IS NOT NULL), 0) AS field_goals_percentage,
        sum(three_pointers_made)::DOUBLE AS three_pointers_made,
        sum(three_pointers_attempted)::DOUBLE AS three_pointers_attempted,
        sum(three_pointers_made) FILTER (three_pointers_attempted IS NOT NULL)::DOUBLE / nullif(sum(three_pointers_attempted) FILTER (three_pointers_made IS NOT NULL), 0) AS three_pointers_percentage,
        sum(free_throws_made)::DOUBLE AS free_throws_made,
        sum(free_throws_attempted)::DOUBLE AS free_throws_attempted,
        sum(free_throws_made) FILTER (free_throws_attempted IS NOT NULL)::DOUBLE / nullif(sum(free_throws_attempted) FILTER (free_throws_made IS NOT NULL), 0) AS free_throws_percentage,
        sum(rebounds_offensive)::DOUBLE AS rebounds_offensive,
        sum(rebounds_defensive)::DOUBLE AS rebounds_defensive,
        sum(rebounds_total)::DOUBLE AS rebounds_total,
        sum(assists)::DOUBLE AS assists,
        sum(steals)::DOUBLE AS steals,
        sum(blocks)::DOUBLE AS blocks,
        sum(turnovers)::DOUBLE AS turnovers,
        sum(fouls_personal)::DOUBLE AS fouls_personal,
        sum(plus_minus_points)::DOUBLE AS plus_minus_points
    FROM r GROUP BY y, person_id
),
long AS (SELECT * FROM totals UNPIVOT INCLUDE NULLS (total FOR stat IN (minutes_pg, points, field_goals_made, field_goals_attempted, field_goals_percentage, three_pointers_made, three_pointers_attempted, three_pointers_percentage, free_throws_made, free_throws_attempted, free_throws_percentage, rebounds_offensive, rebounds_defensive, rebounds_total, assists, steals, blocks, turnovers, fouls_personal, plus_minus_points)))
SELECT season, person_id, stat, total,
    CAST(CASE WHEN total IS NOT NULL THEN rank() OVER (PARTITION BY season, stat ORDER BY total DESC NULLS LAST) END AS INTEGER) AS league_rank
FROM long
