-- Dates on which one team has more than one game on the same side.
SELECT game_date, 'home' AS side, home_team_id AS team_id, count(DISTINCT game_id) AS games
FROM game_logs WHERE game_date IS NOT NULL AND home_team_id IS NOT NULL
GROUP BY game_date, home_team_id HAVING count(DISTINCT game_id) > 1
UNION ALL
SELECT game_date, 'away', away_team_id, count(DISTINCT game_id)
FROM game_logs WHERE game_date IS NOT NULL AND away_team_id IS NOT NULL
GROUP BY game_date, away_team_id HAVING count(DISTINCT game_id) > 1
