-- Home when team_id equals home_team_id (both present), else Away.
SELECT game_id, person_id, CASE WHEN team_id = home_team_id THEN 'Home' ELSE 'Away' END AS home_away
FROM game_logs
