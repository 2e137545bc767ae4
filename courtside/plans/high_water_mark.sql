-- The latest stored game date.
SELECT max(game_date) AS mark FROM game_logs
