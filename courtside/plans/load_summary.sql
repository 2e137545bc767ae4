-- Row, game and player counts of the stored table.
SELECT count(*) AS total_records, count(DISTINCT game_id) AS unique_games, count(DISTINCT person_id) AS unique_players
FROM game_logs
