-- The incremental load's half-open range: the day after the mark up to 2026-02-01.
SELECT max(game_date) + 1 AS start_date, DATE '2026-02-01' AS end_date FROM game_logs
