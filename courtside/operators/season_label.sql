-- Season name of every distinct stored game date, rolling over on 1 October.
WITH d AS (SELECT DISTINCT game_date FROM game_logs),
y AS (SELECT game_date, year(game_date) - CASE WHEN month(game_date) < 10 THEN 1 ELSE 0 END AS y FROM d)
SELECT game_date, CASE WHEN game_date IS NOT NULL THEN printf('%d-%02d', y, (y + 1) % 100) END AS season FROM y
