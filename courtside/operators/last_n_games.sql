-- Each player's five newest game-log rows since 2025-10-21.
WITH r AS (
    SELECT person_id, game_id, game_date,
        CAST(row_number() OVER (PARTITION BY person_id ORDER BY game_date DESC, game_id DESC) AS INTEGER) AS game_rank
    FROM game_logs WHERE game_date >= DATE '2025-10-21'
)
SELECT * FROM r WHERE game_rank <= 5
