-- Each player's newest stored row (a NULL date counts as newest).
SELECT person_id, game_id, game_date, team_id, team_tricode, position FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY game_date DESC NULLS FIRST, game_id DESC) AS rn FROM game_logs
) WHERE rn = 1
