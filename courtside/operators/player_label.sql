-- Each player's selection label from the newest row.
SELECT person_id, coalesce(first_name, '') || ' ' || coalesce(family_name, '') || ' (' || coalesce(team_tricode, '') || CASE WHEN coalesce(position, '') <> '' THEN ', ' || position ELSE '' END || ')' AS label FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY game_date DESC NULLS FIRST, game_id DESC) AS rn FROM game_logs
) WHERE rn = 1
