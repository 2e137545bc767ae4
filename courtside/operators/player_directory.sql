-- Every player from the newest row, with label, numbered in name order.
WITH m AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY game_date DESC NULLS FIRST, game_id DESC) AS rn FROM game_logs)
SELECT person_id, first_name, family_name, team_tricode, coalesce(position, '') AS position, coalesce(first_name, '') || ' ' || coalesce(family_name, '') || ' (' || coalesce(team_tricode, '') || CASE WHEN coalesce(position, '') <> '' THEN ', ' || position ELSE '' END || ')' AS label,
    CAST(row_number() OVER (ORDER BY family_name NULLS LAST, first_name NULLS LAST, person_id) AS INTEGER) AS ordinal
FROM m WHERE rn = 1
