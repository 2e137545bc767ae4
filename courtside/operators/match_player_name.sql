-- Stored rows whose lower-cased full name contains 'Ra'.
SELECT game_id, person_id, lower(first_name || ' ' || family_name) AS search_name FROM game_logs
WHERE lower(first_name || ' ' || family_name) LIKE '%' || lower('Ra') || '%' ESCAPE '\'
