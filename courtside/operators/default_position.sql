-- Stored position with NULL turned into empty text.
SELECT game_id, person_id, coalesce(position, '') AS position FROM game_logs
