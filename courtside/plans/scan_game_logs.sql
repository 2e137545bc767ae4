-- Player 100001's stored rows from 2025-10-21, all 38 columns.
SELECT * FROM game_logs WHERE person_id = 100001 AND game_date >= DATE '2025-10-21'
