-- Decimal minutes m + s / 60 of every stored row; NULL unless the text is 'M:SS'.
SELECT game_id, person_id, minutes, CASE WHEN regexp_matches(minutes, '^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$') THEN CAST(regexp_extract(minutes, '^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$', 1) AS DOUBLE) + CAST(regexp_extract(minutes, '^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$', 2) AS DOUBLE) / 60.0 END AS minutes_pg FROM game_logs
