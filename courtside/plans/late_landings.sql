-- Listed games on or before the mark that landed but were never stored.
WITH listed AS (
    SELECT GAME_ID AS game_id, min(try(make_date(TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS BIGINT), TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS BIGINT), TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS BIGINT)))) AS game_date FROM game_index
    WHERE LEAGUE_ID = '00' AND try(make_date(TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS BIGINT), TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS BIGINT), TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS BIGINT))) <= (SELECT max(game_date) FROM game_logs)
    GROUP BY GAME_ID
),
landed AS (SELECT game_id, min(landed_at) AS first_landed_at FROM box_score_payloads GROUP BY game_id)
SELECT l.game_id, l.game_date, d.first_landed_at FROM listed l JOIN landed d USING (game_id)
WHERE l.game_id NOT IN (SELECT game_id FROM game_logs)
