-- Season listing rows dated before 2026-02-01.
WITH listing AS (
    SELECT GAME_ID AS game_id, GAME_DATE AS game_date_text, try(make_date(TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS BIGINT), TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS BIGINT), TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS BIGINT))) AS game_date, LEAGUE_ID AS league_id
    FROM game_index WHERE LEAGUE_ID = '00' AND SEASON_ID = '22025'
),
selected AS (SELECT game_id, game_date FROM listing WHERE game_date < DATE '2026-02-01')
SELECT * FROM selected
