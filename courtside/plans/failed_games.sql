-- Selected games with no payload or a corrupt newest payload, and unlisted payload games.
WITH listing AS (
    SELECT GAME_ID AS game_id, GAME_DATE AS game_date_text, try(make_date(TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS BIGINT), TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS BIGINT), TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS BIGINT))) AS game_date, LEAGUE_ID AS league_id
    FROM game_index WHERE LEAGUE_ID = '00' AND SEASON_ID = '22025'
),
selected AS (SELECT game_id, game_date FROM listing WHERE game_date < DATE '2026-02-01'),
newest AS (
    SELECT game_id, payload, landed_at, landings, first_landed_at,
        coalesce(CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS parsed
    FROM (
        SELECT *, count(*) OVER (PARTITION BY game_id) AS landings,
            min(landed_at) OVER (PARTITION BY game_id) AS first_landed_at,
            row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, payload DESC NULLS LAST) AS rn
        FROM box_score_payloads
    ) WHERE rn = 1
),
wanted AS (SELECT DISTINCT game_id FROM selected)
SELECT game_id, 'missing' AS reason FROM wanted WHERE game_id NOT IN (SELECT game_id FROM box_score_payloads)
UNION ALL
SELECT game_id, 'corrupt' FROM newest WHERE NOT parsed AND game_id IN (SELECT game_id FROM wanted)
UNION ALL
SELECT DISTINCT game_id, 'unlisted' FROM box_score_payloads WHERE game_id NOT IN (SELECT GAME_ID FROM game_index)
