-- Per game: newest landing, landings, whether it parses, and each side's size.
WITH newest AS (
    SELECT game_id, payload, landed_at, landings, first_landed_at,
        coalesce(CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS parsed
    FROM (
        SELECT *, count(*) OVER (PARTITION BY game_id) AS landings,
            min(landed_at) OVER (PARTITION BY game_id) AS first_landed_at,
            row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, payload DESC NULLS LAST) AS rn
        FROM box_score_payloads
    ) WHERE rn = 1
)
SELECT game_id, landed_at, landings, parsed,
    CAST(CASE WHEN parsed AND json_type(payload, '$.home_team_player_traditional') = 'ARRAY'
        THEN json_array_length(payload, '$.home_team_player_traditional') END AS INTEGER) AS home_players,
    CAST(CASE WHEN parsed AND json_type(payload, '$.away_team_player_traditional') = 'ARRAY'
        THEN json_array_length(payload, '$.away_team_player_traditional') END AS INTEGER) AS away_players
FROM newest
