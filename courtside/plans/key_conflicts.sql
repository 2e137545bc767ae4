-- Keys of every decodable landed row of listed games repeated in the batch or stored.
WITH newest AS (
    SELECT game_id, payload, landed_at, landings, first_landed_at,
        coalesce(CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS parsed
    FROM (
        SELECT *, count(*) OVER (PARTITION BY game_id) AS landings,
            min(landed_at) OVER (PARTITION BY game_id) AS first_landed_at,
            row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, payload DESC NULLS LAST) AS rn
        FROM box_score_payloads
    ) WHERE rn = 1
),
listed AS (SELECT DISTINCT GAME_ID AS game_id FROM game_index WHERE LEAGUE_ID = '00'),
known AS (SELECT * FROM newest WHERE game_id IN (SELECT game_id FROM listed)),
lines AS (
    SELECT requested_game_id, side, e.game_id, e.away_team_id, e.home_team_id, e.team_id, e.team_name, e.team_city, e.team_tricode, e.team_slug, e.person_id, e.first_name, e.family_name, e.name_i, e.player_slug, e.position, e.comment, e.jersey_num, e.minutes, e.field_goals_made, e.field_goals_attempted, e.field_goals_percentage, e.three_pointers_made, e.three_pointers_attempted, e.three_pointers_percentage, e.free_throws_made, e.free_throws_attempted, e.free_throws_percentage, e.rebounds_offensive, e.rebounds_defensive, e.rebounds_total, e.assists, e.steals, e.blocks, e.turnovers, e.fouls_personal, e.points, e.plus_minus_points
    FROM (
        SELECT game_id AS requested_game_id, 'home' AS side,
            unnest(from_json(json_extract(payload, '$.home_team_player_traditional'), '[{"game_id": "VARCHAR", "away_team_id": "BIGINT", "home_team_id": "BIGINT", "team_id": "BIGINT", "team_name": "VARCHAR", "team_city": "VARCHAR", "team_tricode": "VARCHAR", "team_slug": "VARCHAR", "person_id": "VARCHAR", "first_name": "VARCHAR", "family_name": "VARCHAR", "name_i": "VARCHAR", "player_slug": "VARCHAR", "position": "VARCHAR", "comment": "VARCHAR", "jersey_num": "VARCHAR", "minutes": "VARCHAR", "field_goals_made": "INTEGER", "field_goals_attempted": "INTEGER", "field_goals_percentage": "DECIMAL(10,6)", "three_pointers_made": "INTEGER", "three_pointers_attempted": "INTEGER", "three_pointers_percentage": "DECIMAL(10,6)", "free_throws_made": "INTEGER", "free_throws_attempted": "INTEGER", "free_throws_percentage": "DECIMAL(10,6)", "rebounds_offensive": "INTEGER", "rebounds_defensive": "INTEGER", "rebounds_total": "INTEGER", "assists": "INTEGER", "steals": "INTEGER", "blocks": "INTEGER", "turnovers": "INTEGER", "fouls_personal": "INTEGER", "points": "INTEGER", "plus_minus_points": "INTEGER"}]')) AS e
        FROM known WHERE parsed
        UNION ALL
        SELECT game_id, 'away',
            unnest(from_json(json_extract(payload, '$.away_team_player_traditional'), '[{"game_id": "VARCHAR", "away_team_id": "BIGINT", "home_team_id": "BIGINT", "team_id": "BIGINT", "team_name": "VARCHAR", "team_city": "VARCHAR", "team_tricode": "VARCHAR", "team_slug": "VARCHAR", "person_id": "VARCHAR", "first_name": "VARCHAR", "family_name": "VARCHAR", "name_i": "VARCHAR", "player_slug": "VARCHAR", "position": "VARCHAR", "comment": "VARCHAR", "jersey_num": "VARCHAR", "minutes": "VARCHAR", "field_goals_made": "INTEGER", "field_goals_attempted": "INTEGER", "field_goals_percentage": "DECIMAL(10,6)", "three_pointers_made": "INTEGER", "three_pointers_attempted": "INTEGER", "three_pointers_percentage": "DECIMAL(10,6)", "free_throws_made": "INTEGER", "free_throws_attempted": "INTEGER", "free_throws_percentage": "DECIMAL(10,6)", "rebounds_offensive": "INTEGER", "rebounds_defensive": "INTEGER", "rebounds_total": "INTEGER", "assists": "INTEGER", "steals": "INTEGER", "blocks": "INTEGER", "turnovers": "INTEGER", "fouls_personal": "INTEGER", "points": "INTEGER", "plus_minus_points": "INTEGER"}]'))
        FROM known WHERE parsed
    )
),
players AS (
    SELECT * REPLACE (CAST(person_id AS BIGINT) AS person_id) FROM lines
    WHERE regexp_matches(person_id, '^\s*[0-9]+\s*$') AND CAST(person_id AS BIGINT) <> 0
),
valid AS (SELECT * FROM players WHERE game_id IS NOT NULL AND game_id <> ''),
dates AS (
    SELECT l.game_id, d.game_date FROM listed l LEFT JOIN (
        SELECT DISTINCT GAME_ID AS game_id, try(make_date(TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS BIGINT), TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS BIGINT), TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS BIGINT))) AS game_date FROM game_index
        WHERE LEAGUE_ID = '00' AND try(make_date(TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS BIGINT), TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS BIGINT), TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS BIGINT))) IS NOT NULL
    ) d USING (game_id)
),
batch AS (SELECT v.game_id, v.person_id FROM valid v LEFT JOIN dates d ON v.game_id = d.game_id),
counts AS (SELECT game_id, person_id, count(*) AS batch_rows FROM batch GROUP BY game_id, person_id),
stored AS (SELECT DISTINCT game_id, person_id FROM game_logs)
SELECT c.game_id, c.person_id, c.batch_rows, s.game_id IS NOT NULL AS stored
FROM counts c LEFT JOIN stored s ON c.game_id = s.game_id AND c.person_id = s.person_id
WHERE c.batch_rows > 1 OR s.game_id IS NOT NULL
