-- Values of the full-load batch longer than their stored column allows.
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
        FROM box_score_payloads WHERE game_id IN (SELECT game_id FROM selected)
    ) WHERE rn = 1
),
lines AS (
    SELECT requested_game_id, side, e.game_id, e.away_team_id, e.home_team_id, e.team_id, e.team_name, e.team_city, e.team_tricode, e.team_slug, e.person_id, e.first_name, e.family_name, e.name_i, e.player_slug, e.position, e.comment, e.jersey_num, e.minutes, e.field_goals_made, e.field_goals_attempted, e.field_goals_percentage, e.three_pointers_made, e.three_pointers_attempted, e.three_pointers_percentage, e.free_throws_made, e.free_throws_attempted, e.free_throws_percentage, e.rebounds_offensive, e.rebounds_defensive, e.rebounds_total, e.assists, e.steals, e.blocks, e.turnovers, e.fouls_personal, e.points, e.plus_minus_points
    FROM (
        SELECT game_id AS requested_game_id, 'home' AS side,
            unnest(from_json(json_extract(payload, '$.home_team_player_traditional'), '[{"game_id": "VARCHAR", "away_team_id": "BIGINT", "home_team_id": "BIGINT", "team_id": "BIGINT", "team_name": "VARCHAR", "team_city": "VARCHAR", "team_tricode": "VARCHAR", "team_slug": "VARCHAR", "person_id": "VARCHAR", "first_name": "VARCHAR", "family_name": "VARCHAR", "name_i": "VARCHAR", "player_slug": "VARCHAR", "position": "VARCHAR", "comment": "VARCHAR", "jersey_num": "VARCHAR", "minutes": "VARCHAR", "field_goals_made": "INTEGER", "field_goals_attempted": "INTEGER", "field_goals_percentage": "DECIMAL(10,6)", "three_pointers_made": "INTEGER", "three_pointers_attempted": "INTEGER", "three_pointers_percentage": "DECIMAL(10,6)", "free_throws_made": "INTEGER", "free_throws_attempted": "INTEGER", "free_throws_percentage": "DECIMAL(10,6)", "rebounds_offensive": "INTEGER", "rebounds_defensive": "INTEGER", "rebounds_total": "INTEGER", "assists": "INTEGER", "steals": "INTEGER", "blocks": "INTEGER", "turnovers": "INTEGER", "fouls_personal": "INTEGER", "points": "INTEGER", "plus_minus_points": "INTEGER"}]')) AS e
        FROM newest WHERE parsed
        UNION ALL
        SELECT game_id, 'away',
            unnest(from_json(json_extract(payload, '$.away_team_player_traditional'), '[{"game_id": "VARCHAR", "away_team_id": "BIGINT", "home_team_id": "BIGINT", "team_id": "BIGINT", "team_name": "VARCHAR", "team_city": "VARCHAR", "team_tricode": "VARCHAR", "team_slug": "VARCHAR", "person_id": "VARCHAR", "first_name": "VARCHAR", "family_name": "VARCHAR", "name_i": "VARCHAR", "player_slug": "VARCHAR", "position": "VARCHAR", "comment": "VARCHAR", "jersey_num": "VARCHAR", "minutes": "VARCHAR", "field_goals_made": "INTEGER", "field_goals_attempted": "INTEGER", "field_goals_percentage": "DECIMAL(10,6)", "three_pointers_made": "INTEGER", "three_pointers_attempted": "INTEGER", "three_pointers_percentage": "DECIMAL(10,6)", "free_throws_made": "INTEGER", "free_throws_attempted": "INTEGER", "free_throws_percentage": "DECIMAL(10,6)", "rebounds_offensive": "INTEGER", "rebounds_defensive": "INTEGER", "rebounds_total": "INTEGER", "assists": "INTEGER", "steals": "INTEGER", "blocks": "INTEGER", "turnovers": "INTEGER", "fouls_personal": "INTEGER", "points": "INTEGER", "plus_minus_points": "INTEGER"}]'))
        FROM newest WHERE parsed
    )
),
players AS (
    SELECT * REPLACE (CAST(person_id AS BIGINT) AS person_id) FROM lines
    WHERE regexp_matches(person_id, '^\s*[0-9]+\s*$') AND CAST(person_id AS BIGINT) <> 0
),
valid AS (SELECT * FROM players WHERE game_id IS NOT NULL AND game_id <> ''),
dates AS (SELECT DISTINCT game_id, game_date FROM selected),
batch AS (SELECT v.* FROM valid v LEFT JOIN dates d ON v.game_id = d.game_id)
SELECT game_id, person_id, 'game_id' AS column_name, CAST(length(game_id) AS INTEGER) AS length FROM batch WHERE length(game_id) > 50
UNION ALL
SELECT game_id, person_id, 'team_name' AS column_name, CAST(length(team_name) AS INTEGER) AS length FROM batch WHERE length(team_name) > 255
UNION ALL
SELECT game_id, person_id, 'team_city' AS column_name, CAST(length(team_city) AS INTEGER) AS length FROM batch WHERE length(team_city) > 100
UNION ALL
SELECT game_id, person_id, 'team_tricode' AS column_name, CAST(length(team_tricode) AS INTEGER) AS length FROM batch WHERE length(team_tricode) > 10
UNION ALL
SELECT game_id, person_id, 'team_slug' AS column_name, CAST(length(team_slug) AS INTEGER) AS length FROM batch WHERE length(team_slug) > 50
UNION ALL
SELECT game_id, person_id, 'first_name' AS column_name, CAST(length(first_name) AS INTEGER) AS length FROM batch WHERE length(first_name) > 255
UNION ALL
SELECT game_id, person_id, 'family_name' AS column_name, CAST(length(family_name) AS INTEGER) AS length FROM batch WHERE length(family_name) > 255
UNION ALL
SELECT game_id, person_id, 'name_i' AS column_name, CAST(length(name_i) AS INTEGER) AS length FROM batch WHERE length(name_i) > 255
UNION ALL
SELECT game_id, person_id, 'player_slug' AS column_name, CAST(length(player_slug) AS INTEGER) AS length FROM batch WHERE length(player_slug) > 255
UNION ALL
SELECT game_id, person_id, 'position' AS column_name, CAST(length(position) AS INTEGER) AS length FROM batch WHERE length(position) > 10
UNION ALL
SELECT game_id, person_id, 'jersey_num' AS column_name, CAST(length(jersey_num) AS INTEGER) AS length FROM batch WHERE length(jersey_num) > 25
UNION ALL
SELECT game_id, person_id, 'minutes' AS column_name, CAST(length(minutes) AS INTEGER) AS length FROM batch WHERE length(minutes) > 20
