-- The landed game list with lower-case column names.
SELECT GAME_ID AS game_id, GAME_DATE AS game_date, LEAGUE_ID AS league_id, SEASON_ID AS season_id,
    TEAM_ID AS team_id, TEAM_ABBREVIATION AS team_abbreviation, TEAM_NAME AS team_name, MATCHUP AS matchup
FROM game_index
