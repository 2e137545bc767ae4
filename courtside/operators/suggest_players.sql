-- For every logged search without a result, the players at the least allowed edit distance.
WITH s AS (SELECT search_id, search_text, since_date FROM player_searches WHERE search_text IS NOT NULL AND search_text <> ''),
m AS (
    SELECT s.search_id, g.*,
        row_number() OVER (PARTITION BY s.search_id, g.person_id ORDER BY g.game_date DESC NULLS FIRST, g.game_id DESC) AS rn
    FROM s JOIN game_logs g ON lower(g.first_name || ' ' || g.family_name) LIKE '%' || lower(s.search_text) || '%' ESCAPE '\'
),
batch AS (
    SELECT search_id, person_id, first_name, family_name, team_tricode, coalesce(position, '') AS position, coalesce(first_name, '') || ' ' || coalesce(family_name, '') || ' (' || coalesce(team_tricode, '') || CASE WHEN coalesce(position, '') <> '' THEN ', ' || position ELSE '' END || ')' AS label,
        CAST(row_number() OVER (PARTITION BY search_id ORDER BY family_name NULLS LAST, first_name NULLS LAST, person_id) AS INTEGER) AS ordinal
    FROM m WHERE rn = 1
),
lost AS (SELECT search_id, trim(regexp_replace(strip_accents(lower(search_text)), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS t FROM s WHERE search_id NOT IN (SELECT search_id FROM batch)),
names AS (
    SELECT DISTINCT person_id, trim(regexp_replace(strip_accents(lower(n)), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS n
    FROM (SELECT person_id, unnest([first_name || ' ' || family_name, family_name]) AS n FROM game_logs WHERE first_name IS NOT NULL AND family_name IS NOT NULL)
),
near AS (
    SELECT t, person_id, min(levenshtein(t, n)) AS distance
    FROM (SELECT DISTINCT t FROM lost WHERE t <> '' AND length(t) < 600) JOIN names ON levenshtein(t, n) <= CASE WHEN length(t) <= 2 THEN 0 WHEN length(t) <= 5 THEN 1 ELSE 2 END
    GROUP BY t, person_id
),
labels AS (
    SELECT person_id, coalesce(first_name, '') || ' ' || coalesce(family_name, '') || ' (' || coalesce(team_tricode, '') || CASE WHEN coalesce(position, '') <> '' THEN ', ' || position ELSE '' END || ')' AS label
    FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY game_date DESC NULLS FIRST, game_id DESC) AS rn FROM game_logs) WHERE rn = 1
)
SELECT search_id, person_id, CAST(distance AS INTEGER) AS distance, label
FROM lost JOIN near USING (t) JOIN labels USING (person_id)
WHERE distance = (SELECT min(distance) FROM near n WHERE n.t = lost.t)
