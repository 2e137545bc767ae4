-- Every distinct landed date text and its parsed date (NULL unless a real calendar date).
SELECT DISTINCT GAME_DATE AS game_date_text, try(make_date(TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) AS BIGINT), TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS BIGINT), TRY_CAST(regexp_extract(GAME_DATE, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS BIGINT))) AS game_date FROM game_index
