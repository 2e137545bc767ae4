-- The three shooting percentages of every row rounded to two decimals, ties to even.
SELECT game_id, person_id,
    round_even(CAST(field_goals_percentage AS DOUBLE) * 100, 0) / 100 + 0.0 AS fg_pct,
    round_even(CAST(three_pointers_percentage AS DOUBLE) * 100, 0) / 100 + 0.0 AS three_pct,
    round_even(CAST(free_throws_percentage AS DOUBLE) * 100, 0) / 100 + 0.0 AS ft_pct
FROM game_logs
