-- scores_incremental_append: DuckDB statement of the same result, over the raw tables as views.
SELECT match_id, frame, player, score, breaks_50plus_str, min(loaded_at) AS first_loaded_at,
       CAST(count(*) AS INTEGER) AS copies
FROM scores
GROUP BY match_id, frame, player, score, breaks_50plus_str;
