-- load_scores_clean: DuckDB statement of the same result, over the raw tables as views.
WITH kept AS (
    SELECT *, trim(breaks_50plus_str) AS t
    FROM scores
    WHERE match_id <> 0 AND player IN (1, 2)
      AND (breaks_50plus_str IS NULL OR trim(breaks_50plus_str) = '' OR lower(trim(breaks_50plus_str)) = 'n/a'
           OR regexp_matches(trim(breaks_50plus_str), '^[0-9]+(\.0)?$')
           OR regexp_matches(trim(breaks_50plus_str), '^[0-9]+( *, *[0-9]+)+$'))
),
merged AS (
    SELECT match_id, frame, player, score, breaks_50plus_str, any_value(t) AS t, min(loaded_at) AS loaded_at
    FROM kept GROUP BY match_id, frame, player, score, breaks_50plus_str
),
parsed AS (
    SELECT *, list_filter(
        CASE WHEN regexp_matches(t, '^[0-9]+(\.0)?$') THEN [TRY_CAST(regexp_replace(t, '\.0$', '') AS INTEGER)]
             WHEN regexp_matches(t, '^[0-9]+( *, *[0-9]+)+$')
                 THEN list_transform(string_split(t, ','), lambda x: TRY_CAST(trim(x) AS INTEGER))
             ELSE CAST([] AS INTEGER[]) END, lambda x: x IS NOT NULL) AS breaks
    FROM merged
)
SELECT match_id, frame, player, score, breaks, list_max(breaks) AS top_break, loaded_at FROM parsed;
