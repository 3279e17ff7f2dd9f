-- unknown_player_names: DuckDB statement of the same result, over the raw tables as views.
WITH cur AS (
    SELECT match_id, tournament_id, stage, player1_name, player2_name, score1, score2, match_date, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY match_id
            ORDER BY loaded_at DESC, tournament_id DESC NULLS LAST, stage DESC NULLS LAST,
                     player1_name DESC NULLS LAST, player2_name DESC NULLS LAST, score1 DESC NULLS LAST,
                     score2 DESC NULLS LAST, match_date DESC NULLS LAST) AS rn
        FROM matches
        WHERE match_id <> 0
    ) AS ranked
    WHERE rn = 1
),
reg AS (
    SELECT lower(trim(full_name)) AS k, min(trim(full_name)) AS full_name, min(country) AS country
    FROM players
    WHERE full_name IS NOT NULL
    GROUP BY lower(trim(full_name))
)
, places AS (
    SELECT match_id, lower(trim(player1_name)) AS k FROM cur
    UNION ALL
    SELECT match_id, lower(trim(player2_name)) FROM cur
)
SELECT k AS name_key, count(*) AS occurrences, count(DISTINCT match_id) AS matches
FROM places WHERE k IS NULL OR k NOT IN (SELECT k FROM reg)
GROUP BY k;
