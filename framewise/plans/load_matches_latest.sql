-- load_matches_latest: DuckDB statement of the same result, over the raw tables as views.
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
versions AS (
    SELECT match_id, CAST(count(*) AS INTEGER) AS versions
    FROM (SELECT DISTINCT * FROM matches WHERE match_id <> 0) AS d
    GROUP BY match_id
)
SELECT c.match_id, c.tournament_id, trim(c.stage) AS stage, trim(c.player1_name) AS player1_name,
       trim(c.player2_name) AS player2_name, c.score1, c.score2, c.match_date, c.loaded_at, v.versions,
       (c.player1_name IS NOT NULL AND trim(c.player1_name) <> '' AND c.player2_name IS NOT NULL
        AND trim(c.player2_name) <> '' AND c.score1 IS NOT NULL AND c.score2 IS NOT NULL) AS valid
FROM cur AS c JOIN versions AS v ON c.match_id = v.match_id;
