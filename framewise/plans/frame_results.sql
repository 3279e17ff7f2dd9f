-- frame_results: DuckDB statement of the same result, over the raw tables as views.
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
frames AS (
    SELECT match_id, frame,
           max(CASE WHEN player = 1 THEN score END) AS points1,
           max(CASE WHEN player = 2 THEN score END) AS points2,
           count(CASE WHEN player = 1 THEN 1 END) > 0 AS has1,
           count(CASE WHEN player = 2 THEN 1 END) > 0 AS has2
    FROM scores
    WHERE match_id <> 0 AND player IN (1, 2)
    GROUP BY match_id, frame
),
fr AS (
    SELECT f.match_id, f.frame, trim(c.player1_name) AS player1_name, trim(c.player2_name) AS player2_name,
           f.points1, f.points2,
           CASE WHEN f.points1 > f.points2 THEN 1 WHEN f.points1 < f.points2 THEN 2
                WHEN f.points1 = f.points2 THEN 0 END AS frame_winner,
           f.has1 AND f.has2 AS complete
    FROM frames AS f JOIN cur AS c ON f.match_id = c.match_id
)
SELECT * FROM fr;
