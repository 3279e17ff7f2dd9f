-- live_match_scoreline: DuckDB statement of the same result, over the raw tables as views.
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
rows_ AS (
    SELECT match_id, frame, player, score, breaks_50plus_str, max(loaded_at) AS loaded_at
    FROM scores WHERE match_id <> 0 AND player IN (1, 2)
    GROUP BY match_id, frame, player, score, breaks_50plus_str
),
frames AS (
    SELECT match_id, frame,
           count(CASE WHEN player = 1 THEN 1 END) > 0 AND count(CASE WHEN player = 2 THEN 1 END) > 0 AS complete,
           max(CASE WHEN player = 1 THEN score END) AS b1, max(CASE WHEN player = 2 THEN score END) AS b2
    FROM rows_ GROUP BY match_id, frame
),
per AS (
    SELECT match_id, count(CASE WHEN complete THEN 1 END) AS frames_complete,
           count(CASE WHEN complete AND b1 > b2 THEN 1 END) AS frames_won1,
           count(CASE WHEN complete AND b2 > b1 THEN 1 END) AS frames_won2
    FROM frames GROUP BY match_id
),
last_ AS (
    SELECT match_id, max(loaded_at) AS last_loaded_at FROM rows_ GROUP BY match_id
)
SELECT p.match_id, trim(c.player1_name) AS player1_name, trim(c.player2_name) AS player2_name,
       p.frames_complete, p.frames_won1, p.frames_won2, l.last_loaded_at
FROM per AS p JOIN last_ AS l ON p.match_id = l.match_id
LEFT JOIN cur AS c ON p.match_id = c.match_id
WHERE p.frames_complete > 0;
