-- final_progressions: DuckDB statement of the same result, over the raw tables as views.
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
),
mr AS (
    SELECT c.match_id, t.name AS tournament_name, t.year, t.status, t.category, trim(c.stage) AS stage,
           r1.full_name AS winner, r1.country AS winner_country, c.score1 AS winner_score,
           r2.full_name AS loser, r2.country AS loser_country, c.score2 AS loser_score
    FROM cur AS c
    JOIN tournaments AS t ON c.tournament_id = t.id
    JOIN reg AS r1 ON lower(trim(c.player1_name)) = r1.k
    JOIN reg AS r2 ON lower(trim(c.player2_name)) = r2.k
)
, finals AS (
    SELECT match_id, year, winner, loser FROM mr
    WHERE lower(trim(tournament_name)) = 'world championship' AND lower(trim(stage)) = 'final'
),
rows_ AS (
    SELECT DISTINCT match_id, frame, player, score, breaks_50plus_str FROM scores
    WHERE match_id IN (SELECT match_id FROM finals)
),
paired AS (
    SELECT f.year, f.winner, f.loser, a.frame, a.score AS s1, b.score AS s2
    FROM rows_ AS a JOIN rows_ AS b ON a.match_id = b.match_id AND a.frame = b.frame
    JOIN finals AS f ON a.match_id = f.match_id
    WHERE a.player = 1 AND b.player = 2
)
SELECT year, winner, loser, frame AS frames_played,
       count(CASE WHEN s1 > s2 THEN 1 END) OVER (PARTITION BY year ORDER BY frame
                                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS frames_won
FROM paired;
