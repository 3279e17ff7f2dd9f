-- deciding_frame_records: DuckDB statement of the same result, over the raw tables as views.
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
),
pr AS (
    SELECT match_id, 1 AS side, winner AS player, loser AS opponent, winner_score AS frames_for,
           loser_score AS frames_against, tournament_name, year, status, category, stage FROM mr
    UNION ALL
    SELECT match_id, 2, loser, winner, loser_score, winner_score, tournament_name, year, status, category, stage FROM mr
),
pr_r AS (
    SELECT *, CASE WHEN frames_for > frames_against THEN 'W' WHEN frames_for < frames_against THEN 'L'
                   WHEN frames_for = frames_against THEN 'D' END AS result
    FROM pr
)
SELECT player, count(*) AS deciders_played, count(CASE WHEN result = 'W' THEN 1 END) AS deciders_won,
       round(100.0 * count(CASE WHEN result = 'W' THEN 1 END) / count(*), 3) AS decider_win_percentage
FROM pr_r WHERE abs(frames_for - frames_against) = 1
GROUP BY player HAVING count(*) >= 20;
