-- best_without_ranking_title: DuckDB statement of the same result, over the raw tables as views.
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
titles AS (
    SELECT * FROM mr WHERE lower(status) = 'professional' AND stage = 'Final'
),
holders AS (
    SELECT l.winner AS player, c.n AS tournament_wins,
           concat(CAST(l.year AS VARCHAR), ' ', l.tournament_name) AS most_recent_win
    FROM (
        SELECT winner, year, tournament_name,
               row_number() OVER (PARTITION BY winner ORDER BY year DESC, lower(tournament_name), tournament_name) AS rn
        FROM titles WHERE year IS NOT NULL
    ) AS l
    JOIN (SELECT winner, count(*) AS n FROM titles GROUP BY winner) AS c ON l.winner = c.winner
    WHERE l.rn = 1
)
SELECT player, tournament_wins FROM holders
WHERE player NOT IN (SELECT winner FROM titles WHERE lower(category) = 'ranking');
