-- match_win_rates: DuckDB statement of the same result, over the raw tables as views.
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
, won AS (
    SELECT winner AS player,
           count(CASE WHEN winner_score > loser_score THEN 1 END) AS w,
           count(CASE WHEN winner_score = loser_score THEN 1 END) AS d
    FROM mr WHERE lower(status) = 'professional' GROUP BY winner
),
lost AS (
    SELECT loser AS player,
           count(CASE WHEN loser_score < winner_score THEN 1 END) AS l,
           count(CASE WHEN loser_score = winner_score THEN 1 END) AS d
    FROM mr GROUP BY loser
)
SELECT won.player, won.w AS wins, won.d + lost.d AS draws, lost.l AS losses,
       round(100.0 * won.w / (won.w + won.d + lost.d + lost.l), 3) AS match_win_percentage
FROM won JOIN lost ON won.player = lost.player
WHERE won.w + won.d + lost.d + lost.l >= 100;
