-- player_career_summary: DuckDB statement of the same result, over the raw tables as views.
WITH lp AS (
    SELECT lower(trim(full_name)) AS name_key, min(trim(full_name)) AS full_name, min(country) AS country,
           CAST(count(DISTINCT full_name) AS INTEGER) AS variants
    FROM players WHERE full_name IS NOT NULL GROUP BY lower(trim(full_name))
),
pr AS (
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
    SELECT match_id, side, player, opponent, frames_for, frames_against, result,
           tournament_name, year, status, category, stage
    FROM pr_r
),
th AS (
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
    SELECT * FROM holders
),
cl AS (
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
    cells AS (
        SELECT DISTINCT match_id, frame, player, score, breaks_50plus_str, trim(breaks_50plus_str) AS t
        FROM scores
        WHERE breaks_50plus_str IS NOT NULL AND match_id <> 0
    ),
    vals AS (
        SELECT match_id, player, TRY_CAST(regexp_replace(t, '\.0$', '') AS INTEGER) AS b
        FROM cells WHERE regexp_matches(t, '^[0-9]+(\.0)?$')
        UNION ALL
        SELECT match_id, player, TRY_CAST(trim(unnest(string_split(t, ','))) AS INTEGER) AS b
        FROM cells WHERE regexp_matches(t, '^[0-9]+( *, *[0-9]+)+$')
    ),
    pm AS (
        SELECT c.match_id, t.name AS tournament_name, t.year, trim(c.stage) AS stage,
               trim(c.player1_name) AS p1, trim(c.player2_name) AS p2
        FROM cur AS c JOIN tournaments AS t ON c.tournament_id = t.id
        WHERE lower(t.status) = 'professional'
    ),
    br AS (
        SELECT pm.tournament_name, pm.year, v.match_id, pm.stage,
               coalesce(r.full_name, CASE WHEN v.player = 1 THEN pm.p1 ELSE pm.p2 END) AS player, v.b AS break_
        FROM vals AS v
        JOIN pm ON v.match_id = pm.match_id
        LEFT JOIN reg AS r ON lower(CASE WHEN v.player = 1 THEN pm.p1 ELSE pm.p2 END) = r.k
        WHERE v.b IS NOT NULL
    )
    SELECT player, count(*) AS century_breaks FROM br
    WHERE player IS NOT NULL AND break_ >= 100 GROUP BY player
),
hb AS (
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
    cells AS (
        SELECT DISTINCT match_id, frame, player, score, breaks_50plus_str, trim(breaks_50plus_str) AS t
        FROM scores
        WHERE breaks_50plus_str IS NOT NULL AND match_id <> 0
    ),
    vals AS (
        SELECT match_id, player, TRY_CAST(regexp_replace(t, '\.0$', '') AS INTEGER) AS b
        FROM cells WHERE regexp_matches(t, '^[0-9]+(\.0)?$')
        UNION ALL
        SELECT match_id, player, TRY_CAST(trim(unnest(string_split(t, ','))) AS INTEGER) AS b
        FROM cells WHERE regexp_matches(t, '^[0-9]+( *, *[0-9]+)+$')
    ),
    pm AS (
        SELECT c.match_id, t.name AS tournament_name, t.year, trim(c.stage) AS stage,
               trim(c.player1_name) AS p1, trim(c.player2_name) AS p2
        FROM cur AS c JOIN tournaments AS t ON c.tournament_id = t.id
        WHERE lower(t.status) = 'professional'
    ),
    br AS (
        SELECT pm.tournament_name, pm.year, v.match_id, pm.stage,
               coalesce(r.full_name, CASE WHEN v.player = 1 THEN pm.p1 ELSE pm.p2 END) AS player, v.b AS break_
        FROM vals AS v
        JOIN pm ON v.match_id = pm.match_id
        LEFT JOIN reg AS r ON lower(CASE WHEN v.player = 1 THEN pm.p1 ELSE pm.p2 END) = r.k
        WHERE v.b IS NOT NULL
    )
    , best AS (
        SELECT player, max(break_) AS highest_break, count(*) AS breaks_50_plus FROM br WHERE player IS NOT NULL GROUP BY player
    )
    SELECT b.player, b.highest_break, count(*) AS times, min(br.year) AS first_year, b.breaks_50_plus
    FROM best AS b JOIN br ON br.player = b.player AND br.break_ = b.highest_break
    GROUP BY b.player, b.highest_break, b.breaks_50_plus
),
pm AS (
    SELECT player, count(*) AS matches, count(CASE WHEN result = 'W' THEN 1 END) AS wins,
           min(year) AS first_year, max(year) AS last_year
    FROM pr GROUP BY player
)
SELECT lp.full_name, lp.country, coalesce(pm.matches, 0) AS matches, coalesce(pm.wins, 0) AS wins,
       pm.first_year, pm.last_year, coalesce(th.tournament_wins, 0) AS titles,
       coalesce(cl.century_breaks, 0) AS centuries, hb.highest_break
FROM lp
LEFT JOIN pm ON lp.full_name = pm.player
LEFT JOIN th ON lp.full_name = th.player
LEFT JOIN cl ON lp.full_name = cl.player
LEFT JOIN hb ON lp.full_name = hb.player;
