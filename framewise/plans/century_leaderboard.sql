-- century_leaderboard: DuckDB statement of the same result, over the raw tables as views.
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
WHERE player IS NOT NULL AND break_ >= 100 GROUP BY player;
