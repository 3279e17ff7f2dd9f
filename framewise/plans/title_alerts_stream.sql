-- title_alerts_stream: DuckDB statement of the same result, over the raw tables as views.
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
),
reg AS (
    SELECT lower(trim(full_name)) AS k, min(trim(full_name)) AS full_name
    FROM players WHERE full_name IS NOT NULL GROUP BY lower(trim(full_name))
),
f AS (
    SELECT c.match_id, t.name AS tournament_name, t.year, c.score1, c.score2, v.versions,
           coalesce(r1.full_name, trim(c.player1_name)) AS p1, coalesce(r2.full_name, trim(c.player2_name)) AS p2
    FROM cur AS c
    JOIN versions AS v ON c.match_id = v.match_id
    JOIN tournaments AS t ON c.tournament_id = t.id
    LEFT JOIN reg AS r1 ON lower(trim(c.player1_name)) = r1.k
    LEFT JOIN reg AS r2 ON lower(trim(c.player2_name)) = r2.k
    WHERE lower(t.status) = 'professional' AND trim(c.stage) = 'Final'
)
SELECT match_id, tournament_name, year,
       CASE WHEN score1 < score2 THEN p2 ELSE p1 END AS champion,
       CASE WHEN score1 < score2 THEN p1 ELSE p2 END AS runner_up,
       concat(CAST(CASE WHEN score1 < score2 THEN score2 ELSE score1 END AS VARCHAR), '-',
              CAST(CASE WHEN score1 < score2 THEN score1 ELSE score2 END AS VARCHAR)) AS final_score,
       versions
FROM f;
