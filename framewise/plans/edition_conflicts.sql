-- edition_conflicts: DuckDB statement of the same result, over the raw tables as views.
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
)
, groups_ AS (
    SELECT name, year, list_sort(list(DISTINCT id)) AS ids, list_sort(list(DISTINCT status)) AS statuses
    FROM tournaments WHERE year IS NOT NULL GROUP BY name, year HAVING count(DISTINCT id) > 1
)
SELECT g.name, g.year, g.ids, g.statuses,
       (SELECT count(*) FROM cur AS c WHERE list_contains(g.ids, c.tournament_id)) AS matches
FROM groups_ AS g;
