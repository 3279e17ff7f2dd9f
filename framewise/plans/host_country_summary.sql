-- host_country_summary: DuckDB statement of the same result, over the raw tables as views.
SELECT trim(country) AS country, CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
       count(DISTINCT (name, year)) AS editions, count(DISTINCT trim(city)) AS cities,
       count(DISTINCT CASE WHEN lower(category) = 'ranking' THEN (name, year) END) AS ranking_editions
FROM tournaments WHERE lower(status) = 'professional' AND year IS NOT NULL
GROUP BY trim(country), CAST(floor(year / 10) * 10 AS INTEGER);
