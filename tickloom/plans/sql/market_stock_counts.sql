-- Stock counts by year, with countries ranked by their average.
SELECT *, dense_rank() OVER (ORDER BY average DESC, country) AS size_rank FROM (
  SELECT country, year, coalesce(listed, 0) AS stocks,
         coalesce(trunc(avg(listed) OVER (PARTITION BY country)), 0)::INT AS average
  FROM country_years
)
