-- Stock counts with one row per country and year.
SELECT country, name[2:]::INT AS year, listed
FROM country_counts UNPIVOT INCLUDE NULLS (listed FOR name IN (COLUMNS(* EXCLUDE (country))))
