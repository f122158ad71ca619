-- Pixel statistics of each archived market and year.
SELECT market, year(date) AS year, count(*) AS images, sum(lit_count) / (480 * count(*)) AS pixel_mean,
       sqrt(pixel_mean - pixel_mean * pixel_mean) AS pixel_std,
       if(pixel_std = 0, 0, (1 - pixel_mean) / pixel_std) AS lit_value,
       if(pixel_std = 0, 0, -pixel_mean / pixel_std) AS dark_value
FROM chart_archive_import GROUP BY market, year(date)
