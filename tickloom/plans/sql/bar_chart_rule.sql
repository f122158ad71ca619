-- Bar charts of pixel heights.
WITH bar_pixels AS (SELECT * FROM {{bar_pixel_rule: given}})
SELECT * FROM {{image_rule: bar_pixels}}
