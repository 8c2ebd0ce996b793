-- needs: conformed
seasons AS (
    SELECT * FROM (VALUES ('Spring', 0), ('Summer', 1), ('Autumn', 2), ('Winter', 3)) t(season, season_index)
),
rates AS (
    SELECT CASE WHEN month(order_date) IN (3, 4, 5) THEN 0
                WHEN month(order_date) IN (6, 7, 8) THEN 1
                WHEN month(order_date) IN (9, 10, 11) THEN 2 ELSE 3 END AS season_index,
           round_even(count(*) FILTER (WHERE tip) * 100.0 / count(*), 2) AS tip_percentage
    FROM labelled GROUP BY 1
)
SELECT s.season, CAST(s.season_index AS INTEGER) AS season_index, r.tip_percentage
FROM seasons s LEFT JOIN rates r USING (season_index)
