-- needs: conformed
days AS (
    SELECT * FROM (VALUES ('Monday', 0), ('Tuesday', 1), ('Wednesday', 2), ('Thursday', 3),
                          ('Friday', 4), ('Saturday', 5), ('Sunday', 6)) t(weekday, weekday_index)
),
rates AS (
    SELECT isodow(order_date) - 1 AS weekday_index,
           round_even(count(*) FILTER (WHERE tip) * 100.0 / count(*), 2) AS tip_percentage
    FROM labelled GROUP BY 1
)
SELECT d.weekday, CAST(d.weekday_index AS INTEGER) AS weekday_index, r.tip_percentage
FROM days d LEFT JOIN rates r USING (weekday_index)
