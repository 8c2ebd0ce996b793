-- needs: conformed
months AS (
    SELECT * FROM (VALUES ('January', 1), ('February', 2), ('March', 3), ('April', 4), ('May', 5), ('June', 6),
                          ('July', 7), ('August', 8), ('September', 9), ('October', 10), ('November', 11),
                          ('December', 12)) t(month, month_index)
),
rates AS (
    SELECT month(order_date) AS month_index,
           round_even(count(*) FILTER (WHERE tip) * 100.0 / count(*), 2) AS tip_percentage
    FROM labelled GROUP BY 1
)
SELECT m.month, CAST(m.month_index AS INTEGER) AS month_index, r.tip_percentage
FROM months m LEFT JOIN rates r USING (month_index)
