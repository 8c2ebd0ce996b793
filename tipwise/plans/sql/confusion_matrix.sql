-- needs: conformed
pred AS (
    SELECT tip AS actual, lag(tip) OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS predicted FROM labelled
),
grid AS (SELECT * FROM (VALUES (false, false), (false, true), (true, false), (true, true)) t(actual, predicted))
SELECT g.actual, g.predicted, count(p.actual) AS n
FROM grid g LEFT JOIN (SELECT * FROM pred WHERE predicted IS NOT NULL) p
  ON p.actual = g.actual AND p.predicted = g.predicted
GROUP BY g.actual, g.predicted
