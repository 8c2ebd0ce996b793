-- needs: conformed
lags AS (
    SELECT user_id, tip::INT AS tip,
           row_number() OVER w AS position,
           list(tip::INT) OVER (PARTITION BY user_id ORDER BY order_date, order_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS earlier
    FROM labelled WINDOW w AS (PARTITION BY user_id ORDER BY order_date, order_id)
)
SELECT user_id, tip, earlier[10] AS tip_1, earlier[9] AS tip_2, earlier[8] AS tip_3, earlier[7] AS tip_4, earlier[6] AS tip_5,
       earlier[5] AS tip_6, earlier[4] AS tip_7, earlier[3] AS tip_8, earlier[2] AS tip_9, earlier[1] AS tip_10
FROM lags WHERE position > 10
