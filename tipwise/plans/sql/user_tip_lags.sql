-- needs: conformed
q AS (SELECT 1)
SELECT order_id, user_id, order_date, tip,
       lag(tip, 1) OVER w AS tip_1, lag(tip, 2) OVER w AS tip_2, lag(tip, 3) OVER w AS tip_3, lag(tip, 4) OVER w AS tip_4,
       lag(tip, 5) OVER w AS tip_5, lag(tip, 6) OVER w AS tip_6, lag(tip, 7) OVER w AS tip_7, lag(tip, 8) OVER w AS tip_8,
       lag(tip, 9) OVER w AS tip_9, lag(tip, 10) OVER w AS tip_10
FROM labelled WINDOW w AS (PARTITION BY user_id ORDER BY order_date, order_id)
