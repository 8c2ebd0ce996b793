-- needs: conformed
basket AS (
    SELECT order_id,
           max(CASE WHEN department = 'alcohol' THEN 1 ELSE 0 END) AS alc,
           count(product_id) AS n_prod, count(DISTINCT department) AS n_dept, count(DISTINCT aisle) AS n_aisle
    FROM valid_lines GROUP BY order_id
),
dept_prior AS (
    SELECT order_id,
           avg(y) OVER (PARTITION BY department ORDER BY order_date, order_id, add_to_cart_order, product_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r
    FROM line_context
),
dept AS (SELECT order_id, coalesce(avg(r), 0.500111) AS v FROM dept_prior GROUP BY order_id),
aisle_prior AS (
    SELECT order_id,
           CASE WHEN aisle IS NOT NULL THEN
               avg(y) OVER (PARTITION BY aisle ORDER BY order_date, order_id, add_to_cart_order, product_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS r
    FROM line_context
),
aisle_rate AS (SELECT order_id, coalesce(avg(r), 0.500111) AS v FROM aisle_prior GROUP BY order_id),
upp_prior AS (
    SELECT order_id,
           CASE WHEN product_id IS NOT NULL THEN
               avg(y) OVER (PARTITION BY user_id, product_id ORDER BY order_date, order_id, add_to_cart_order
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS r
    FROM line_context
),
upp AS (SELECT order_id, coalesce(avg(r), 0.500111) AS v FROM upp_prior GROUP BY order_id),
since AS (SELECT order_id, coalesce(gap_us / 3600000000.0, (SELECT m FROM median_gap)) AS v FROM gaps),
ubs AS (
    SELECT user_id, count(*) FILTER (WHERE department = 'alcohol') AS alc, count(product_id) AS total,
           count(DISTINCT product_id) AS uniq
    FROM line_context GROUP BY user_id
),
parts AS (SELECT user_id, hour(order_date) AS h, isodow(order_date) - 1 AS d, month(order_date) AS m FROM valid_orders),
mh AS (SELECT user_id, h FROM (SELECT user_id, h, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, h) AS rk
                               FROM parts GROUP BY user_id, h) WHERE rk = 1),
md AS (SELECT user_id, d FROM (SELECT user_id, d, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, d) AS rk
                               FROM parts GROUP BY user_id, d) WHERE rk = 1),
mm AS (SELECT user_id, m FROM (SELECT user_id, m, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, m) AS rk
                               FROM parts GROUP BY user_id, m) WHERE rk = 1),
intervals AS (
    SELECT user_id, coalesce(avg(gap_us / 3600000000.0), (SELECT m FROM median_gap)) AS v FROM gaps GROUP BY user_id
)
SELECT o.order_id, o.user_id,
       CAST(coalesce(b.alc, 0) AS INTEGER) AS order_has_alcohol,
       b.n_prod AS order_product_count, b.n_dept AS order_unique_dept_count, b.n_aisle AS order_unique_aisle_count,
       CASE WHEN b.n_prod > 0 THEN b.n_dept / b.n_prod END AS order_unique_dept_ratio,
       CASE WHEN b.n_prod > 0 THEN b.n_aisle / b.n_prod END AS order_unique_aisle_ratio,
       dept.v AS order_dept_tip_rate, aisle_rate.v AS order_aisle_tip_rate,
       CAST(hour(o.order_date) AS INTEGER) AS order_placed_hour,
       CAST(isodow(o.order_date) - 1 AS INTEGER) AS order_placed_dow,
       CASE WHEN isodow(o.order_date) >= 6 THEN 1 ELSE 0 END AS order_is_weekend,
       sin(2 * pi() * hour(o.order_date) / 24) AS order_placed_hour_sin,
       cos(2 * pi() * hour(o.order_date) / 24) AS order_placed_hour_cos,
       sin(2 * pi() * month(o.order_date) / 12) AS order_placed_season_sin,
       cos(2 * pi() * month(o.order_date) / 12) AS order_placed_season_cos,
       since.v AS order_time_since_last_hours,
       coalesce(ubs.alc, 0) AS user_alcohol_purchase_count,
       ubs.total AS user_total_purchase_count, ubs.uniq AS user_unique_product_count,
       CASE WHEN ubs.total > 0 THEN ubs.uniq / ubs.total END AS user_unique_to_total_ratio,
       CAST(mh.h AS INTEGER) AS user_frequent_purchase_hour, CAST(md.d AS INTEGER) AS user_frequent_purchase_dow,
       intervals.v AS user_avg_order_interval_hours,
       sin(2 * pi() * mh.h / 24) AS user_frequent_hour_sin, cos(2 * pi() * mh.h / 24) AS user_frequent_hour_cos,
       sin(2 * pi() * mm.m / 12) AS user_frequent_season_sin, cos(2 * pi() * mm.m / 12) AS user_frequent_season_cos,
       coalesce(ubs.total, 0) AS user_total_product_purchase_count,
       coalesce(upp.v, 0.500111) AS user_product_tip_prob,
       lab.tip
FROM valid_orders o
LEFT JOIN basket b USING (order_id)
LEFT JOIN dept USING (order_id)
LEFT JOIN aisle_rate USING (order_id)
LEFT JOIN since USING (order_id)
LEFT JOIN upp USING (order_id)
LEFT JOIN valid_labels lab USING (order_id)
LEFT JOIN ubs USING (user_id)
LEFT JOIN mh USING (user_id)
LEFT JOIN md USING (user_id)
LEFT JOIN mm USING (user_id)
LEFT JOIN intervals USING (user_id)
