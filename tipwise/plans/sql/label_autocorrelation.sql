-- needs: conformed
seq AS (
    SELECT row_number() OVER (ORDER BY user_id, order_date, order_id) AS t, CASE WHEN tip THEN 1.0 ELSE 0.0 END AS x
    FROM labelled
),
st AS (SELECT avg(x) AS m, count(*) AS n FROM seq),
lags AS (SELECT unnest(generate_series(0, 30)) AS k),
prod AS (
    SELECT k.k, sum((a.x - st.m) * (b.x - st.m)) AS s
    FROM lags k JOIN seq a ON true JOIN seq b ON b.t = a.t + k.k, st
    GROUP BY k.k
)
SELECT CAST(k AS INTEGER) AS lag, s / (SELECT s FROM prod WHERE k = 0) AS acf
FROM prod WHERE k <= least(30, (SELECT n FROM st) // 2)
