-- needs: conformed
scored AS (
    SELECT tip,
           avg(CASE WHEN tip THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY user_id ORDER BY order_date, order_id
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS score
    FROM labelled
),
s AS (SELECT * FROM scored WHERE score IS NOT NULL),
pairs AS (
    SELECT sum(CASE WHEN n.score < p.score THEN 1.0 WHEN n.score = p.score THEN 0.5 ELSE 0.0 END) AS w
    FROM (SELECT score FROM s WHERE tip) p, (SELECT score FROM s WHERE NOT tip) n
),
cnt AS (SELECT count(*) FILTER (WHERE tip) AS n_pos, count(*) FILTER (WHERE NOT tip) AS n_neg FROM s)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN (SELECT w FROM pairs) / (n_pos * n_neg) END AS auc, n_pos, n_neg FROM cnt
