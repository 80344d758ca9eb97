-- Churn label at 2024-12-31 for members whose profile at that date has joined by then.
WITH mp AS (
    SELECT customer_id, transaction_date AS d FROM (%(member_purchases)s) WHERE transaction_date <= DATE '2024-12-31'
),
prof AS (
    SELECT customer_id, join_date FROM (
        SELECT customer_id, join_date,
               row_number() OVER (PARTITION BY customer_id
                                  ORDER BY (updated_at < DATE '2025-01-01') DESC,
                                           CASE WHEN updated_at < DATE '2025-01-01' THEN updated_at END DESC,
                                           updated_at ASC) AS rn
        FROM loyalty_members WHERE customer_id <> 'C00000')
    WHERE rn = 1 AND join_date <= DATE '2024-12-31'
),
cd AS (
    SELECT customer_id, d, count(*) AS n FROM mp WHERE customer_id IN (SELECT customer_id FROM prof) GROUP BY 1, 2
),
months AS (
    SELECT customer_id, date_trunc('month', d)::DATE AS m, sum(n) AS mn FROM cd GROUP BY 1, 2
),
qm AS (
    SELECT a.customer_id, min(a.m) AS qmonth
    FROM months a JOIN months b ON a.customer_id = b.customer_id AND b.m = (a.m - INTERVAL 1 MONTH)::DATE
    WHERE a.mn >= 2 AND b.mn >= 2 GROUP BY 1
),
cum AS (
    SELECT cd.*, date_trunc('month', d)::DATE AS m,
           sum(n) OVER (PARTITION BY customer_id, date_trunc('month', d) ORDER BY d ROWS UNBOUNDED PRECEDING) AS mc,
           lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS nd
    FROM cd
),
q AS (
    SELECT c.customer_id, min(c.d) AS qd FROM cum c JOIN qm ON c.customer_id = qm.customer_id AND c.m = qm.qmonth
    WHERE c.mc >= 2 GROUP BY 1
),
sil AS (
    SELECT customer_id, d, nd,
           CASE WHEN nd IS NULL THEN DATE '2024-12-31' - d ELSE nd - d - 1 END AS s
    FROM cum
),
st AS (
    SELECT q.customer_id, q.qd,
           min(CASE WHEN sil.d >= q.qd AND sil.s >= 45 THEN sil.d END) AS cs,
           max(CASE WHEN sil.nd IS NULL THEN sil.s END) AS last_s
    FROM q JOIN sil USING (customer_id) GROUP BY 1, 2
)
SELECT prof.customer_id, st.qd AS qualified_date, st.cs IS NOT NULL AS churned,
       (st.cs + 45) AS churn_date, coalesce(st.cs IS NOT NULL AND st.last_s >= 45, false) AS currently_lapsed
FROM prof LEFT JOIN st USING (customer_id)
