-- Recency, frequency and monetary value at 2024-12-31 for members whose profile at that date has joined by then.
WITH mp AS (
    SELECT * FROM (%(member_purchases)s) WHERE transaction_date <= DATE '2024-12-31'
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
agg AS (
    SELECT customer_id, max(transaction_date) AS last_d, count(*) AS n, sum(order_value) AS v FROM mp GROUP BY 1
)
SELECT p.customer_id,
       (DATE '2024-12-31' - coalesce(a.last_d, p.join_date))::INTEGER AS recency_days,
       coalesce(a.n, 0)::BIGINT AS frequency,
       coalesce(a.v, 0)::DECIMAL(14, 2) AS monetary
FROM prof p LEFT JOIN agg a USING (customer_id)
