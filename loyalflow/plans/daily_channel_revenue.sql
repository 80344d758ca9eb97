-- Valid purchases, revenue and walk-in purchases for every programme day and channel, zero-filled.
WITH clean AS (
    SELECT * FROM (
        SELECT p.*, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn
        FROM purchases p)
    WHERE rn = 1
),
valid AS (
    SELECT transaction_date AS day, customer_id, order_value,
           CASE lower(trim(channel)) WHEN 'in-store' THEN 'In-store' WHEN 'app' THEN 'App'
                WHEN 'drive-thru' THEN 'Drive-thru' END AS channel
    FROM clean
    WHERE customer_id IS NOT NULL AND transaction_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
      AND order_value BETWEEN 25 AND 600 AND items_ordered >= 1
),
spine AS (
    SELECT d::DATE AS day, c AS channel
    FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d),
         (VALUES ('In-store'), ('App'), ('Drive-thru')) ch(c)
)
SELECT s.day, s.channel,
       count(v.day)::BIGINT AS purchases,
       coalesce(sum(v.order_value), 0)::DECIMAL(18, 2) AS revenue,
       count(CASE WHEN v.customer_id = 'C00000' THEN 1 END)::BIGINT AS walk_in_purchases
FROM spine s LEFT JOIN valid v ON v.day = s.day AND v.channel = s.channel
GROUP BY s.day, s.channel
