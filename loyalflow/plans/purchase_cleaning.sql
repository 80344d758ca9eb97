-- One row per transaction: latest-loaded payload, canonical channel, validity and membership flags.
WITH cur AS (
    SELECT customer_id, join_date
    FROM (SELECT customer_id, join_date,
                 row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
          FROM loyalty_members WHERE customer_id <> 'C00000')
    WHERE rn = 1
),
latest AS (
    SELECT * FROM (
        SELECT p.*,
               row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn,
               min(loaded_at) OVER (PARTITION BY transaction_id) AS first_loaded_at,
               count(*) OVER (PARTITION BY transaction_id) AS loads
        FROM purchases p)
    WHERE rn = 1
),
typed AS (
    SELECT transaction_id, customer_id, transaction_date, order_value, items_ordered,
           CASE lower(trim(channel)) WHEN 'in-store' THEN 'In-store' WHEN 'app' THEN 'App'
                WHEN 'drive-thru' THEN 'Drive-thru' END AS channel,
           day_of_week, is_weekend, loadshedding_stage, first_loaded_at, loads
    FROM latest
),
flagged AS (
    SELECT t.*,
           coalesce(t.customer_id IS NOT NULL
                    AND t.transaction_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
                    AND t.order_value BETWEEN 25 AND 600
                    AND t.items_ordered >= 1
                    AND t.channel IS NOT NULL, false) AS is_valid,
           c.customer_id AS member_id, c.join_date AS member_join
    FROM typed t LEFT JOIN cur c ON t.customer_id = c.customer_id
)
SELECT transaction_id, customer_id, transaction_date, order_value, items_ordered, channel, day_of_week,
       is_weekend, loadshedding_stage, first_loaded_at, loads::BIGINT AS loads, is_valid,
       coalesce(is_valid AND customer_id <> 'C00000' AND member_id IS NOT NULL
                AND (member_join IS NULL OR transaction_date >= member_join), false) AS is_member
FROM flagged
