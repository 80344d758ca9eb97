-- Stage in force on each programme day: the covering period with the smallest priority, else 0.
WITH days AS (
    SELECT d::DATE AS day FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
),
hits AS (
    SELECT day, priority, stage,
           row_number() OVER (PARTITION BY day ORDER BY priority) AS rn
    FROM days JOIN power_cut_periods p ON day BETWEEN p.start_date AND p.end_date
)
SELECT d.day, coalesce(h.stage, 0) AS stage, h.priority
FROM days d LEFT JOIN (SELECT * FROM hits WHERE rn = 1) h USING (day)
