-- Member purchases (customer_id, transaction_date, order_value) as defined by purchase cleaning.
SELECT customer_id, transaction_date, order_value
FROM (%(purchase_cleaning)s)
WHERE is_member
