WITH {common}
SELECT customer_id, count(*) AS rows, count(*) FILTER (WHERE Class = 1) AS frauds, min(transaction_time) AS first_time,
    max(transaction_time) AS last_time, sum(Amount) AS total_amount, count(*) >= 10 AS high_velocity FROM enriched GROUP BY 1
