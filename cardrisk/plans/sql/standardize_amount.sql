WITH {common},
s AS (SELECT avg(Amount) AS mu, CASE WHEN stddev_pop(Amount) = 0 THEN 1.0 ELSE stddev_pop(Amount) END AS sd FROM clean)
SELECT txn_id, received_at, Amount, (Amount - mu) / sd AS Amount_scaled FROM clean CROSS JOIN s
