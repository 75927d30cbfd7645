WITH {common}
SELECT customer_id, count(*) AS transaction_count, count(*) FILTER (WHERE risk_label = 'HIGH') AS high_rows,
    CAST(sum(Class) AS BIGINT) AS fraud_count, avg(final_risk_score) AS avg_risk, max(final_risk_score) AS max_risk,
    count(DISTINCT merchant_id) AS merchants, max(velocity_score) > 0 AS velocity_flagged FROM scored GROUP BY 1
