WITH {common}
SELECT merchant_id, CAST(transaction_time AS DATE) AS date, count(*) AS transaction_count, CAST(sum(Class) AS BIGINT) AS fraud_count,
    count(*) FILTER (WHERE risk_label = 'HIGH') AS high_rows, avg(final_risk_score) AS avg_risk FROM scored GROUP BY 1, 2
