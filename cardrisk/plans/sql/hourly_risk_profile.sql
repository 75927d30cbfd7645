WITH {common}
SELECT CAST(hour(transaction_time) AS INTEGER) AS hour, hour(transaction_time) BETWEEN 0 AND 5 AS off_hours, count(*) AS transaction_count,
    CAST(sum(Class) AS BIGINT) AS fraud_count, sum(Class) / count(*) AS fraud_rate, avg(final_risk_score) AS avg_risk
FROM scored GROUP BY 1, 2 ORDER BY 1
