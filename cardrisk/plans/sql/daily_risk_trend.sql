WITH {common}
SELECT CAST(transaction_time AS DATE) AS date, round_even(avg(final_risk_score) * 1e4, 0) / 1e4 AS avg_risk,
    CAST(sum(Class) AS BIGINT) AS fraud_count, count(final_risk_score) AS transaction_count
FROM scored GROUP BY 1 ORDER BY 1
