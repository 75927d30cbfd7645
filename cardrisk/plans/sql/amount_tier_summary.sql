WITH {common}
SELECT amount_score, count(*) AS transaction_count, CAST(sum(Class) AS BIGINT) AS fraud_count, sum(Class) / count(*) AS fraud_rate,
    avg(Amount) AS avg_amount, avg(final_risk_score) AS avg_risk FROM scored GROUP BY 1 ORDER BY 1
