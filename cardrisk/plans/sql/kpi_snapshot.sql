WITH {common} SELECT count(*) AS total_transactions, avg(final_risk_score) AS avg_risk,
    avg(CAST(Class AS DOUBLE)) AS fraud_rate, CAST(count(*) FILTER (WHERE final_risk_score >= 0.7) AS BIGINT) AS high_risk_count FROM scored
