WITH {common}
SELECT merchant_id, CAST(transaction_time AS DATE) AS date,
    CAST(least(floor(final_risk_score * 60), 59) AS INTEGER) AS bin,
    CAST((SELECT max(k) FROM range(21) t(k) WHERE final_risk_score >= CAST(round(k * 0.05, 2) AS DOUBLE)) AS INTEGER) AS step,
    count(*) AS transaction_count, count(*) FILTER (WHERE Class = 1) AS fraud_count,
    sum(final_risk_score) AS score_sum, sum(Amount) AS amount_sum,
    coalesce(sum(Amount) FILTER (WHERE Class = 1), 0) AS fraud_amount
FROM scored GROUP BY ALL
