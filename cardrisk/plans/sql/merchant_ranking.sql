WITH {common},
m_fig AS (
    SELECT merchant_id, count(final_risk_score) AS total_transactions, avg(final_risk_score) AS avg_raw,
        CAST(sum(Class) AS BIGINT) AS fraud_count, avg(Amount) AS amount_raw, sum(CAST(round(Amount * 100) AS BIGINT)) AS cents, count(*) AS n_rows
    FROM scored GROUP BY merchant_id
)
SELECT CAST(row_number() OVER (ORDER BY avg_raw DESC, merchant_id) AS INTEGER) AS rank, merchant_id, total_transactions,
    round_even(avg_raw * 1e4, 0) / 1e4 AS avg_risk, fraud_count, (CASE WHEN 2 * (cents % n_rows) > n_rows THEN cents // n_rows + 1
          WHEN 2 * (cents % n_rows) = n_rows THEN cents // n_rows + ((cents // n_rows) % 2)
          ELSE cents // n_rows END) / 100.0 AS avg_amount,
    round_even(fraud_count / total_transactions * 1e4, 0) / 1e4 AS fraud_rate
FROM m_fig ORDER BY rank
