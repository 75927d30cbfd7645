WITH {common}
SELECT row_number() OVER (ORDER BY final_risk_score DESC, txn_id, received_at) AS rank, txn_id, received_at, transaction_time,
    merchant_id, customer_id, Amount, rule_risk, ml_probability, final_risk_score, risk_label, Class
FROM scored WHERE final_risk_score >= 0.7 ORDER BY rank
