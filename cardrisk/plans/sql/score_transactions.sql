WITH {common} SELECT txn_id, received_at, merchant_id, customer_id, transaction_time, Amount, Class,
    amount_score, velocity_score, off_hours_score, rule_risk, ml_probability, final_risk_score, risk_label FROM scored
