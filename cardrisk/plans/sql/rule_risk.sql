WITH {common} SELECT txn_id, received_at, amount_score, velocity_score, off_hours_score, rule_risk FROM scored
