WITH {common} SELECT txn_id, received_at, transaction_time, off_hours_score FROM scored
