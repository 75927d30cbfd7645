WITH {common} SELECT txn_id, received_at, customer_id, customer_rows, velocity_score FROM scored
