WITH {common} SELECT txn_id, received_at, Amount, amount_score FROM scored
