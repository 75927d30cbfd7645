WITH {common} SELECT txn_id, received_at, Time, transaction_time FROM enriched
