SELECT txn_id, settled_count, settled_amount FROM feed_keys
