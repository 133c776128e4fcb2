SELECT * EXCLUDE (pos) FROM {txn_frame_records}
