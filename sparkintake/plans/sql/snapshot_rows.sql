SELECT * FROM member_snapshots
