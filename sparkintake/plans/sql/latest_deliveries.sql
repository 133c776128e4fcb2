WITH spec AS (
    SELECT file_pattern FROM feed_specs WHERE dataset = 'ledger'
),
ledger AS (
    SELECT l.file_path, l.pos FROM landed_lines l, spec WHERE regexp_full_match(l.file_path, spec.file_pattern)
),
snap AS (
    SELECT snapshot_path, member_id, regexp_replace(snapshot_path, '/[^/]*$', '') AS folder FROM member_snapshots
)
SELECT 'ledger' AS source, file_path, pos, CAST(NULL AS VARCHAR) AS member_id
FROM ledger WHERE file_path = (SELECT max(file_path) FROM ledger)
UNION ALL
SELECT 'members' AS source, snapshot_path AS file_path, CAST(NULL AS BIGINT) AS pos, member_id
FROM snap WHERE folder = (SELECT max(folder) FROM snap)
