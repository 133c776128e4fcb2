WITH snap AS (
    SELECT *, regexp_replace(snapshot_path, '/[^/]*$', '') AS folder FROM member_snapshots
),
ranked AS (
    SELECT folder, row_number() OVER (ORDER BY folder DESC) AS rk FROM (SELECT DISTINCT folder FROM snap)
),
latest AS (
    SELECT s.* EXCLUDE (snapshot_path, folder) FROM snap s JOIN ranked r USING (folder) WHERE r.rk = 1
),
previous AS (
    SELECT s.* EXCLUDE (snapshot_path, folder) FROM snap s JOIN ranked r USING (folder) WHERE r.rk = 2
),
differing AS (
    SELECT * FROM latest EXCEPT SELECT * FROM previous
)
SELECT DISTINCT member_id, member_index,
       CASE WHEN member_id IN (SELECT member_id FROM previous) THEN 'changed' ELSE 'new' END AS change
FROM differing
