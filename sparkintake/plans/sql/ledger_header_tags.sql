WITH spec AS (
    SELECT * FROM feed_specs WHERE dataset = 'ledger'
),
recs AS (
    SELECT l.file_path, l.pos, l.value,
           dense_rank() OVER (PARTITION BY l.file_path ORDER BY l.pos) AS from_top
    FROM landed_lines l, spec
    WHERE regexp_full_match(l.file_path, spec.file_pattern) AND length(l.value) > 0
),
headers AS (
    SELECT r.file_path,
           regexp_extract(list_aggr(list(r.value ORDER BY r.pos), 'string_agg', chr(10)), spec.header_pattern, 1) AS batch_header
    FROM recs r, spec
    WHERE r.from_top <= spec.header_lines
    GROUP BY r.file_path, spec.header_pattern
)
SELECT r.file_path, r.pos, h.batch_header
FROM recs r
JOIN headers h ON h.file_path = r.file_path, spec
WHERE r.from_top > spec.header_lines
