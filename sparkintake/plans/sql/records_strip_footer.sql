WITH recs AS (
    SELECT l.file_path, l.pos, l.value,
           coalesce((SELECT max(s.footer_lines) FROM feed_specs s
                     WHERE s.source_table = 'landed_lines' AND regexp_full_match(l.file_path, s.file_pattern)), 0) AS n
    FROM landed_lines l
    WHERE length(l.value) > 0
),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY file_path ORDER BY pos DESC) AS from_bottom FROM recs
)
SELECT file_path, pos, value FROM ranked WHERE from_bottom > n
