WITH seen AS (
    SELECT file_path, sum(n) AS source_rows
    FROM (
        SELECT file_path, count(*) AS n FROM landed_lines GROUP BY file_path
        UNION ALL SELECT file_path, count(*) FROM json_lines GROUP BY file_path
        UNION ALL SELECT path, count(*) FROM raw_blobs GROUP BY path
        UNION ALL SELECT snapshot_path, count(*) FROM member_snapshots GROUP BY snapshot_path
    )
    GROUP BY file_path
),
joined AS (
    SELECT coalesce(m.file_path, s.file_path) AS file_path, m.dataset AS listed_dataset, m.landed_at, s.source_rows
    FROM landed_files m
    FULL OUTER JOIN seen s ON s.file_path = m.file_path
)
SELECT file_path,
       coalesce(listed_dataset,
                (SELECT min(dataset) FROM feed_specs f WHERE regexp_full_match(joined.file_path, f.file_pattern))) AS dataset,
       listed_dataset IS NOT NULL AS in_manifest,
       source_rows IS NOT NULL AS has_content,
       CAST(coalesce(source_rows, 0) AS BIGINT) AS source_rows,
       landed_at,
       CASE WHEN listed_dataset IS NOT NULL AND source_rows IS NOT NULL THEN 'ok'
            WHEN listed_dataset IS NOT NULL THEN 'missing'
            ELSE 'unlisted' END AS status
FROM joined
