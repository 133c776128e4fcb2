SELECT l.file_path, l.pos,
       CAST(strptime(regexp_extract(l.file_path, s.tag_pattern, 1), '%Y%m%d') AS DATE) AS feed_date,
       CAST(regexp_extract(l.file_path, s.tag_pattern, 2) AS INTEGER) AS feed_hour
FROM landed_lines l, (SELECT file_pattern, tag_pattern FROM feed_specs WHERE dataset = 'txn') s
WHERE regexp_full_match(l.file_path, s.file_pattern)
