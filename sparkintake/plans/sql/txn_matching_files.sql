SELECT l.file_path, l.pos, l.value
FROM landed_lines l, (SELECT file_pattern FROM feed_specs WHERE dataset = 'txn') s
WHERE regexp_full_match(l.file_path, s.file_pattern)
