SELECT l.file_path, l.pos, regexp_replace(l.value, s.cleanse_regex, '', 'g') AS value
FROM landed_lines l, (SELECT file_pattern, cleanse_regex FROM feed_specs WHERE dataset = 'txn') s
WHERE regexp_full_match(l.file_path, s.file_pattern)
