SELECT l.file_path, l.pos, regexp_extract(l.value, s.record_format, 0) AS value
FROM landed_lines l, (SELECT file_pattern, record_format FROM feed_specs WHERE dataset = 'multi') s
WHERE regexp_full_match(l.file_path, s.file_pattern)
  AND length(l.value) > 0
  AND regexp_matches(l.value, s.record_format)
