SELECT l.file_path, l.pos, l.value, m.landed_at
FROM landed_lines l
JOIN landed_files m ON m.file_path = l.file_path
WHERE m.dataset = 'txn' AND m.compression = 'none'
