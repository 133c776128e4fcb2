WITH s AS (SELECT file_pattern, field_delimiter FROM feed_specs WHERE dataset = 'txn'),
split AS (
    SELECT l.file_path, l.pos, string_split_regex(l.value, s.field_delimiter) AS raw
    FROM landed_lines l, s
    WHERE regexp_full_match(l.file_path, s.file_pattern) AND length(l.value) > 0
),
trimmed AS (
    SELECT file_path, pos, len(raw) AS field_count, list_transform(raw, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t FROM split
)
SELECT file_path, pos,
       list_transform(t, lambda x: nullif(regexp_replace(
           CASE WHEN starts_with(x, '"') AND ends_with(x, '"') THEN substr(x, 2, greatest(length(x) - 2, 0)) ELSE x END,
           '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS fields
FROM trimmed
