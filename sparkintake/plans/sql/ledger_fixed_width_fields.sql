WITH spec AS (
    SELECT * FROM feed_specs WHERE dataset = 'ledger'
),
layout AS (
    SELECT list_transform(string_split(record_layout, ','),
                          lambda p: [CAST(string_split(p, '|')[1] AS INTEGER), CAST(string_split(p, '|')[2] AS INTEGER)]) AS pairs
    FROM spec
),
recs AS (
    SELECT l.file_path, l.pos, l.value
    FROM landed_lines l, spec
    WHERE regexp_full_match(l.file_path, spec.file_pattern) AND length(l.value) > 0
),
sliced AS (
    SELECT file_path, pos,
           list_transform(pairs, lambda p: CASE WHEN length(value) >= p[1] THEN regexp_replace(substring(value, p[1], p[2]), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END) AS t
    FROM recs, layout
)
SELECT file_path, pos,
       list_transform(t, lambda x: nullif(regexp_replace(
           CASE WHEN starts_with(x, '"') AND ends_with(x, '"') THEN substr(x, 2, greatest(length(x) - 2, 0)) ELSE x END,
           '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS fields
FROM sliced
