WITH spec AS (
    SELECT * FROM feed_specs WHERE dataset = 'multi'
),
recs AS (
    SELECT l.file_path, l.pos, l.value,
           dense_rank() OVER (PARTITION BY l.file_path ORDER BY l.pos) AS from_top
    FROM landed_lines l, spec
    WHERE regexp_full_match(l.file_path, spec.file_pattern) AND length(l.value) > 0
),
second AS (
    SELECT r.file_path, r.pos, string_split_regex(r.value, spec.field_delimiter)[2] AS raw
    FROM recs r, spec
    WHERE r.from_top > spec.header_lines
),
normal AS (
    SELECT file_path, pos, regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM second
),
field AS (
    SELECT file_path, pos,
           nullif(regexp_replace(CASE WHEN starts_with(t, '"') AND ends_with(t, '"') THEN substr(t, 2, greatest(length(t) - 2, 0)) ELSE t END,
                                 '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS x
    FROM normal
),
parts AS (
    SELECT file_path, pos,
           regexp_extract(x, '^(.*?)(?:\.([0-9]{1,9}))?$', 1) AS whole,
           regexp_extract(x, '^(.*?)(?:\.([0-9]{1,9}))?$', 2) AS frac
    FROM field
)
SELECT file_path, pos,
       try_strptime(whole, '%d/%m/%Y %H:%M:%S')
           + to_microseconds(CASE WHEN frac = '' THEN 0 ELSE CAST(rpad(substr(frac, 1, 6), 6, '0') AS BIGINT) END) AS src_timestamp
FROM parts
