WITH dated AS (
    SELECT *, CAST(regexp_extract(snapshot_path, 'snapshot=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS day,
           CAST((member_index, guid, is_active, balance, age, name, contact, registered, latitude, longitude, tags, friends, favorite_fruit) AS VARCHAR) AS state
    FROM member_snapshots
),
days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS n, lead(day) OVER (ORDER BY day) AS next_day
    FROM (SELECT DISTINCT day FROM dated)
),
daily AS (
    SELECT dated.*, n, next_day
    FROM dated JOIN days USING (day)
    QUALIFY row_number() OVER (PARTITION BY member_id, day ORDER BY snapshot_path DESC) = 1
),
compared AS (
    SELECT *, lag(n) OVER w = n - 1 AND lag(state) OVER w = state AS same
    FROM daily
    WINDOW w AS (PARTITION BY member_id ORDER BY n)
),
runs AS (
    SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY member_id ORDER BY n) AS version
    FROM compared
)
SELECT member_id, min(day) AS valid_from, arg_max_null(next_day, n) AS valid_to, count(*) AS snapshots,
       arg_min_null(is_active, n) AS is_active, arg_min_null(balance, n) AS balance, arg_min_null(age, n) AS age,
       arg_min_null(registered, n) AS registered, arg_min_null(favorite_fruit, n) AS favorite_fruit
FROM runs
GROUP BY member_id, version
