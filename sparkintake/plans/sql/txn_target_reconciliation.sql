WITH both_sides AS (
    SELECT source_file, txn_ref, 'delivered' AS side, (txn_ts, value_date, account_id, amount, currency, channel, memo) AS combination
    FROM {txn_frames} WHERE is_valid
    UNION ALL
    SELECT source_file, txn_ref, 'loaded', (txn_ts, value_date, account_id, amount, currency, channel, memo)
    FROM curated_txns
),
refs AS (
    SELECT source_file, txn_ref,
           count_if(side = 'delivered') > 0 AS came, count_if(side = 'loaded') > 0 AS held,
           list_sort(list(DISTINCT CAST(combination AS VARCHAR)) FILTER (side = 'delivered')) AS came_with,
           list_sort(list(DISTINCT CAST(combination AS VARCHAR)) FILTER (side = 'loaded')) AS held_with
    FROM both_sides
    GROUP BY source_file, txn_ref
)
SELECT source_file,
       count_if(txn_ref IS NOT NULL AND came) AS delivered,
       count_if(txn_ref IS NOT NULL AND held) AS loaded,
       count_if(txn_ref IS NOT NULL AND came AND NOT held) AS missing,
       count_if(txn_ref IS NOT NULL AND held AND NOT came) AS unknown,
       count_if(txn_ref IS NOT NULL AND came AND held AND came_with <> held_with) AS changed
FROM refs
GROUP BY source_file
