WITH text AS (
    SELECT txn_ref, source_file,
           CAST(txn_ts AS VARCHAR) AS c1,
           CAST(value_date AS VARCHAR) AS c2,
           CAST(account_id AS VARCHAR) AS c3,
           txn_ref AS c4,
           regexp_replace(regexp_replace(CAST(amount AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS c5,
           currency AS c6,
           channel AS c7,
           memo AS c8
    FROM curated_txns
)
SELECT txn_ref, source_file,
       sha256(concat_ws('|',
           coalesce('V' || length(c1) || ':' || c1, 'N'),
           coalesce('V' || length(c2) || ':' || c2, 'N'),
           coalesce('V' || length(c3) || ':' || c3, 'N'),
           coalesce('V' || length(c4) || ':' || c4, 'N'),
           coalesce('V' || length(c5) || ':' || c5, 'N'),
           coalesce('V' || length(c6) || ':' || c6, 'N'),
           coalesce('V' || length(c7) || ':' || c7, 'N'),
           coalesce('V' || length(c8) || ':' || c8, 'N'))) AS row_hash
FROM text
