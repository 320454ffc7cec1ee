"""Reference SQL (DuckDB dialect) shared by the payment query tests.

These statements restate what the Spark jobs compute in plain SQL over the
raw tables registered as views under their own names; the tests run both
and compare.
"""

# Clean payments: valid rows only, then the latest ingested version per id.
CLEAN_PAYMENTS_CTE = """
clean AS (
  SELECT transaction_id, user_id, "timestamp", amount, merchant_category,
         device_id, location, is_fraud, ingested_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS _rk
    FROM payments
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND ingested_at IS NOT NULL AND is_fraud IN (0, 1)
  ) WHERE _rk = 1
)"""

# Per-user history features over clean payments, restated with per-user
# windows: running count, past mean (exact decimal sums), gap, 1 h and 24 h
# counts, account age and past modes (ties to the first value to reach the
# count).
HISTORY_CTE = CLEAN_PAYMENTS_CTE + """,
h0 AS (
  SELECT *, epoch("timestamp")::BIGINT AS t,
         COALESCE(amount, 0)::DECIMAL(38,10) AS a,
         row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id) AS rn,
         CASE WHEN device_id IS NOT NULL THEN row_number() OVER (
           PARTITION BY user_id, device_id ORDER BY "timestamp", transaction_id) END AS dc,
         CASE WHEN location IS NOT NULL THEN row_number() OVER (
           PARTITION BY user_id, location ORDER BY "timestamp", transaction_id) END AS lc
  FROM clean
),
h1 AS (
  SELECT *,
    sum(a) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS psum,
    lag(t) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id) AS prev_t,
    min(t) OVER (PARTITION BY user_id) AS first_t,
    count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 3601 PRECEDING) AS old1,
    count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 86401 PRECEDING) AS old24,
    min(CASE WHEN device_id IS NOT NULL THEN {'c': -dc, 't': t, 'id': transaction_id, 'v': device_id} END)
      OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS dbest,
    min(CASE WHEN location IS NOT NULL THEN {'c': -lc, 't': t, 'id': transaction_id, 'v': location} END)
      OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lbest
  FROM h0
),
hist AS (
  SELECT *,
    CASE WHEN rn = 1 THEN COALESCE(amount, 0) ELSE psum::DOUBLE / (rn - 1)::DOUBLE END AS past_mean,
    CASE WHEN prev_t IS NULL THEN 0.0 ELSE (t - prev_t) / 3600.0 END AS gap_hours,
    (rn - 1 - COALESCE(old1, 0))::INTEGER AS count_1h,
    (rn - 1 - COALESCE(old24, 0))::INTEGER AS count_24h,
    (t - first_t) / 86400.0 AS account_age_days,
    rn AS transaction_frequency,
    COALESCE(dbest.v, device_id) AS most_used_device,
    COALESCE(lbest.v, location) AS most_used_location
  FROM h1
),
histx AS (
  SELECT *,
    CASE WHEN past_mean = 0 THEN 0.0 ELSE 100.0 * (COALESCE(amount, 0) - past_mean) / past_mean END AS deviation_pct,
    CASE WHEN device_id IS NOT DISTINCT FROM most_used_device THEN 0 ELSE 1 END AS device_changed,
    CASE WHEN location IS NOT DISTINCT FROM most_used_location THEN 0 ELSE 1 END AS location_changed
  FROM hist
)"""
