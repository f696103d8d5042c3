"""SQL equivalents of the queries in ``windows``."""

from riskledger.queries import shared_sql as shared

_WITH = f"WITH {shared.transfer_views()}, {shared.alert_views()}, {shared.TRAINING_VIEWS}, {shared.anchor_views()}"
_WITH_TRAINING = (
    f"{_WITH}, {shared.window_views(shared.TRAIN_SIDE, shared.LOOKBACK_LIMIT_EXPR)}"
)

LOOKBACK_SLICE = f"""{_WITH_TRAINING}
SELECT acct, label, event_day, delta_days::INT AS delta_days, counterparty, role, txn_day, txn_amt FROM windowed"""

LOOKBACK_WIDENING = f"""{_WITH},
cases AS (SELECT unnest([1, 75, 100]) AS gap_days, acct FROM anchors),
aged AS (
    SELECT gap_days, acct, txn_day, (SELECT max(txn_date)::BIGINT FROM transfers) + gap_days - txn_day AS delta
    FROM cases LEFT JOIN ledger USING (acct)
),
limits AS (
    SELECT gap_days, CASE WHEN min(delta) <= 60 THEN 60 WHEN min(delta) <= 90 THEN 90 END AS window_days
    FROM aged GROUP BY gap_days
)
SELECT gap_days, acct, window_days,
       count(*) FILTER (delta <= coalesce(window_days, delta)) AS tx_cnt,
       min(txn_day) FILTER (delta <= coalesce(window_days, delta)) AS first_txn_day
FROM aged JOIN limits USING (gap_days) GROUP BY gap_days, acct, window_days"""

LABEL_DISTRIBUTION = f"""{_WITH}, {shared.window_views(shared.BOTH_SIDES, shared.LOOKBACK_LIMIT_EXPR)}
SELECT cohort, count(acct) AS accounts, coalesce(sum(tx_cnt), 0)::BIGINT AS window_rows,
       count(*) FILTER (tx_cnt = 0) AS empty_accounts, (25 + 2 * (SELECT count(*) FROM categories))::INT AS feature_cnt
FROM (SELECT unnest(['positive', 'unlabeled', 'predict']) AS cohort)
LEFT JOIN (
    SELECT CASE label WHEN 1 THEN 'positive' WHEN 0 THEN 'unlabeled' ELSE 'predict' END AS cohort, acct, tx_cnt
    FROM keys JOIN measured USING (part, acct)
) USING (cohort)
GROUP BY cohort"""

LATE_ROW_LEAKAGE = f"""{_WITH_TRAINING}
SELECT acct, label, event_day, count(txn_day) AS window_rows, count(*) FILTER (load_day >= event_day) AS late_rows,
       late_rows / greatest(window_rows, 1) AS late_share,
       coalesce(sum(abs(txn_amt)) FILTER (load_day >= event_day), 0) AS late_amount
FROM keys LEFT JOIN windowed USING (acct, label, event_day) GROUP BY acct, label, event_day"""

PRE_ANCHOR_ACTIVITY_CURVE = f"""{_WITH_TRAINING}
SELECT label, delta_days::INT AS delta_days, count(*) AS tx_cnt, count(DISTINCT acct) AS active_accounts,
       active_accounts / any_value(accounts) AS active_share,
       coalesce(sum(amt_in), 0) AS amt_in_sum, coalesce(sum(amt_out), 0) AS amt_out_sum
FROM windowed JOIN (SELECT label, count(*) AS accounts FROM keys GROUP BY label) USING (label)
GROUP BY label, windowed.delta_days"""
