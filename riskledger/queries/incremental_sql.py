"""SQL equivalents of the queries in ``incremental``, each computed as a single batch over all rows."""

from riskledger.queries import shared_sql as shared

_WITH = f"WITH {shared.transfer_views()}, {shared.alert_views()}"
_SUMS = (
    "coalesce(sum(amt_in), 0) AS amt_in_sum, coalesce(sum(amt_out), 0) AS amt_out_sum"
)
_LATEST_DELIVERY = "(SELECT max(load_day) FROM transfers)"

STREAM_LEDGER_INGEST = f"{_WITH} SELECT * FROM unclipped_ledger"

STREAM_ACCOUNT_ACTIVITY = f"""{_WITH}
SELECT acct, event_day, tx_cnt, uniq_ctp, bin5_entropy, unclipped_std AS amt_abs_std
FROM activity
JOIN (SELECT acct, coalesce(stddev_pop(abs(txn_amt)), 0) AS unclipped_std FROM unclipped_ledger GROUP BY acct)
USING (acct)"""

STREAM_FIVE_MINUTE_ACTIVITY = f"""{_WITH}
SELECT acct, txn_day, min5_bin, count(*) AS tx_cnt, {_SUMS}
FROM unclipped_ledger WHERE min5_bin IS NOT NULL GROUP BY acct, txn_day, min5_bin HAVING count(*) >= 3"""

STREAM_LOOKBACK_FEATURES = f"""{_WITH}, {shared.window_views(shared.latest_keys(), ledger="unclipped_ledger")}
SELECT acct, event_day, tx_cnt, in_cnt, out_cnt, amt_in_sum, amt_out_sum, amt_abs_mean, amt_max, active_days,
       uniq_ctp, self_ratio, night_ratio, peak_ratio
FROM keys JOIN measured USING (acct)"""

STREAM_POSITIVE_KEYS = f"""{_WITH}
SELECT acct, arg_min(event_day, line_no) AS event_day, min(line_no) AS first_line_no, count(*) AS alert_cnt
FROM usable_alerts GROUP BY acct"""

STREAM_ALERT_LOOKBACK = f"""{_WITH}
SELECT line_no, alert.acct, event_day, count(txn_day) AS tx_cnt, {_SUMS}
FROM usable_alerts AS alert
LEFT JOIN unclipped_ledger AS entry ON entry.acct = alert.acct AND event_day::BIGINT - txn_day BETWEEN 1 AND 60
GROUP BY line_no, alert.acct, event_day"""

MERGE_DAILY_ACCOUNT_TOTALS = f"""{_WITH}
SELECT acct, txn_day, count(*) AS tx_cnt, count(*) FILTER (amt_in > 0) AS in_cnt,
       count(*) FILTER (amt_out > 0) AS out_cnt, {_SUMS}, max(load_day) AS last_load_day
FROM unclipped_ledger GROUP BY acct, txn_day"""

REFRESH_INFERENCE_FEATURES = f"""
WITH {shared.transfer_views(fitted_on=f"load_day < {_LATEST_DELIVERY}")}, {shared.anchor_views()},
{shared.window_views("SELECT 'predict' AS part, acct, event_day FROM anchors")}
SELECT acct, feature, value, acct IN (SELECT acct FROM ledger WHERE load_day = {_LATEST_DELIVERY}) AS refreshed
FROM cells"""
