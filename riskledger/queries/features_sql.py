"""SQL equivalents of the queries in ``features``."""

from riskledger.queries import shared_sql as shared

_WITH = f"WITH {shared.transfer_views()}, {shared.alert_views()}, {shared.TRAINING_VIEWS}, {shared.anchor_views()}"
_WITH_LATEST = f"{_WITH}, {shared.window_views(shared.latest_keys())}"
_PREDICT_KEYS = "SELECT 'predict' AS part, acct, event_day FROM anchors"

_MONEY_FLOW_COLUMNS = "tx_cnt, in_cnt, out_cnt, in_out_ratio, amt_in_sum, amt_out_sum, net_flow, amt_abs_mean, amt_abs_std, amt_max"
_BEHAVIOUR_COLUMNS = (
    "active_days, uniq_ctp, self_ratio, ourbank_ratio, night_ratio, peak_ratio"
)

MONEY_FLOW_FEATURES = f"{_WITH_LATEST} SELECT acct, {_MONEY_FLOW_COLUMNS} FROM measured"
BEHAVIOUR_FEATURES = f"{_WITH_LATEST} SELECT acct, {_BEHAVIOUR_COLUMNS} FROM measured"
COUNTERPARTY_CONCENTRATION = (
    f"{_WITH_LATEST} SELECT acct, ctp_entropy, ctp_herfindahl FROM measured"
)
TIME_BIN_PROFILE = (
    f"{_WITH_LATEST} SELECT acct, bin5_cnt, bin5_top1_ratio, bin5_entropy FROM measured"
)
CATEGORY_COUNTS_AND_SHARES = (
    f"{_WITH_LATEST} SELECT * EXCLUDE (part) FROM category_counts"
)

CATEGORY_PROFILE = f"""{_WITH_LATEST}
SELECT acct, channel_type_entropy, channel_type_top1, currency_bucket_entropy, currency_bucket_top1 FROM measured"""

DAILY_FLOW_PROFILE = f"""{_WITH_LATEST},
days AS (
    SELECT acct, count(*) / sum(count(*)) OVER (PARTITION BY acct) AS p,
           coalesce(sum(amt_in) FILTER (amt_in > 0 AND counterparty IS DISTINCT FROM acct), 0) AS received,
           coalesce(sum(amt_out) FILTER (amt_out > 0 AND counterparty IS DISTINCT FROM acct), 0) AS paid
    FROM windowed GROUP BY acct, txn_day
)
SELECT acct, -sum(p * ln(p)) AS day_entropy, max(p) AS busiest_day_share,
       count(*) FILTER (received > 0 AND paid > 0) AS pass_through_days,
       coalesce(sum(least(received, paid)) / nullif(sum(received), 0), 0) AS pass_through_ratio
FROM days GROUP BY acct"""

ALERTED_ACCOUNT_PROFILE = f"""{_WITH}, {shared.window_views("SELECT 'alerted' AS part, * FROM positives")}
SELECT acct, event_day, (SELECT min(delta_days)::INT FROM windowed WHERE windowed.acct = keys.acct) AS quiet_days,
       {_MONEY_FLOW_COLUMNS}, {_BEHAVIOUR_COLUMNS}
FROM keys JOIN measured USING (acct)"""

MULTI_WINDOW_FEATURES = f"""{_WITH},
{shared.window_views("SELECT unnest([7, 30, 60, 90]) AS part, * FROM train_keys", limit="part")}
SELECT acct, part AS window_days, label, tx_cnt, amt_in_sum, amt_out_sum, amt_abs_std, active_days, uniq_ctp,
       night_ratio, ctp_entropy
FROM keys JOIN measured USING (part, acct)"""

ROLLING_DAILY_FEATURES = f"""{_WITH},
{shared.window_views("SELECT DISTINCT txn_day + 1 AS part, acct, txn_day + 1 AS event_day FROM ledger")}
SELECT acct, part AS event_day, tx_cnt, active_days, uniq_ctp, amt_in_sum, amt_out_sum,
       coalesce(amt_max, 0) AS amt_max, coalesce(night_ratio, 0) AS night_ratio
FROM totals"""

ASSEMBLE_TRAINING_FEATURES = f"""{_WITH}, {shared.window_views(shared.TRAIN_SIDE, shared.LOOKBACK_LIMIT_EXPR)}
SELECT acct, label, feature, value FROM keys JOIN cells USING (acct)"""

BUILD_INFERENCE_FEATURES = f"{_WITH}, {shared.window_views(_PREDICT_KEYS)} SELECT acct, feature, value FROM cells"

SCALED_INFERENCE_FEATURES = f"""{_WITH}, {shared.window_views(_PREDICT_KEYS)}, {shared.TRAIN_FEATURE_NAMES},
conformed AS (
    SELECT wanted.acct, wanted.feature, coalesce(arg_min(value, cells.feature), 0) AS value
    FROM (SELECT acct, unnest((SELECT list(feature) FROM names)) AS feature FROM anchors) AS wanted
    LEFT JOIN cells ON cells.acct = wanted.acct AND lower(cells.feature) = lower(wanted.feature)
    GROUP BY wanted.acct, wanted.feature
)
{shared.scaled_cells("conformed", "saved_caps")}"""

_SCALED_TABLES = f"""{shared.window_views(shared.BOTH_SIDES, shared.LOOKBACK_LIMIT_EXPR)},
caps AS ({shared.fitted_caps("(SELECT * FROM cells WHERE part = 'train')")})
SELECT part AS side, acct, label, is_unlabeled, feature, value
FROM keys JOIN ({shared.scaled_cells("cells", "caps")}) USING (part, acct)"""

BUILD_FEATURE_TABLES = f"{_WITH}, {_SCALED_TABLES}"

BUILD_DATED_FEATURE_TABLES = f"""WITH {shared.DATED_VIEWS},
numbered_transfers AS (
    SELECT * REPLACE ({shared.DATED_DAY} AS txn_date, {shared.decimal_number("txn_amt")} AS txn_amt), 0 AS load_day
    FROM transfer_dates
),
numbered_alerts AS (SELECT line_no, acct, {shared.DATED_DAY} AS event_date FROM alert_dates),
{shared.transfer_views("numbered_transfers")}, {shared.alert_views("numbered_alerts")}, {shared.TRAINING_VIEWS},
{shared.anchor_views("ledger")}, {_SCALED_TABLES}"""
