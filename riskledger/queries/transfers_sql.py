"""Reference SQL for the queries in ``transfers``."""

from riskledger.queries.shared_sql import (
    DATED_DAY,
    DATED_VIEWS,
    alert_views,
    clean_id,
    decimal_number,
    transfer_views,
)

_WITH = f"WITH {transfer_views()}"

CLEAN_TRANSFER_CODES = f"""{_WITH}
SELECT payer AS from_acct, payee AS to_acct, txn_day, is_self_txn_num, is_our_bank_from, is_our_bank_to,
       currency_bucket, channel_type
FROM normalised"""

TRANSFER_TIME_FIELDS = f"""{_WITH}
SELECT from_acct, txn_date, txn_time, min_of_day, min5_bin, is_night, is_peak FROM normalised"""

CLIP_AMOUNTS = f"{_WITH} SELECT from_acct, to_acct, txn_date, txn_amt, cap FROM clipped"

TWO_SIDED_LEDGER = f"{_WITH} SELECT * EXCLUDE (load_day) FROM ledger"

DATED_TRANSFER_DAYS = f"""WITH {DATED_VIEWS}
SELECT from_acct, to_acct, date_column, calendar_date, {DATED_DAY} AS txn_day, {decimal_number("txn_amt")} AS txn_amt
FROM transfer_dates"""

DATED_ALERT_DAYS = f"""WITH {DATED_VIEWS}
SELECT line_no, {clean_id("acct")} AS acct, date_column, calendar_date, {DATED_DAY} AS event_day FROM alert_dates"""

VALIDATE_TRANSFERS = f"""{_WITH},
counted AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (payer IS NULL) AS no_payer,
           count(*) FILTER (payee IS NULL) AS no_payee,
           count(*) FILTER (txn_day IS NULL) AS no_day,
           count(*) FILTER (txn_time IS NULL) AS no_time,
           count(*) FILTER (txn_time IS NOT NULL AND min_of_day IS NULL) AS bad_time,
           count(*) FILTER (min_of_day >= 1440) AS time_out_of_range,
           count(*) FILTER (txn_amt IS NULL) AS no_amount,
           count(*) FILTER (txn_amt < 0) AS negative_amount,
           count(*) FILTER (load_day > txn_day) AS late,
           count(*) FILTER (txn_day IS NULL OR payer IS NULL AND payee IS NULL) AS rejected
    FROM normalised
)
SELECT check_name, failed_rows, total_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failed_rows)"""

REPEATED_TRANSFERS = """
SELECT * EXCLUDE (load_day), count(*) AS copies, min(load_day) AS first_load_day, max(load_day) AS last_load_day
FROM transfers GROUP BY ALL HAVING count(*) > 1"""

VALIDATE_ALERTS = f"""{_WITH}, {alert_views()},
spans AS (SELECT acct, min(txn_day) AS first_day, max(txn_day) AS last_day FROM ledger GROUP BY acct),
counted AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (acct IS NULL) AS no_account,
           count(*) FILTER (event_date IS NULL) AS no_day,
           (SELECT count(*) - count(DISTINCT acct) FROM usable_alerts) AS repeated,
           count(*) FILTER (event_date < event_day) AS earlier_than_anchor,
           count(*) FILTER (acct IS NOT NULL AND event_date IS NOT NULL AND first_day IS NULL) AS no_transfers,
           count(*) FILTER (event_date <= first_day) AS before_first_transfer,
           count(*) FILTER (event_date::BIGINT - last_day > 60) AS long_after_last_transfer
    FROM (SELECT {clean_id("acct")} AS acct, event_date FROM alerts)
    LEFT JOIN positives USING (acct) LEFT JOIN spans USING (acct)
)
SELECT check_name, failed_rows, total_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failed_rows)"""

DELIVERY_DELAYS = """
SELECT delay_days, count(*) AS transfers, max(share) AS delivered_share
FROM (
    SELECT load_day::BIGINT - txn_date AS delay_days, cume_dist() OVER (ORDER BY load_day::BIGINT - txn_date) AS share
    FROM transfers WHERE txn_date IS NOT NULL
) GROUP BY delay_days"""
