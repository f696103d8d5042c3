"""Shared CTEs and expressions for the reference SQL, in DuckDB's dialect.

They implement each definition directly and aren't optimised for scale, so that tests can validate the
Spark jobs against an independent implementation.
"""

from __future__ import annotations


def clean_id(column: str) -> str:
    """Return SQL that trims Unicode whitespace from an id and converts an empty result to null."""
    whitespace = r"[\pZ\t-\r\x85]+"
    return (
        f"nullif(regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g'), '')"
    )


def decimal_number(column: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if it is invalid or non-finite."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    number = f"try_cast(trim({column}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND isfinite({number}) THEN {number} END"


def clamp(value: str, low: str, high: str) -> str:
    """Return SQL that clamps a value between two bounds; a null bound is ignored."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def ledger_sql(transfers: str) -> str:
    """Return SQL that expands normalised transfers into payer and payee rows."""
    common_cols = "channel_type, currency_bucket, min_of_day, min5_bin, is_night, is_peak, load_day"
    return f"""
    SELECT * FROM (
        SELECT payer AS acct, payee AS counterparty, 'payer' AS role, txn_day, txn_amt, 0::DOUBLE AS amt_in,
               txn_amt AS amt_out, is_self_txn_num, is_our_bank_from AS is_our_bank, {common_cols} FROM {transfers}
        UNION ALL
        SELECT payee, payer, 'payee', txn_day, txn_amt, txn_amt, 0, is_self_txn_num, is_our_bank_to, {common_cols}
        FROM {transfers}
    ) WHERE acct IS NOT NULL AND txn_day IS NOT NULL"""


def transfer_views(transfers: str = "transfers", fitted_on: str = "true") -> str:
    """Return CTEs for normalised transfers, clipped and unclipped ledgers, categories and account activity.

    ``fitted_on`` is a SQL predicate selecting the rows used to fit the amount cap and the categories.
    """
    return rf"""
timed AS (
    SELECT *, (CASE
        WHEN regexp_full_match(txn_time, '(?s) *\d{{1,4}} *: *\d{{1,4}} *(:.*)?')
            THEN 60 * trim(split_part(txn_time, ':', 1))::INT + trim(split_part(txn_time, ':', 2))::INT
        WHEN regexp_full_match(txn_time, '\d{{4}}') THEN 60 * txn_time[1:2]::INT + txn_time[3:4]::INT
        WHEN regexp_full_match(txn_time, '\d{{1,9}}') THEN txn_time::INT
    END)::INT AS min_of_day
    FROM {transfers}
),
normalised AS (
    SELECT from_acct, to_acct, txn_date, txn_time, load_day, min_of_day,
           {clean_id("from_acct")} AS payer,
           {clean_id("to_acct")} AS payee,
           txn_date AS txn_day,
           CASE WHEN isfinite(txn_amt) THEN txn_amt END AS txn_amt,
           CASE is_self_txn WHEN 'Y' THEN 1 WHEN 'N' THEN 0 ELSE -1 END AS is_self_txn_num,
           coalesce({decimal_number("from_acct_type")} = 1, false)::INT AS is_our_bank_from,
           coalesce({decimal_number("to_acct_type")} = 1, false)::INT AS is_our_bank_to,
           CASE WHEN upper(currency_type) IN ('TWD', 'USD') THEN upper(currency_type) ELSE 'OTHER' END
               AS currency_bucket,
           coalesce(nullif(channel_type, ''), 'UNK') AS channel_type,
           min_of_day // 5 * 5 AS min5_bin,
           (min_of_day >= 1320 OR min_of_day < 360)::INT AS is_night,
           (min_of_day >= 540 AND min_of_day < 720 OR min_of_day >= 840 AND min_of_day < 1020)::INT AS is_peak
    FROM timed
),
clipped AS (
    SELECT * REPLACE ({clamp("txn_amt", "-cap", "cap")} AS txn_amt)
    FROM (
        SELECT *, (SELECT quantile_cont(abs(txn_amt), 0.995) FROM normalised WHERE {fitted_on}) AS cap FROM normalised
    )
),
ledger AS ({ledger_sql("clipped")}),
unclipped_ledger AS ({ledger_sql("normalised")}),
categories AS (
    SELECT 'chan' AS prefix, channel_type AS category FROM normalised WHERE {fitted_on}
    UNION SELECT 'chan', 'UNK'
    UNION SELECT 'ccy', currency_bucket FROM normalised WHERE {fitted_on}
),
last_days AS (
    SELECT acct, max(txn_day) AS last_txn_day
    FROM (SELECT payer AS acct, txn_day FROM normalised UNION ALL SELECT payee, txn_day FROM normalised)
    WHERE acct IS NOT NULL GROUP BY acct
),
activity AS (
    SELECT acct, tx_cnt, uniq_ctp, coalesce(bin5_entropy, 0) AS bin5_entropy, amt_abs_std, event_day
    FROM (
        SELECT acct, count(*) AS tx_cnt, count(DISTINCT counterparty) AS uniq_ctp,
               coalesce(stddev_pop(abs(txn_amt)), 0) AS amt_abs_std, max(txn_day) + 1 AS event_day
        FROM ledger GROUP BY acct
    ) LEFT JOIN (
        SELECT acct, -sum(p * ln(p)) AS bin5_entropy FROM ({value_shares("ledger", "acct", "min5_bin")}) GROUP BY acct
    ) USING (acct)
)"""


def value_shares(table: str, group_by: str, column: str) -> str:
    """Return SQL for ``p``, the relative frequency of each non-null value of a column within its group."""
    return f"""
    SELECT {group_by}, count(*) / sum(count(*)) OVER (PARTITION BY {group_by}) AS p
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {group_by}, {column}"""


def alert_views(alerts: str = "alerts") -> str:
    """Return CTEs for the valid alerts and the positive keys."""
    return f"""
usable_alerts AS (
    SELECT * FROM (SELECT line_no, {clean_id("acct")} AS acct, event_date AS event_day FROM {alerts})
    WHERE acct IS NOT NULL AND event_day IS NOT NULL
),
positives AS (
    SELECT acct, arg_min(event_day, line_no) AS event_day, 1 AS label, 0 AS is_unlabeled
    FROM usable_alerts GROUP BY acct
)"""


TRAINING_VIEWS = """
candidates AS (SELECT * FROM activity WHERE acct NOT IN (SELECT acct FROM positives)),
negatives AS (
    SELECT acct, event_day, 0 AS label, 1 AS is_unlabeled, row_number() OVER (
        ORDER BY tx_cnt DESC, uniq_ctp DESC, round(bin5_entropy, 9) DESC, round(amt_abs_std, 6) DESC, acct
    ) AS pick_no
    FROM candidates QUALIFY pick_no <= greatest(1, 20 * (SELECT count(*) FROM positives))
),
train_keys AS (SELECT * FROM positives UNION ALL SELECT * EXCLUDE (pick_no) FROM negatives)"""


def anchor_views(predict_list: str = "predict_list") -> str:
    """Return a CTE with the anchor day of each account to score."""
    return f"""
anchors AS (
    SELECT acct, coalesce(last_txn_day, (SELECT max(txn_day) FROM normalised)) + 1 AS event_day,
           last_txn_day IS NOT NULL AS seen
    FROM (SELECT DISTINCT {clean_id("acct")} AS acct FROM {predict_list}) LEFT JOIN last_days USING (acct)
    WHERE acct IS NOT NULL
)"""


def latest_keys(ledger: str = "ledger") -> str:
    """Return SQL for keys that anchor each ledger account on the day after its last transaction."""
    return f"SELECT 'latest' AS part, acct, max(txn_day) + 1 AS event_day FROM {ledger} GROUP BY acct"


# Lookback window per ``part``: 60 days, falling back to 90 days and then to all history if the window is empty.
LOOKBACK_LIMIT_EXPR = """CASE WHEN min(delta_days) OVER (PARTITION BY part) <= 60 THEN 60
                   WHEN min(delta_days) OVER (PARTITION BY part) <= 90 THEN 90 ELSE delta_days END"""


def window_views(keys_sql: str, limit: str = "60", ledger: str = "ledger") -> str:
    """Return CTEs for the lookback window rows and all features of keys with ``part``, ``acct`` and ``event_day``."""

    def join_distribution_stats(column: str, *agg_exprs: str) -> str:
        per_value = value_shares("windowed", "part, acct", column)
        per_key = (
            f"SELECT part, acct, {', '.join(agg_exprs)} FROM ({per_value}) GROUP BY ALL"
        )
        return f"LEFT JOIN ({per_key}) USING (part, acct)"

    entropy = "-sum(p * ln(p + 1e-12))"
    return f"""
keys AS ({keys_sql}),
windowed AS (
    SELECT * FROM (
        SELECT *, {limit} AS most_days
        FROM (SELECT *, event_day::BIGINT - txn_day AS delta_days FROM keys JOIN {ledger} USING (acct))
        WHERE delta_days >= 1
    ) WHERE delta_days <= most_days
),
totals AS (
    SELECT part, acct, count(*) AS tx_cnt,
           count(*) FILTER (amt_in > 0) AS in_cnt, count(*) FILTER (amt_out > 0) AS out_cnt,
           in_cnt / nullif(out_cnt, 0) AS in_out_ratio,
           coalesce(sum(amt_in), 0) AS amt_in_sum, coalesce(sum(amt_out), 0) AS amt_out_sum,
           amt_in_sum - amt_out_sum AS net_flow,
           avg(abs(txn_amt)) AS amt_abs_mean, stddev_pop(abs(txn_amt)) AS amt_abs_std, max(txn_amt) AS amt_max,
           count(DISTINCT txn_day) AS active_days, count(DISTINCT counterparty) AS uniq_ctp,
           avg((is_self_txn_num = 1)::INT) AS self_ratio, avg(is_our_bank) AS ourbank_ratio,
           avg(is_night) AS night_ratio, avg(is_peak) AS peak_ratio
    FROM windowed GROUP BY part, acct
),
measured AS (
    SELECT part, acct, coalesce(COLUMNS(* EXCLUDE (part, acct)), 0) FROM (
        SELECT * FROM (SELECT part, acct FROM keys) LEFT JOIN totals USING (part, acct)
        {join_distribution_stats("counterparty", f"{entropy} AS ctp_entropy", "sum(p * p) AS ctp_herfindahl")}
        {join_distribution_stats("min5_bin", "count(*) AS bin5_cnt", "max(p) AS bin5_top1_ratio", f"{entropy} AS bin5_entropy")}
        {join_distribution_stats("channel_type", f"{entropy} AS channel_type_entropy", "max(p) AS channel_type_top1")}
        {join_distribution_stats("currency_bucket", f"{entropy} AS currency_bucket_entropy", "max(p) AS currency_bucket_top1")}
    )
),
category_counts AS (
    SELECT part, acct, prefix, category, coalesce(n, 0) AS cnt, coalesce(n / tx_cnt, 0) AS share
    FROM (SELECT part, acct, tx_cnt, unnest((SELECT list(categories) FROM categories), recursive := true) FROM measured)
    LEFT JOIN (
        SELECT part, acct, 'chan' AS prefix, channel_type AS category, count(*) AS n FROM windowed GROUP BY ALL
        UNION ALL SELECT part, acct, 'ccy', currency_bucket, count(*) FROM windowed GROUP BY ALL
    ) USING (part, acct, prefix, category)
),
cells AS (
    SELECT * FROM (
        UNPIVOT (SELECT part, acct, COLUMNS(* EXCLUDE (part, acct))::DOUBLE FROM measured)
        ON COLUMNS(* EXCLUDE (part, acct)) INTO NAME feature VALUE value
    )
    UNION ALL SELECT part, acct, prefix || '_' || category, cnt FROM category_counts
    UNION ALL SELECT part, acct, prefix || '_pct_' || prefix || '_' || category, share FROM category_counts
)"""


TRAIN_SIDE = "SELECT 'train' AS part, * FROM train_keys"
BOTH_SIDES = (
    f"{TRAIN_SIDE} UNION ALL SELECT 'predict', acct, event_day, NULL, NULL FROM anchors"
)

IS_LOG_SCALED = "(feature IN ('tx_cnt', 'in_cnt', 'out_cnt', 'active_days', 'uniq_ctp') OR starts_with(feature, 'amt_'))"
IS_CAPPED = f"""({IS_LOG_SCALED} OR feature = 'net_flow'
    OR regexp_matches(feature, '^(chan|ccy)_') AND NOT contains(feature, 'pct_'))"""


def fitted_caps(feature_values: str) -> str:
    """Return SQL that fits quantile caps on a long-format table with ``feature`` and ``value`` columns."""
    return f"""
    SELECT feature, quantile_cont(value, 0.005) AS low_cap, quantile_cont(value, 0.995) AS high_cap
    FROM {feature_values} WHERE {IS_CAPPED} AND value IS NOT NULL GROUP BY feature"""


def capped_cells(feature_values: str, caps: str) -> str:
    """Return SQL that clips each value to its feature's caps."""
    return f"""
    SELECT * EXCLUDE (low_cap, high_cap) REPLACE ({clamp("value", "low_cap", "high_cap")} AS value)
    FROM {feature_values} LEFT JOIN {caps} USING (feature)"""


def scaled_cells(feature_values: str, caps: str) -> str:
    """Return SQL that clips feature values and then log-scales them where applicable."""
    return f"""
    SELECT * REPLACE (CASE WHEN {IS_LOG_SCALED} THEN ln(1 + {clamp("value", "0", "NULL")})
                           WHEN feature = 'net_flow' THEN sign(value) * ln(1 + abs(value))
                           ELSE value END AS value)
    FROM ({capped_cells(feature_values, caps)})"""


TRAIN_FEATURE_NAMES = """
names AS (
    SELECT column_name AS feature, (row_number() OVER (ORDER BY ordinal_position))::INT AS feature_no
    FROM information_schema.columns
    WHERE table_name = 'train_features' AND column_name NOT IN ('acct', 'label', 'is_unlabeled')
)"""


def dated_view(name: str, table: str, raw_col: str, fallback_col: str) -> str:
    """Return a CTE that adds ``date_column`` and its parsed ``day_number`` or ``calendar_date`` to a text table."""
    return rf"""
{name} AS (
    SELECT *, CASE WHEN numbered THEN date_text::INT END AS day_number,
           CASE WHEN numbered OR starts_with(date_text, '0000') THEN NULL
                WHEN regexp_full_match(date_text, '\d{{8}}') THEN try_strptime(date_text, '%Y%m%d')::DATE
                WHEN regexp_full_match(date_text, '(?s)\d{{4}}-\d\d-\d\d([ T].*)?')
                    THEN try_strptime(date_text[1:10], '%Y-%m-%d')::DATE
           END AS calendar_date
    FROM (
        SELECT *, bool_and(regexp_full_match(date_text, '\d{{1,7}}')) OVER () AS numbered FROM (
            SELECT *, CASE WHEN count({raw_col}) OVER () > 0 THEN '{raw_col}' ELSE '{fallback_col}' END AS date_column,
                   CASE WHEN count({raw_col}) OVER () > 0 THEN {raw_col} ELSE {fallback_col} END AS date_text
            FROM {table}
        )
    )
)"""


DATED_VIEWS = ",".join(
    [
        dated_view("transfer_dates", "dated_transfers", "txn_date_raw", "txn_date"),
        dated_view("alert_dates", "dated_alerts", "event_date_raw", "event_date"),
    ]
)
DATED_DAY = "coalesce(day_number, calendar_date - (SELECT min(calendar_date) FROM transfer_dates))::INT"


def with_midranks(table: str, group_by: str, score_col: str) -> str:
    """Return SQL that adds each row's rank by score within its group, averaged over ties."""
    return f"""
    SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {score_col}) + (count(*) OVER (PARTITION BY {group_by}, {score_col}) - 1) / 2
        AS midrank
    FROM {table}"""


AUC_FROM_MIDRANKS = """(avg(midrank) FILTER (label = 1) - (count(*) FILTER (label = 1) + 1) / 2)
    / nullif(count(*) FILTER (label = 0), 0)"""
