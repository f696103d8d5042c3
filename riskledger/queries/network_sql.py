"""Reference SQL for the queries in ``network``."""

from riskledger.queries import shared_sql as shared

_VIEWS = f"{shared.transfer_views()}, {shared.alert_views()}, {shared.anchor_views()}"

ALERTED_COUNTERPARTY_EXPOSURE = f"""WITH {_VIEWS},
marked AS (
    SELECT anchors.acct, txn_day, counterparty, amt_in, amt_out,
           counterparty <> anchors.acct AND positives.event_day < anchors.event_day AS exposed
    FROM anchors
    LEFT JOIN ledger ON ledger.acct = anchors.acct AND anchors.event_day::BIGINT - txn_day BETWEEN 1 AND 60
    LEFT JOIN positives ON positives.acct = counterparty
)
SELECT acct, count(txn_day) AS tx_cnt, count(*) FILTER (exposed) AS exposed_cnt,
       count(DISTINCT counterparty) FILTER (exposed) AS alerted_ctp,
       coalesce(sum(amt_in) FILTER (exposed), 0) AS exposed_amt_in,
       coalesce(sum(amt_out) FILTER (exposed), 0) AS exposed_amt_out
FROM marked GROUP BY acct"""

TRACE_FUNDS_FORWARD = f"""WITH RECURSIVE {_VIEWS},
links AS (SELECT DISTINCT payer, payee, txn_day FROM normalised WHERE payer <> payee AND txn_day IS NOT NULL),
chains AS (
    SELECT payee AS acct, txn_day AS day, 1 AS hops
    FROM links JOIN positives ON payer = acct WHERE event_day::BIGINT - txn_day BETWEEN 1 AND 60
    UNION
    SELECT payee, txn_day, hops + 1 FROM chains JOIN links ON payer = acct WHERE txn_day > day AND hops < 4
)
SELECT acct, min(day) AS first_day, min(hops) AS min_hops FROM chains GROUP BY acct"""
