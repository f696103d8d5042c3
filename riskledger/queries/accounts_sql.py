"""SQL equivalents of the queries in ``accounts``."""

from riskledger.queries.shared_sql import (
    TRAINING_VIEWS,
    alert_views,
    anchor_views,
    transfer_views,
)

_WITH = f"WITH {transfer_views()}, {alert_views()}, {TRAINING_VIEWS}, {anchor_views()}"

ACCOUNT_LAST_DAYS = f"{_WITH} SELECT * FROM last_days"
POSITIVE_KEYS = f"{_WITH} SELECT * FROM positives"
ACCOUNT_ACTIVITY = f"{_WITH} SELECT * EXCLUDE (event_day) FROM activity"
UNLABELED_CANDIDATES = f"{_WITH} SELECT acct, event_day, tx_cnt, uniq_ctp, bin5_entropy, amt_abs_std FROM candidates"
HARD_NEGATIVES = f"{_WITH} SELECT * FROM negatives"
TRAINING_KEYS = f"{_WITH} SELECT * FROM train_keys"
PREDICT_ANCHORS = f"{_WITH} SELECT * FROM anchors"
