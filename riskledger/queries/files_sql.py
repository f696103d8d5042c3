"""SQL equivalents of the queries in ``files``."""

from riskledger.queries.scaling_sql import FIT_FEATURE_CAPS
from riskledger.queries.shared_sql import IS_LOG_SCALED, TRAIN_FEATURE_NAMES

FEATURE_METADATA = f"""WITH {TRAIN_FEATURE_NAMES}
SELECT feature, feature_no, low_cap, high_cap,
       CASE WHEN {IS_LOG_SCALED} THEN 'log' WHEN feature = 'net_flow' THEN 'signed_log' ELSE 'none' END AS scaling,
       60 AS window_days, 20::DOUBLE AS neg_pos_ratio
FROM names LEFT JOIN ({FIT_FEATURE_CAPS}) USING (feature)"""
