"""Reference SQL for the queries in ``scaling`` whose output schema doesn't depend on the stored features."""

from riskledger.queries import shared_sql as shared

_WITH = f"""WITH {shared.TRAIN_FEATURE_NAMES},
train_cells AS (
    UNPIVOT train_features ON COLUMNS(* EXCLUDE (acct, label, is_unlabeled)) INTO NAME feature VALUE value
)"""

FIT_FEATURE_CAPS = f"{_WITH} {shared.fitted_caps('train_cells')}"

FEATURE_DRIFT = f"""{_WITH},
absent AS (
    SELECT feature FROM names
    EXCEPT SELECT column_name FROM information_schema.columns WHERE table_name = 'predict_features'
),
pooled AS (
    SELECT feature, value, 1 AS in_train FROM train_cells
    UNION ALL
    SELECT feature, value, 0 FROM (UNPIVOT predict_features ON COLUMNS(* EXCLUDE (acct)) INTO NAME feature VALUE value)
    UNION ALL
    SELECT unnest((SELECT list(feature) FROM absent)), 0, 0 FROM predict_features
),
gaps AS (
    SELECT feature, in_train,
           sum(in_train) OVER so_far / nullif(sum(in_train) OVER whole, 0)
           - sum(1 - in_train) OVER so_far / nullif(sum(1 - in_train) OVER whole, 0) AS gap
    FROM pooled WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(*) FILTER (in_train = 1) AS train_cnt, count(*) FILTER (in_train = 0) AS predict_cnt,
       max(abs(gap)) AS distance,
       (row_number() OVER (ORDER BY round(distance, 9) DESC NULLS LAST, feature))::INT AS drift_rank
FROM names LEFT JOIN gaps USING (feature) GROUP BY feature"""

FEATURE_SEPARATION = f"""{_WITH}
SELECT feature, avg(value) FILTER (label = 1) AS positive_mean, avg(value) FILTER (label = 0) AS unlabeled_mean,
       {shared.AUC_FROM_MIDRANKS} AS auc
FROM names LEFT JOIN ({shared.with_midranks("train_cells", "feature", "value")}) USING (feature) GROUP BY feature"""
