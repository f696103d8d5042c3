"""Reference SQL for the queries in ``scores``."""

from riskledger.queries.shared_sql import AUC_FROM_MIDRANKS, with_midranks

_RANKED_HOLDOUT = """
ranked AS (
    SELECT *, row_number() OVER (ORDER BY score DESC, acct) AS place, count(*) OVER () AS n FROM holdout_scores
)"""

FOLD_AUC = f"""
WITH pooled AS (SELECT fold, label, score FROM holdout_scores UNION ALL SELECT 0, label, score FROM holdout_scores)
SELECT fold, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       {AUC_FROM_MIDRANKS} AS auc
FROM ({with_midranks("pooled", "fold", "score")}) GROUP BY fold"""

ENSEMBLE_MEAN = """
SELECT acct, count(*) FILTER (stage = 'fold') AS fold_members, avg(score) FILTER (stage = 'fold') AS fold_mean,
       count(*) FILTER (stage = 'band') AS band_members, avg(score) FILTER (stage = 'band') AS band_mean
FROM member_scores GROUP BY acct"""

QUANTILE_BAND = """
WITH ordered AS (
    SELECT score, lead(score, 1, score) OVER (ORDER BY score, acct) - score AS rise,
           row_number() OVER (ORDER BY score, acct) - 1 AS i, count(*) OVER () - 1 AS last
    FROM holdout_scores
)
SELECT acct, label, score,
       (SELECT score + rise * (3 * last % 100 / 100) FROM ordered WHERE i = 3 * last // 100) AS band_low,
       (SELECT score + rise * (15 * last % 100 / 100) FROM ordered WHERE i = 15 * last // 100) AS band_high
FROM holdout_scores WHERE score BETWEEN band_low AND band_high"""

RANK_SCORES = """
SELECT *, row_number() OVER (ORDER BY score DESC, acct) AS place
FROM (SELECT acct, round(avg(score), 9) AS score FROM member_scores WHERE stage = 'fold' GROUP BY acct)"""

FLAG_TOP_RATE = f"""
SELECT acct, score, (place <= (67 * count(*) OVER () + 499) // 1000)::INT AS predict FROM ({RANK_SCORES})"""

FLAG_RATE_SWEEP = f"""WITH {_RANKED_HOLDOUT},
rates AS (
    SELECT range::INT AS rate_permille, ((SELECT count(*) FROM ranked) * range + 499) // 1000 AS flagged,
           (SELECT count(*) FROM ranked WHERE label = 1) AS positives
    FROM range(1, 201)
)
SELECT rate_permille, flagged, count(*) FILTER (label = 1) AS hits, min(score) AS cut_score,
       hits / greatest(flagged, 1) AS precision_at_k, hits / greatest(positives, 1) AS recall_at_k,
       2 * hits / greatest(flagged + positives, 1) AS f1
FROM rates LEFT JOIN ranked ON place <= flagged GROUP BY rate_permille, flagged, positives"""

CALIBRATION_TABLE = f"""WITH {_RANKED_HOLDOUT}
SELECT (1 + 10 * (place - 1) // n)::INT AS decile, count(*) AS accounts, count(*) FILTER (label = 1) AS positives,
       avg(score) AS mean_score, positives / accounts AS positive_rate, avg(pow(score - label, 2)) AS brier,
       positive_rate / (SELECT nullif(avg(label), 0) FROM ranked) AS lift
FROM ranked GROUP BY decile"""
