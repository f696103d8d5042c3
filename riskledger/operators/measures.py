"""Define per-account measures over ledger rows and compute them in a single pass.

A measure is either a plain aggregate of the rows, or a statistic of the frequency distribution
of one column, its *facet*. Value counts are computed for all facets at once, so the ledger is
scanned only once and an account's values are never collected into a list.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from riskledger.operators.ledger import Vocabulary


@dataclass(frozen=True, eq=False)
class Measure:
    """An aggregate over an account's rows or, if ``facet`` is set, over that column's value counts.

    The counts are in the column ``<facet>_n``. Rows with a null facet value are excluded.
    """

    aggregate: str | Column
    facet: str | None = None

    def column(self) -> Column:
        """Return the aggregate expression, with null coalesced to 0."""
        aggregate = (
            expr(self.aggregate) if isinstance(self.aggregate, str) else self.aggregate
        )
        return coalesce(aggregate, lit(0))


# Statistics of the shares p = n / sum(n), rearranged to avoid precomputing the total.
DISTINCT_COUNT = "count({n})"
TOP_SHARE = "max({n}) / sum({n})"
HERFINDAHL = "sum({n} * {n}) / (sum({n}) * sum({n}))"
ENTROPY = "(sum({n}) * ln(sum({n})) - sum({n} * ln({n}))) / sum({n})"
# The sum of -p * ln(p + 1e-12): the epsilon lowers the entropy by 1e-12 per distinct value.
SMOOTHED_ENTROPY = ENTROPY + " - 1e-12 * count({n})"


def spread(statistic: str, facet: str) -> Measure:
    """Build a measure that applies one of the statistic templates above to the value counts of ``facet``."""
    return Measure(statistic.format(n=f"{facet}_n"), facet)


CORE_MEASURES = {
    "tx_cnt": Measure("count(*)"),
    "in_cnt": Measure("count_if(amt_in > 0)"),
    "out_cnt": Measure("count_if(amt_out > 0)"),
    "amt_in_sum": Measure("sum(amt_in)"),
    "amt_out_sum": Measure("sum(amt_out)"),
    "amt_abs_mean": Measure("avg(abs(txn_amt))"),
    "amt_abs_std": Measure("stddev_pop(abs(txn_amt))"),
    "amt_max": Measure("max(txn_amt)"),
    "active_days": spread(DISTINCT_COUNT, "txn_day"),
    "uniq_ctp": spread(DISTINCT_COUNT, "counterparty"),
    "self_ratio": Measure("count_if(is_self_txn_num = 1) / count(*)"),
    "ourbank_ratio": Measure("sum(is_our_bank) / count(*)"),
    "night_ratio": Measure("avg(is_night)"),
    "peak_ratio": Measure("avg(is_peak)"),
    "net_flow": Measure("coalesce(sum(amt_in), 0) - coalesce(sum(amt_out), 0)"),
    "in_out_ratio": Measure("try_divide(count_if(amt_in > 0), count_if(amt_out > 0))"),
}
PROFILE_MEASURES = {
    "ctp_entropy": spread(SMOOTHED_ENTROPY, "counterparty"),
    "ctp_herfindahl": spread(HERFINDAHL, "counterparty"),
    "bin5_cnt": spread(DISTINCT_COUNT, "min5_bin"),
    "bin5_top1_ratio": spread(TOP_SHARE, "min5_bin"),
    "bin5_entropy": spread(SMOOTHED_ENTROPY, "min5_bin"),
    "channel_type_entropy": spread(SMOOTHED_ENTROPY, "channel_type"),
    "channel_type_top1": spread(TOP_SHARE, "channel_type"),
    "currency_bucket_entropy": spread(SMOOTHED_ENTROPY, "currency_bucket"),
    "currency_bucket_top1": spread(TOP_SHARE, "currency_bucket"),
}

# Additive measures, which can be summed across disjoint sets of rows.
FLOW_TOTALS = ("tx_cnt", "amt_in_sum", "amt_out_sum")

# For short windows, active days fit in a single bitmask, which avoids an extra facet.
DAY_MASK_BITS = 64
ACTIVE_DAYS_BY_BITMASK = Measure(
    f"bigint(bit_count(bit_or(shiftleft(1L, pmod(txn_day, {DAY_MASK_BITS})))))"
)


def get_measures_by_name(
    names: Iterable[str], window_days: int | None = None
) -> dict[str, Measure]:
    """Look up measures by name. ``window_days`` is the maximum number of days a group's rows can span."""
    catalogue = CORE_MEASURES | PROFILE_MEASURES
    if window_days is not None and window_days <= DAY_MASK_BITS:
        catalogue["active_days"] = ACTIVE_DAYS_BY_BITMASK
    return {name: catalogue[name] for name in names}


def build_category_measures(
    prefix: str, facet: str, values: Sequence[str]
) -> dict[str, Measure]:
    """Build measures for each category's row count, followed by each category's share of all rows."""
    row_count = col(f"{facet}_n")
    counts = {
        f"{prefix}_{value}": F.sum(when(col(facet) == value, row_count))
        for value in values
    }
    shares = {
        f"{prefix}_pct_{name}": count / F.sum(row_count)
        for name, count in counts.items()
    }
    return {
        name: Measure(aggregate, facet) for name, aggregate in (counts | shares).items()
    }


def build_feature_measures(
    vocabulary: Vocabulary, window_days: int | None = None
) -> dict[str, Measure]:
    """Return every model feature, in the order of the feature tables."""
    measures = get_measures_by_name(CORE_MEASURES, window_days)
    for prefix, facet, values in vocabulary.categories():
        measures |= build_category_measures(prefix, facet, values)
    return measures | PROFILE_MEASURES


def count_features(num_categories: int) -> int:
    """Return the feature count, given the total number of channels and currencies."""
    return len(CORE_MEASURES) + 2 * num_categories + len(PROFILE_MEASURES)


def summarise(
    rows: DataFrame, by: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate ledger rows to one row per group, with one non-null column per measure."""
    plain_aggs = [
        measure.column().alias(name)
        for name, measure in measures.items()
        if measure.facet is None
    ]
    facets = list(
        dict.fromkeys(measure.facet for measure in measures.values() if measure.facet)
    )
    if not facets:
        return rows.groupBy(*by).agg(*plain_aggs)

    # Replicate each row once per facet, plus once for the plain aggregates. Spark's grouping sets are
    # equivalent, but lose the input partitioning and add two shuffles.
    grouping_id = col("_grouping")
    plain_grouping_id = len(facets)
    exploded = rows.withColumn(
        "_grouping", explode(lit(list(range(plain_grouping_id + bool(plain_aggs)))))
    )
    masked_facets = [
        when(grouping_id == i, col(facet)).alias(facet)
        for i, facet in enumerate(facets)
    ]
    partial_aggs = (
        exploded.groupBy(*by, grouping_id, *masked_facets)
        .agg(F.count("*").cast("double").alias("_n"), *plain_aggs)
        .withColumns(
            {f"{facet}_n": when(col(facet).isNotNull(), col("_n")) for facet in facets}
        )
    )
    return partial_aggs.groupBy(*by).agg(
        *[
            (
                measure.column()
                if measure.facet
                else F.max(when(grouping_id == plain_grouping_id, col(name)))
            ).alias(name)
            for name, measure in measures.items()
        ]
    )


def left_join_fill_zeros(
    keys: DataFrame, summary: DataFrame, on: Sequence[str] = ("acct",)
) -> DataFrame:
    """Left join ``keys`` to ``summary`` and fill missing measures with 0."""
    measure_columns = [name for name in summary.columns if name not in on]
    return (
        keys.join(summary, list(on), "left")
        .fillna(0, measure_columns)
        .select(*keys.columns, *measure_columns)
    )


def entropy_from_counts(count_column: str) -> Column:
    """Return an aggregate for the natural-log entropy of a group's counts, or 0 if none is positive."""
    return Measure(
        ENTROPY.format(
            n=f"double(CASE WHEN `{count_column}` > 0 THEN `{count_column}` END)"
        )
    ).column()
