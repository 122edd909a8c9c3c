"""Weighted allocation of a total, as capped fractional shares or as integer seats.

Both methods operate on aggregated rows, one per party, never on the underlying records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def allocate_capped_shares(
    parties: DataFrame, total: Column, output_col: str
) -> DataFrame:
    """Add each party's share of ``total``, proportional to ``weight`` and limited to ``cap``.

    Any excess is redistributed to the other parties by weight until none exceeds its cap
    (water-filling). Parties reach their caps in order of cap-to-weight ratio, so a single pass in
    that order finds the fill level.
    """
    ratio_window = Window.orderBy(F.try_divide("cap", "weight").asc_nulls_last())
    preceding_caps = F.sum("cap").over(
        ratio_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_weight = F.sum("weight").over(
        ratio_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = ratio_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_weight = (
        F.sum("weight").over(full_window) - cumulative_weight + F.col("weight")
    )
    level = F.try_divide(total - F.coalesce(preceding_caps, F.lit(0)), remaining_weight)
    share = F.coalesce(F.max("level").over(full_window), F.lit(0)) * F.col("weight")
    return (
        parties.withColumn("level", level)
        .withColumn(output_col, F.least("cap", share))
        .drop("level")
    )


def allocate_sainte_lague(
    parties: DataFrame,
    votes_col: str,
    total_seats_col: str,
    party_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``seats``, allocating each group's total to the highest quotients ``votes / (2k - 1)``.

    Ties are broken by ascending ``party_col``, nulls last, and a party with no votes gets no seats.
    Rounding shifts each of ``n`` parties by at most half a seat, so the cutoff quotient is known to
    within ``n / 2`` seats of the total. Only quotients in that range are generated and ranked, so
    the cost is independent of the number of seats.
    """
    group_window = Window.partitionBy(*group_cols)
    share = F.coalesce(
        F.try_divide(votes_col, F.sum(votes_col).over(group_window)), F.lit(0.0)
    )
    margin = F.count("*").over(group_window) / 2 + 1
    seat_bounds = parties.withColumns(
        {
            "sure": F.greatest(
                F.floor(share * (F.col(total_seats_col) - margin) + 0.5), F.lit(0)
            ),
            "most": F.floor(share * (F.col(total_seats_col) + margin) + 0.5) + 1,
        }
    )
    seat_bounds = seat_bounds.withColumn(
        "open", F.col(total_seats_col) - F.sum("sure").over(group_window)
    )
    candidates = seat_bounds.withColumn(
        "seat", F.explode(F.sequence(F.col("sure") + 1, "most"))
    )
    quotient = F.col(votes_col) / (2 * F.col("seat") - 1)
    rank = F.row_number().over(
        group_window.orderBy(quotient.desc(), F.asc_nulls_last(party_col))
    )
    candidates = candidates.withColumn(
        "wins", (rank <= F.col("open")) & (F.col(votes_col) > 0)
    )
    return candidates.groupBy(*parties.columns).agg(
        (F.max("sure") + F.count_if("wins")).alias("seats")
    )
