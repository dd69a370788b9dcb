"""Days on which a terminal's fraud rate changes level, such as the start and end of a compromise.

A terminal's days are cut into stretches, each with one fraud rate, so that the labels are as likely
as possible without more cuts than they are worth. Spark adds up each terminal's days first, so the
search for its cuts sees a row a day, however busy the terminal is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.timeutil import utc_date
from paysift.schema import TERMINAL_ID, TX_DATETIME, TX_IS_FRAUD

#: Total costs that differ by less are equal.
EQUAL = 1e-6


def _weighted_log(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def best_cuts(rows: np.ndarray, fraud: np.ndarray) -> list[int]:
    """Places of the days that begin a new stretch, given each day's rows and frauds.

    A stretch costs its negative log-likelihood under its own fraud rate, a cut twice the logarithm
    of all rows. Of equally cheap cuts, the fewest win, then those whose first difference is earlier.
    """
    days, n, f = len(rows), np.concatenate([[0], np.cumsum(rows)]), np.concatenate([[0], np.cumsum(fraud)])
    each = 2 * np.log(n[-1])
    # From each day on: the least cost, its number of cuts and the end of its first stretch.
    cost, cuts, ends = np.zeros(days + 1), np.zeros(days + 1, int), np.full(days + 1, days)
    cuts[days] = -1
    for start in range(days - 1, -1, -1):
        size, hits = (total[start + 1 :] - total[start] for total in (n, f))
        own = _weighted_log(size) - _weighted_log(hits) - _weighted_log(size - hits)
        total, number = own + cost[start + 1 :] + each, cuts[start + 1 :] + 1
        total[-1] -= each
        equal = np.flatnonzero(total <= total.min() + EQUAL)
        best = equal[np.argmin(number[equal])]
        cost[start], cuts[start], ends[start] = total[best], number[best], start + 1 + best
    out, place = [], ends[0]
    while place < days:
        out.append(int(place))
        place = ends[place]
    return out


def _terminal_shifts(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    rows, fraud = days["rows"].to_numpy(), days["fraud"].to_numpy()
    cuts = best_cuts(rows, fraud)
    edges = [0, *cuts, len(days)]
    rates = [fraud[a:b].sum() / rows[a:b].sum() for a, b in zip(edges, edges[1:])]
    return pd.DataFrame(
        {TERMINAL_ID: days[TERMINAL_ID].iloc[0], "day": days["day"].iloc[cuts], "rate_before": rates[:-1], "rate_after": rates[1:]}
    )


def fraud_rate_shifts(cleaned: DataFrame) -> DataFrame:
    """Per terminal and change: the first ``day`` (UTC) of the new level, and the fraud rates before and after.

    Rows without a terminal, time or label are left out. Terminals whose rate never changes have no row.
    """
    known = cleaned.where(F.col(TERMINAL_ID).isNotNull() & F.col(TX_DATETIME).isNotNull() & F.col(TX_IS_FRAUD).isNotNull())
    days = known.groupBy(TERMINAL_ID, utc_date(TX_DATETIME).alias("day")).agg(
        F.count("*").alias("rows"), F.count_if(F.col(TX_IS_FRAUD) == 1).alias("fraud")
    )
    # With one label only, no cut can pay.
    mixed = days.groupBy(TERMINAL_ID).agg(F.sum("rows").alias("all"), F.sum("fraud").alias("bad")).where("bad > 0 and bad < all")
    return (
        days.join(mixed.select(TERMINAL_ID), TERMINAL_ID, "left_semi")
        .groupBy(TERMINAL_ID)
        .applyInPandas(_terminal_shifts, f"{TERMINAL_ID} int, day date, rate_before double, rate_after double")
    )
