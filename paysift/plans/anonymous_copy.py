"""A research copy of the payments in which nobody can be singled out.

A payment's time and amount become ranges that it shares with payments of at least k - 1 other
customers. Many payments are first cut in strips of time, and these in strips of amount, all in one
pass each. Then payments are cut in two at a time or an amount, near the middle, as long as both sides
keep k customers. That can be told from the first and last value of each customer: a cut at v is
allowed from the k-th smallest of the first ones up to the k-th largest of the last ones. Small cells
are cut each in its own task, and Spark cuts those that strips leave large.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.functions.shared import shared_folder
from paysift.operators.cleaning import clean_transactions
from paysift.schema import CUSTOMER_ID, TX_AMOUNT, TX_DATETIME, TX_IS_FRAUD, TX_SCENARIO

#: Most payments in a cell that one task cuts further.
SMALL = 200_000
#: Stand for infinite amounts and for NaN, which counts as above all numbers.
INFINITE, NO_NUMBER = 1e300, 1e301
VALUES = ("time", "amount")
RANGES = "time_from long, time_to long, amount_from double, amount_to double, fraud byte, scenario byte"


def cut_sides(values: np.ndarray, customers: np.ndarray, cells: np.ndarray, k: int) -> np.ndarray:
    """Cut each cell at the value nearest its middle that leaves k customers on both sides.

    Per row: 0 up to its cell's cut, 1 above it, and -1 where no cut is allowed. All numbers count from 0.
    """
    order = np.argsort(cells * (values.max() + 1) + values)
    values, cells = values[order], cells[order]
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    sizes = np.diff(starts, append=len(cells))
    pairs = pd.Series(cells * (customers.max() + 1) + customers[order])
    first, last = (np.flatnonzero(~pairs.duplicated(keep)) for keep in ("first", "last"))
    begin = np.searchsorted(first, starts)
    end = np.append(begin[1:], len(first))
    low = values[first[np.minimum(begin + k, end) - 1]]
    high = values[last[np.maximum(end - k, begin)]]
    middle = values[starts + (sizes - 1) // 2]
    cut = np.where((low <= middle) & (middle < high), middle, low)
    allowed = (end - begin >= k) & (low < high)
    sides = np.empty(len(order), dtype=np.int64)
    sides[order] = np.where(np.repeat(allowed, sizes), values > np.repeat(cut, sizes), -1)
    return sides


def _small_cell(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    customers = pd.factorize(rows[CUSTOMER_ID])[0]
    values = [np.unique(rows[name], return_inverse=True)[1] for name in VALUES]
    groups, found = np.empty(len(rows), dtype=np.int64), 0
    places, cells, depth = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64), 0
    while len(places):
        sides = np.full(len(places), -1)
        for turn in (depth % 2, 1 - depth % 2):
            if len(whole := np.flatnonzero(sides < 0)):
                own = places[whole]
                sides[whole] = cut_sides(values[turn][own], customers[own], cells[whole], k)
        whole = sides < 0
        groups[places[whole]] = found + cells[whole]
        found += cells.max() + 1
        places, cells = places[~whole], pd.factorize(2 * cells[~whole] + sides[~whole])[0]
        depth += 1
    grouped = rows.groupby(groups)
    ranges = {f"{name}_{end}": grouped[name].transform(of) for name in VALUES for end, of in (("from", "min"), ("to", "max"))}
    return pd.DataFrame(ranges).assign(fraud=rows["fraud"], scenario=rows["scenario"])


def _in_strips(rows: DataFrame, name: str, strips: int, k: int) -> DataFrame:
    """Cut each ``cell`` in up to so many strips of about as many rows, each with at least ``k`` customers."""
    edges = rows.groupBy("cell").agg(F.percentile_approx(name, [i / strips for i in range(1, strips)]).alias("edges"))
    placed = rows.join(F.broadcast(edges), "cell").withColumn("strip", F.lit(0))
    # The number of edges below a value, found by halving steps.
    for step in (2**power for power in reversed(range(strips.bit_length()))):
        above = F.get("edges", F.col("strip") + (step - 1)) < F.col(name)
        placed = placed.withColumn("strip", F.col("strip") + F.when(above, step).otherwise(0))
    placed = placed.drop("edges")
    # Customers are counted by a few hash values, which are never more than the customers.
    customers = F.countDistinct(F.pmod(F.xxhash64(CUSTOMER_ID), F.lit(8 * k)))
    found = placed.groupBy("cell", "strip").agg((customers >= k).alias("enough"))
    # A strip with too few joins the one before it, and the first ones join the first with enough.
    so_far = F.count_if("enough").over(Window.partitionBy("cell").orderBy("strip"))
    found = found.select("cell", "strip", F.format_string("%08d", F.greatest(so_far, F.lit(1))).alias("number"))
    placed = placed.join(F.broadcast(found), ["cell", "strip"])
    return placed.withColumn("cell", F.concat("cell", "number")).select(rows.columns)


def _allowed_cuts(rows: DataFrame, k: int) -> DataFrame:
    """Per ``cell``: its cut by time and by amount, as in :func:`allowed_cut`; NULL where none is allowed."""
    ends = rows.groupBy("cell", CUSTOMER_ID).agg(
        *[end(name).alias(f"{name}_{label}") for name in VALUES for end, label in ((F.min, "first"), (F.max, "last"))]
    )
    cuts = rows.groupBy("cell").agg(*[F.percentile_approx(name, 0.5).alias(f"{name}_middle") for name in VALUES])
    for name in VALUES:
        for label, order in (("first", F.asc), ("last", F.desc)):
            column = f"{name}_{label}"
            place = F.row_number().over(Window.partitionBy("cell").orderBy(order(column)))
            limit = ends.select("cell", column, place.alias("place")).where(F.col("place") <= k)
            cuts = cuts.join(limit.where(F.col("place") == k).drop("place"), "cell", "left")
    for name in VALUES:
        low, high, middle = (F.col(f"{name}_{label}") for label in ("first", "last", "middle"))
        cuts = cuts.withColumn(name, F.when(low < high, F.when((low <= middle) & (middle < high), middle).otherwise(low)))
    return cuts.select("cell", *[F.col(name).alias(f"{name}_cut") for name in VALUES])


def k_anonymous(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The payments' labels with ranges of time and amount that at least ``k`` customers share.

    No range could be narrower: any further cut would leave fewer than ``k`` customers on one side.
    Payments without a time are left out; with fewer than ``k`` customers in all, there are no rows.
    """
    shared_folder(cleaned.sparkSession)
    amount = F.col(TX_AMOUNT).cast("double")
    amount = F.when(F.isnan(amount), NO_NUMBER).when(amount == float("inf"), INFINITE).otherwise(amount)
    rows = cleaned.where(F.col(TX_DATETIME).isNotNull()).select(
        CUSTOMER_ID,
        F.unix_micros(TX_DATETIME).alias("time"),
        amount.alias("amount"),
        F.col(TX_IS_FRAUD).alias("fraud"),
        F.col(TX_SCENARIO).alias("scenario"),
        F.lit("").alias("cell"),
    ).checkpoint()
    if rows.select(CUSTOMER_ID).distinct().limit(k).count() < k:
        rows = rows.limit(0)
    # Cells of half the size leave room for uneven strips.
    if (payments := rows.count()) > SMALL:
        strips = math.ceil(math.sqrt(2 * payments / SMALL))
        for name in VALUES:
            rows = _in_strips(rows, name, strips, k)
        rows = rows.checkpoint()
    small, finished = [], []
    while True:
        sizes = rows.groupBy("cell").agg((F.count("*") > SMALL).alias("large"))
        sized = rows.join(F.broadcast(sizes), "cell")
        small.append(sized.where("not large").drop("large"))
        large = sized.where("large").drop("large")
        if large.isEmpty():
            break
        cut = large.join(F.broadcast(_allowed_cuts(large, k)), "cell").checkpoint()
        finished.append(cut.where("time_cut is null and amount_cut is null").select(rows.columns))
        by_time = F.col("time_cut").isNotNull() & ((F.length("cell") % 2 == 0) | F.col("amount_cut").isNull())
        above = F.when(by_time, F.col("time") > F.col("time_cut")).otherwise(F.col("amount") > F.col("amount_cut"))
        rows = cut.where("time_cut is not null or amount_cut is not null").withColumn(
            "cell", F.concat("cell", F.when(above, "1").otherwise("0"))
        ).select(rows.columns)

    def number(column: str) -> Column:
        value = F.when(F.col(column) == NO_NUMBER, float("nan")).when(F.col(column) == INFINITE, float("inf"))
        return value.otherwise(F.col(column)).cast("float").alias(column)

    found = []
    for part in small:
        found.append(part.groupBy("cell").applyInPandas(lambda cell: _small_cell(cell, k), RANGES))
    for part in finished:
        ends = part.groupBy("cell").agg(
            *[end(name).alias(f"{name}_{label}") for name in VALUES for end, label in ((F.min, "from"), (F.max, "to"))]
        )
        found.append(part.join(F.broadcast(ends), "cell").select("time_from", "time_to", "amount_from", "amount_to", "fraud", "scenario"))
    copy = found[0]
    for part in found[1:]:
        copy = copy.union(part)
    times = [F.timestamp_micros(name).alias(name) for name in ("time_from", "time_to")]
    return copy.select(
        *times, number("amount_from"), number("amount_to"), F.col("fraud").alias(TX_IS_FRAUD), F.col("scenario").alias(TX_SCENARIO)
    )


def write_anonymous_copy(payments: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """Write :func:`k_anonymous` of the cleaned payments to a new ``folder``, and read it."""
    k_anonymous(clean_transactions(payments), k).write.parquet(folder)
    return payments.sparkSession.read.parquet(folder)
