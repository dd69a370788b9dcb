"""How certain the figures of fraud models are, by drawing their rows again and again.

F-beta depends only on how many rows of each outcome are drawn, which one multinomial draw gives
without touching a row. Missed money needs the missed frauds themselves: they are split into parts,
each part is told how many of its rows each repetition draws, and draws them in its own task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.shared import shared_folder
from paysift.operators.scoring import DEFAULT_THRESHOLD, scored_payments
from paysift.schema import SOURCE_FILE, TX_AMOUNT, TX_ID, TX_IS_FRAUD

#: Missed frauds in a part, and how often all rows are drawn.
PART, DRAWS = 1_000_000, 4000
#: Ends of the intervals, as shares of the drawn values.
LOW, HIGH = 0.025, 0.975

INTERVALS = "model string, measure string, value double, low double, high double"


def f_beta(beta: float, tp: np.ndarray, fp: np.ndarray, fn: np.ndarray) -> np.ndarray:
    """F-beta weighs recall `beta` times as much as precision; NaN without any fraud or alarm."""
    weighted = (1 + beta**2) * np.asarray(tp, float)
    total = weighted + beta**2 * fn + fp
    return np.divide(weighted, total, out=np.full(total.shape, np.nan), where=total > 0)


def metric_intervals(
    payments: DataFrame, scores: DataFrame, threshold: float = DEFAULT_THRESHOLD, betas: Sequence[float] = (0.5, 1, 2)
) -> DataFrame:
    """Per model and measure: its ``value`` on the scored, labelled payments and a 95 % interval.

    Measures are ``f0.5``, ``f1`` and so on for each beta, NULL when undefined, and ``missed_loss``,
    the money lost to fraud that wasn't flagged. NaN amounts are left out of it.
    """
    spark = payments.sparkSession
    shared_folder(spark)
    fraud, flagged = F.col(TX_IS_FRAUD) == 1, F.col("score") >= threshold
    rows = scored_payments(payments, scores).where(F.col(TX_IS_FRAUD).isNotNull()).select(
        "model",
        F.when(fraud & flagged, "tp").when(flagged, "fp").when(fraud, "fn").otherwise("tn").alias("outcome"),
        F.nanvl(F.col(TX_AMOUNT).cast("double"), F.lit(0.0)).alias("amount"),
        F.xxhash64(TX_ID, SOURCE_FILE, TX_AMOUNT).alias("place"),
    ).checkpoint()
    missed = rows.where("outcome = 'fn'")
    parts = -(-missed.count() // PART) or 1
    missed = missed.withColumn("part", F.pmod("place", F.lit(parts)))
    # A row for each model and outcome, and one for each part.
    counts: dict[str, dict[str | int, int]] = {}
    for model, outcome, count in rows.where("outcome != 'fn'").groupBy("model", "outcome").count().collect():
        counts.setdefault(model, {})[outcome] = count
    losses = dict.fromkeys(counts, 0.0)
    for model, part, count, loss in missed.groupBy("model", "part").agg(F.count("*"), F.sum("amount")).collect():
        counts.setdefault(model, {})[part] = count
        losses[model] = losses.get(model, 0.0) + loss

    draws = {}
    for number, (model, groups) in enumerate(sorted(counts.items())):
        total = sum(groups.values())
        drawn = np.random.default_rng([17, number]).multinomial(total, np.array(list(groups.values())) / total, DRAWS)
        draws[model] = dict(zip(groups, drawn.T.astype(np.int64)))

    def drawn_losses(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        model, number = key
        amounts, rng = np.sort(part["amount"].to_numpy()), np.random.default_rng([23, number])
        sums = [amounts[rng.integers(0, len(amounts), size)].sum() for size in draws[model][number]]
        return pd.DataFrame({"model": model, "draw": range(DRAWS), "loss": sums})

    found = missed.groupBy("model", "part").applyInPandas(drawn_losses, "model string, draw int, loss double")
    lost = {model: np.zeros(DRAWS) for model in counts}
    for model, draw, loss in found.groupBy("model", "draw").agg(F.sum("loss")).collect():
        lost[model][draw] = loss

    out = []
    for model, groups in counts.items():
        def outcomes(of: dict) -> list:
            return [of.get("tp", 0), of.get("fp", 0), sum(n for key, n in of.items() if isinstance(key, int))]

        measures = [(f"f{beta:g}", float(f_beta(beta, *outcomes(groups))), f_beta(beta, *outcomes(draws[model]))) for beta in betas]
        for measure, value, drawn in [*measures, ("missed_loss", losses[model], lost[model])]:
            drawn = drawn[~np.isnan(drawn)]
            ends = np.quantile(drawn, [LOW, HIGH], method="inverted_cdf").tolist() if len(drawn) else [None, None]
            out.append((model, measure, None if np.isnan(value) else value, *ends))
    return spark.createDataFrame(out, INTERVALS)
