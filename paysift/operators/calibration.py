"""Fraud scores as true probabilities, by isotonic regression.

The calibration is the rising step function of the score that fits the labels best. Neighbouring
scores whose fraud share falls are pooled until none does. Pooling inside ranges of scores first
leaves few steps, and pooling those gives the same function, so no task sees all scores of a model.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.functions.shared import shared_folder
from paysift.operators.scoring import scored_payments
from paysift.schema import SOURCE_FILE, TX_ID, TX_IS_FRAUD

STEPS = "model string, from_score double, fraud long, rows long"
#: Scores from 0 to 1 are looked up in so many cells, each with the few steps that begin in it.
CELLS = 4096


def pooled(steps: pd.DataFrame) -> pd.DataFrame:
    """Steps of one model in order of score, pooled until the share of fraud rises from each to the next."""
    out: list[list] = []
    for score, fraud, rows in zip(steps["from_score"], steps["fraud"].tolist(), steps["rows"].tolist()):
        out.append([score, fraud, rows])
        while len(out) > 1 and out[-2][1] * out[-1][2] >= out[-1][1] * out[-2][2]:
            _, fraud, rows = out.pop()
            out[-1][1] += fraud
            out[-1][2] += rows
    return pd.DataFrame(out, columns=["from_score", "fraud", "rows"])


def fit_calibration(scored: DataFrame) -> DataFrame:
    """Per ``model``, the steps of its calibration: ``from_score`` and the ``probability`` from there on.

    ``scored`` has ``model``, ``score`` and the label. Rows without a label teach nothing.
    """
    labelled = scored.where(F.col(TX_IS_FRAUD).isNotNull() & F.col("score").isNotNull())
    points = labelled.groupBy("model", F.col("score").alias("from_score")).agg(
        F.count_if(F.col(TX_IS_FRAUD) == 1).alias("fraud"), F.count("*").alias("rows")
    )

    def pooled_ranges(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for model, steps in part.groupby("model"):
                yield pooled(steps).assign(model=model)[["model", "from_score", "fraud", "rows"]]

    def pooled_model(steps: pd.DataFrame) -> pd.DataFrame:
        return pooled(steps.sort_values("from_score")).assign(model=steps["model"].iloc[0])[["model", "from_score", "fraud", "rows"]]

    ranges = points.repartitionByRange("model", "from_score").sortWithinPartitions("model", "from_score")
    steps = ranges.mapInPandas(pooled_ranges, STEPS).groupBy("model").applyInPandas(pooled_model, STEPS)
    return steps.select("model", "from_score", (F.col("fraud") / F.col("rows")).alias("probability"))


def cell_of(score: str) -> F.Column:
    return F.least(F.greatest(F.floor(F.col(score) * CELLS), F.lit(0)), F.lit(CELLS - 1)).cast("int")


def calibrate(scored: DataFrame, calibration: DataFrame) -> DataFrame:
    """The rows with the ``probability`` of their score; NULL for a model without a calibration.

    A score between two steps takes the lower one, a score below all steps the lowest.
    """
    step = F.struct("from_score", "probability")
    starts = calibration.groupBy("model", cell_of("from_score").alias("cell")).agg(F.array_sort(F.collect_list(step)).alias("steps"))
    cells = calibration.groupBy("model").agg(F.min(step)["probability"].alias("lowest"))
    cells = cells.select("model", "lowest", F.explode(F.sequence(F.lit(0), F.lit(CELLS - 1))).alias("cell")).join(starts, ["model", "cell"], "left")
    earlier = Window.partitionBy("model").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.element_at("steps", -1)["probability"], ignorenulls=True).over(earlier)
    cells = cells.select("model", "cell", "steps", F.coalesce(before, "lowest").alias("before"))
    reached = F.filter("steps", lambda one: one["from_score"] <= F.col("score"))
    found = F.coalesce(F.try_element_at(reached, F.lit(-1))["probability"], F.col("before"))
    return (
        scored.withColumn("cell", cell_of("score"))
        .join(cells, ["model", "cell"], "left")
        .withColumn("probability", found)
        .select(*scored.columns, "probability")
    )


def calibrated_scores(payments: DataFrame, scores: DataFrame, folder: str) -> DataFrame:
    """Scored payments of each model's newest batch file with their fraud ``probability``.

    The calibration is learned from the model's earlier files and written to the new ``folder``,
    from where later scores can be calibrated too.
    """
    shared_folder(payments.sparkSession)
    scored = scored_payments(payments, scores).where(F.col(TX_IS_FRAUD).isNotNull())
    scored = scored.select("model", TX_ID, SOURCE_FILE, "score", TX_IS_FRAUD).checkpoint()
    newest = scored.groupBy("model").agg(F.max(SOURCE_FILE).alias("newest"))
    scored = scored.join(F.broadcast(newest), "model")
    fit_calibration(scored.where(F.col(SOURCE_FILE) < F.col("newest"))).write.parquet(folder)
    new = scored.where(F.col(SOURCE_FILE) == F.col("newest")).select("model", TX_ID, SOURCE_FILE, "score")
    return calibrate(new, payments.sparkSession.read.parquet(folder))
