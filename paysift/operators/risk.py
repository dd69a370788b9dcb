"""How close each terminal is to known fraud in the graph of payments.

Half of a terminal's risk is its own share of fraud, half is the mean risk of those who pay there; a
customer's risk is the mean over the terminals paid at. Starting from fraud alone, each round lets
risk spread one customer further. A plain round at least halves the largest error, so what is still
missing after it is at most its largest change, which tells when to stop. The rounds between plain
ones go further than their own change, by shares that together leave about a hundredth of the error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.shared import shared_folder
from paysift.schema import CUSTOMER_ID, TERMINAL_ID, TX_IS_FRAUD

#: How far the rounds between two checkpoints go: inverse Chebyshev nodes of 0.5 to 1, between which the
#: equations' eigenvalues lie, and a plain round.
STEPS = (*[1 / (0.75 + 0.25 * math.cos(math.pi * (2 * k + 1) / 6)) for k in range(3)], 1.0)
#: Below this change all rounds are plain, as only these are exact for the smallest risks.
SMALL_CHANGE = 1e-9


def _mean(value: str) -> Column:
    """Mean over payments, where each row stands for several."""
    return F.sum(F.col("payments") * F.col(value)) / F.sum("payments")


def _spread(links: DataFrame, terminals: DataFrame, step: float) -> DataFrame:
    """One round: from terminals to their customers and back. Risks move by ``step`` times their change."""
    payers = links.join(terminals.select(TERMINAL_ID, "risk"), TERMINAL_ID).groupBy(CUSTOMER_ID).agg(_mean("risk").alias("payer_risk"))
    around = links.join(payers, CUSTOMER_ID).groupBy(TERMINAL_ID).agg(_mean("payer_risk").alias("around"))
    plain = (F.col("fraud_rate") + F.col("around")) / 2
    risk = plain if step == 1 else F.col("risk") + step * (plain - F.col("risk"))
    return terminals.join(around, TERMINAL_ID).select(
        TERMINAL_ID, "payments", "fraud_rate", risk.alias("risk"), F.abs(plain - F.col("risk")).alias("change")
    )


def terminal_risk(cleaned: DataFrame, error: float = 5e-5) -> DataFrame:
    """Per terminal: its ``payments``, ``fraud_rate`` and ``risk``, right to the given share.

    The risk is 0 just where no chain of shared customers leads to fraud.
    """
    shared_folder(cleaned.sparkSession)
    fraud = F.count_if(F.coalesce(F.col(TX_IS_FRAUD) == 1, F.lit(False)))
    links = cleaned.where(F.col(TERMINAL_ID).isNotNull()).groupBy(CUSTOMER_ID, TERMINAL_ID)
    links = links.agg(F.count("*").alias("payments"), fraud.alias("fraud")).checkpoint()
    share = F.sum("fraud") / F.sum("payments")
    terminals = links.groupBy(TERMINAL_ID).agg(F.sum("payments").alias("payments"), share.alias("fraud_rate"), (share / 2).alias("risk"))
    links, reached, steps = links.drop("fraud"), None, STEPS
    while True:
        for step in steps:
            terminals = _spread(links, terminals, step)
        terminals = terminals.checkpoint()
        state = terminals.where("risk != 0").agg(
            F.count("*").alias("reached"), F.max("change").alias("change"), F.min("risk").alias("least")
        ).first()
        if not state.reached or state.reached == reached and state.change <= error * state.least:
            return terminals.select(TERMINAL_ID, "payments", "fraud_rate", "risk")
        reached = state.reached
        if state.change < SMALL_CHANGE:
            steps = [1.0] * len(STEPS)
