"""Connected components of the customer-terminal graph.

Customers and terminals are vertices; every transaction is an edge. Each customer gets the
smallest customer id of its component as a label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.components import connected_components
from paysift.functions.shared import shared_folder
from paysift.schema import CUSTOMER_ID, TERMINAL_ID


def customer_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labels of a bipartite ``(customer_id, terminal_id)`` edge table.

    Returns ``(customer_labels, terminal_labels)`` with columns
    ``(customer_id, component_id)`` and ``(terminal_id, component_id)``. A terminal links its
    customers through the smallest of them, so the graph to solve has one link per edge.
    """
    shared_folder(edges.sparkSession)
    edges = edges.select(CUSTOMER_ID, TERMINAL_ID).distinct().checkpoint()
    first = edges.groupBy(TERMINAL_ID).agg(F.min(CUSTOMER_ID).alias("first"))
    links = edges.join(first, TERMINAL_ID).select(F.col(CUSTOMER_ID).alias("a"), F.col("first").alias("b"))
    linked = connected_components(links).select(
        F.col("id").alias(CUSTOMER_ID), F.col("component").alias("component_id")
    )
    labels = (
        edges.select(CUSTOMER_ID)
        .distinct()
        .join(linked, CUSTOMER_ID, "left")
        .select(CUSTOMER_ID, F.coalesce("component_id", CUSTOMER_ID).alias("component_id"))
    )
    terminals = first.join(labels.withColumnRenamed(CUSTOMER_ID, "first"), "first").select(TERMINAL_ID, "component_id")
    return labels, terminals


def customer_terminal_components(cleaned: DataFrame) -> DataFrame:
    """Per customer: its component (smallest customer id in it) and the component's
    numbers of customers and terminals. Rows missing either id are not edges."""
    edges = cleaned.where(F.col(CUSTOMER_ID).isNotNull() & F.col(TERMINAL_ID).isNotNull()).select(
        CUSTOMER_ID, TERMINAL_ID
    )
    customers, terminals = customer_components(edges)
    sizes = customers.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("component_customers"))
    terminal_sizes = terminals.groupBy("component_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("component_terminals")
    )
    return (
        customers.join(sizes, "component_id")
        .join(terminal_sizes, "component_id", "left")
        .select(
            CUSTOMER_ID,
            F.col("component_id").cast("int").alias("component_id"),
            "component_customers",
            F.coalesce("component_terminals", F.lit(0).cast("bigint")).alias("component_terminals"),
        )
    )
