"""Connected components for in-memory edge lists and distributed edge DataFrames."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamflow.operators.joins import skew_join, find_hot_keys
from loamflow.sources.folders import stage


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of the ``n_nodes`` nodes with the lowest node index in its connected component."""
    labels = np.arange(n_nodes)
    while not np.array_equal(labels[left], labels[right]):
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _relabel(
    df: DataFrame, columns: list[str], labels: DataFrame, hot_keys: list
) -> DataFrame:
    """Replace nodes in ``columns`` with their labels. Salt on the original row, as many rows may become identical."""
    df = df.withColumn("_draw", F.xxhash64(*df.columns))
    for column in columns:
        lookup = labels.select(
            F.col("node").alias(column), F.col("component").alias("_label")
        )
        labelled = skew_join(df, lookup, column, "_draw", hot_keys)
        df = labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
    return df.drop("_draw")


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``component``, the lowest-hash node among it and its neighbours."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), side), F.col(side).alias("node"))
        for side in ("left", "right")
    ]
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(*endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["node"].alias("component"), F.count("*").alias("degree")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another by ``(left, right)`` edges with a representative ``component`` node.

    Each round merges every node into its lowest-hash neighbour, until no edges remain. Even a long chain shrinks
    by a constant fraction per round (randomised contraction; Bögeholz et al., 2020). To limit skew, the edges of
    a high-degree node are distributed across tasks, as are the nodes that merge into it.
    """
    edges = stage(edges.filter(F.col("left") != F.col("right")))
    rounds = []
    while n_edges := edges.count():
        mapping = stage(_contract_edges(edges, seed=len(rounds)))
        hot_keys = find_hot_keys(mapping, "node", "degree", 2 * n_edges)
        rounds.append((mapping.drop("degree"), hot_keys))
        merged = _relabel(edges, ["left", "right"], mapping, hot_keys)
        canonical = merged.select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        edges = stage(canonical.filter(F.col("left") != F.col("right")).distinct())

    labels = (
        rounds.pop()[0]
        if rounds
        else edges.select(
            F.col("left").alias("node"), F.col("right").alias("component")
        )
    )
    for mapping, hot_keys in reversed(rounds):
        labels = _relabel(mapping, ["component"], labels, hot_keys)
    return labels.select("node", "component")
