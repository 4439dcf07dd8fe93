"""Connected components by alternating star contractions.

Each round first points every vertex's larger neighbours at its smallest
neighbour, then its smaller ones. Both steps keep the components, and the
edges end as one star around each component's smallest vertex. Long chains
shrink by more than half a round, so few rounds are needed. Each round is a
keyed minimum and a join, and is checkpointed to the session's shared folder,
so lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrend.sources.storage import work_dir


def contract(edges: DataFrame, larger: bool) -> DataFrame:
    """One step over edges (u, v) with u > v: towards larger neighbours, or towards smaller ones and the vertex itself."""
    near = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = near.join(least, "u")
    if larger:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(least.select("u", F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def stars(edges: DataFrame) -> DataFrame:
    """(v, component) for every vertex of an edge (src, dst) but the smallest of its component, which names it."""
    work_dir(edges.sparkSession)
    kept = edges.where("src != dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint()
    mark, before = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))), None
    while (now := kept.agg(mark).first()) != before:
        before = now
        kept = contract(contract(kept, larger=True), larger=False).checkpoint()
    return kept.select(F.col("u").alias("v"), F.col("v").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(v, component) where component is the smallest vertex of its component.

    ``vertices`` has one column ``v``; ``edges`` has ``src`` and ``dst``
    (either direction is enough).
    """
    return vertices.select("v").join(stars(edges), "v", "left").select("v", F.coalesce("component", "v").alias("component"))
