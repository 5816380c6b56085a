"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.runtime import stored


def _ranked(node: str, seed: int) -> Column:
    return F.struct(F.xxhash64(F.col(node), F.lit(seed)).alias("hash"), F.col(node).alias("to"))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a long, b long``; a component is its smallest node.

    The graph is contracted: in each round every node moves to the neighbour (or itself) with
    the smallest hash, and edges are carried over to the nodes moved to, until none is left.
    The hashes change with the round, so chains shrink by a constant factor each time. A node
    with very many neighbours only meets partial aggregates and joins that can be split.
    """
    edges = stored(spark, edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("root"))
    seed = 0
    while not edges.isEmpty():
        seed += 1
        ways = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        nearest = ways.groupBy(F.col("e.a").alias("at")).agg(F.min(_ranked("e.b", seed)).alias("next"))
        steps = stored(spark, nearest.select("at", F.least("next", _ranked("at", seed))["to"].alias("to")), "steps")
        # Two steps at once: a node goes where its own goal goes.
        moves = stored(spark, steps.join(steps.toDF("to", "beyond"), "to").select("at", F.col("beyond").alias("to")), "moves")
        nodes = nodes.join(moves, F.col("root") == F.col("at"), "left").select("node", F.coalesce("to", "root").alias("root"))
        moved = edges.join(moves.toDF("a", "new_a"), "a").join(moves.toDF("b", "new_b"), "b").where("new_a <> new_b")
        edges = stored(spark, moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "edges")
    nodes = stored(spark, nodes, "roots")
    # Stored, so that Spark can split the join at a component with very many nodes.
    smallest = stored(spark, nodes.groupBy("root").agg(F.min("node").alias("component")), "smallest")
    return nodes.join(smallest, "root").select("node", "component")
