"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from reviewlens.operators.skew import join_with_skew_handling
from reviewlens.runtime import get_checkpoint_dir, materialize_to_parquet
from reviewlens.sources.files import staging_folder


def with_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``root`` column to ``nodes`` with the smallest ``node`` reachable via ``edges`` ``(node, other)``.

    Duplicate edges are allowed; self-loops and nulls are ignored. The number of steps is polylogarithmic in the size
    of the largest component. Each step is materialized to shared storage, and every join salts high-degree nodes.
    """
    spark = nodes.sparkSession
    oriented = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("parent")
    )
    with staging_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        parents = materialize_to_parquet(
            oriented.filter(col("node") > col("parent")).distinct(), temp_dir
        )
        while not _is_star_forest(parents):
            parents = materialize_to_parquet(
                _small_star(materialize_to_parquet(_large_star(parents), temp_dir)),
                temp_dir,
            )
        nodes_with_roots = nodes.join(parents, "node", "left").withColumn(
            "root", coalesce("parent", "node")
        )
        return materialize_to_parquet(nodes_with_roots.drop("parent"))


def with_component_ids(
    nodes_with_roots: DataFrame, member_id: Column | str
) -> DataFrame:
    """Add ``component_id``, the minimum ``member_id`` per root, to the output of ``with_roots``."""
    component_ids = nodes_with_roots.groupBy("root").agg(
        F.min(member_id).alias("component_id")
    )
    return join_with_skew_handling(
        nodes_with_roots, component_ids, "root", unique_lookup=True
    )


def _with_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )
    return join_with_skew_handling(edges, min_parents, join_key, unique_lookup=True)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_parent(edges, "parent")
        .select("node", coalesce("least", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        _with_min_parent(edges, "node")
        .select(child.alias("node"), col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "end")
    )
    counts = endpoints.groupBy("end").agg(
        (count_if(col("is_parent") == 0) + F.max("is_parent")).alias("roles")
    )
    return counts.filter(col("roles") > 1).isEmpty()
