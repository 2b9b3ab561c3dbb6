"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in path length, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    zeroifnull,
)

from ordertide.operators.combine import lookup_join, union_all
from ordertide.session import iterate


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each of the distinct `nodes` with its `component` (smallest node) and component `size`.

    `edges` has two node columns. Edges are undirected and may contain duplicates.
    """
    roots_df = find_component_roots(edges)
    members_df = nodes.toDF("node").join(roots_df, "node", "left")
    labelled_df = members_df.select(
        "node", coalesce("parent", "node").alias("component")
    )
    sizes_df = roots_df.groupBy(col("parent").alias("component")).agg(
        count("*").alias("others")
    )
    return lookup_join(labelled_df, sizes_df, "component", "left").select(
        "node", "component", (zeroifnull("others") + 1).alias("size")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return every non-root `node` with its component's root (smallest node) as `parent`."""
    endpoint_cols = edges.columns
    links = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    links = links.filter("node <> parent").distinct()
    return iterate(
        links,
        lambda current_links: _small_star(_large_star(current_links)),
        until=_is_star_forest,
    )


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's own minimum parent, if it has one."""
    grandparents_df = _get_min_parents(links).withColumnRenamed("node", "parent")
    return lookup_join(links, grandparents_df, "parent", "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    child = expr("IF(parent = least, node, parent)")
    with_min_parent_df = lookup_join(links, _get_min_parents(links), "node")
    return with_min_parent_df.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a parent has no other link."""
    endpoints_df = union_all([links, links.select(col("parent").alias("node"))])
    has_extra_links = expr("count(parent) > 0 AND count(*) > 1").alias("unsettled")
    return (
        endpoints_df.groupBy("node").agg(has_extra_links).filter("unsettled").isEmpty()
    )
