"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import stored_small


def relabelled(df: DataFrame, names: list[str], roots: DataFrame) -> DataFrame:
    """Replace the nodes in some columns by their roots; a node without one stays."""
    for name in names:
        own = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
        df = df.join(own, F.col(name) == F.col("_node"), "left").withColumn(name, F.coalesce("_root", name)).drop("_node", "_root")
    return df


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of the links ``a`` - ``b``: node, root.

    Each node points to its smallest neighbour, pointers are followed for some
    steps, and links between different ends are handled likewise. Each pass
    follows pointers twice as far as the last one, so the number of passes
    grows with the logarithm of the longest chain. No node's neighbours are
    ever gathered.
    """
    found, jumps = None, 1
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("to")).unionAll(links.select("b", "a"))
        roots = stored_small(both.groupBy("node").agg(F.min("to").alias("to")).select("node", F.least("node", "to").alias("root")), "component-roots")
        for _ in range(jumps):
            roots = stored_small(relabelled(roots, ["root"], roots), "component-roots")
        found = roots if found is None else relabelled(found, ["root"], roots)
        links = stored_small(relabelled(links, ["a", "b"], roots).where("a <> b").distinct(), "component-links")
        if links.isEmpty():
            return stored_small(found, "components")
        jumps += 1
