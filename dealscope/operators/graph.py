"""Connected components of a graph held as a table of links, and clusters of companies.

Randomised contraction: in each round every node looks at the nodes within two links,
takes the one that a hash of this round ranks lowest, and is merged into it; links are
then redrawn between the merged nodes. A round keeps a fraction of the nodes whatever the
shape of the graph (a star or a clique collapses at once, a chain shrinks to less than
half), so the number of rounds grows with the logarithm of the longest chain and does not
depend on the order of names. The rounds end when no link is left; there is no limit.

Each round only joins and aggregates on node keys, with partial aggregation before the
exchange, and its small result is checkpointed to the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.operators.profiles import company_list
from dealscope.session import checkpoint_root


def deal_edges(deals: DataFrame) -> DataFrame:
    """Distinct links (src, dst) between the two parties of every deal."""
    a, t = F.col("acquirer"), F.col("target_or_partner")
    return deals.where(a.isNotNull() & t.isNotNull() & (a != t)).select(a.alias("src"), t.alias("dst")).distinct()


def _lowest(near: DataFrame, salt: int) -> DataFrame:
    """(node, to): of the nodes offered to each node, the one this round's hash ranks lowest."""
    rank = F.struct(F.xxhash64(F.lit(salt), "to").alias("h"), F.col("to").alias("to"))
    return near.groupBy("node").agg(F.min(rank).alias("low")).select("node", F.col("low.to").alias("to"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another; component is its smallest node.

    ``edges`` has columns src and dst; direction, repeats, loops and null ends do not matter.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    merges: list[DataFrame] = []
    while not links.isEmpty():
        salt = len(merges)
        ends = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
        both = links.select(F.inline(ends))
        first = _lowest(
            both.select(F.col("src").alias("node"), F.explode(F.array("src", "dst")).alias("to")), salt
        )
        offered = both.join(first, F.col("dst") == F.col("node")).select(F.col("src").alias("node"), "to")
        merge = _lowest(offered.unionByName(first), salt).checkpoint()
        merges.append(merge)
        left = merge.select(F.col("node").alias("src"), F.col("to").alias("a"))
        right = merge.select(F.col("node").alias("dst"), F.col("to").alias("b"))
        links = (
            links.join(left, "src")
            .join(right, "dst")
            .where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct()
            .checkpoint()
        )
    if not merges:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    # Later rounds hold fewer nodes, so following the merges from the last to the first stays linear.
    found = merges[-1]
    for merge in reversed(merges[:-1]):
        later = found.select(F.col("node").alias("via"), F.col("to").alias("end"))
        found = merge.join(later, F.col("to") == F.col("via"), "left").select(
            "node", F.coalesce("end", "to").alias("to")
        )
    found = found.checkpoint()
    # Checkpointed, so that the join has its own exchange of both sides and can split a giant component.
    names = found.groupBy("to").agg(F.min("node").alias("component")).checkpoint()
    return found.join(names, "to").select("node", "component")


def party_components(deals: DataFrame) -> DataFrame:
    """Per company: cluster_id (smallest company name of its cluster) and cluster_size."""
    linked = connected_components(deal_edges(deals))
    labels = company_list(deals).join(linked, F.col("company") == F.col("node"), "left").select(
        "company", F.coalesce("component", "company").alias("cluster_id")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("company", "cluster_id", "cluster_size")
