"""Connected components of a link table, in a number of rounds that grows with its logarithm.

Each round rewrites the links with two star operations.  The large star ties
every node's larger neighbours to the smallest node it knows, the small star
does the same for its smaller neighbours.  Both keep the connectivity, and the
links shrink to one star per component whose centre is the smallest node.
Paths halve each round, so a chain of a thousand nodes takes about ten rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    centre = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("centre"))
    return (
        both.where("dst > src").join(centre, "src").select(F.col("dst").alias("src"), F.col("centre").alias("dst"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` lead from larger to smaller nodes."""
    centre = links.groupBy("src").agg(F.min("dst").alias("centre"))
    moved = links.join(centre, "src").where("dst > centre").select(F.col("dst").alias("src"), F.col("centre").alias("dst"))
    return moved.unionByName(centre.select("src", F.col("centre").alias("dst"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node that isn't the smallest of its component.

    ``links`` has the columns ``src`` and ``dst`` of one orderable type, in
    either direction, repeats and self-links allowed; rows with a null end are
    ignored.  Nodes without a row in the result are their own root.
    """
    links = stored(
        links.where("src <> dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        digest = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if digest == state:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        state = digest
        links = stored(_small_star(_large_star(links)), "links")
