"""Customer identity clusters: connected components of linked members.

Links are never materialised as all pairs within a group.  Every member of an
email group (or of a name group that has a member without email) is linked
to the group's smallest key only, a star with the same connectivity.  The
components of these edges give the clusters, in a number of rounds that grows
with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import component_roots


def _star_edges(members: DataFrame, group: str, key: str) -> DataFrame:
    anchor = members.groupBy(group).agg(F.min(key).alias("_anchor"))
    return members.join(anchor, group).select(
        F.col(key).alias("src"), F.col("_anchor").alias("dst")
    ).where(F.col("src") != F.col("dst"))


def identity_edges(members: DataFrame, key: str = "customer_key") -> DataFrame:
    """Links between members, as (src, dst) stars."""
    by_email = members.where(F.col("customer_email").isNotNull()).select(
        key, F.col("customer_email").alias("_group")
    )
    named = members.where(F.col("customer_name").isNotNull()).select(
        key, F.lower("customer_name").alias("_group"), F.col("customer_email").isNull().alias("_no_email")
    )
    # Name groups link only when at least one member lacks an email.
    linking_names = named.groupBy("_group").agg(F.max(F.col("_no_email").cast("int")).alias("_any")).where(
        F.col("_any") == 1
    )
    by_name = named.join(linking_names.select("_group"), "_group").select(key, "_group")
    return _star_edges(by_email, "_group", key).unionByName(_star_edges(by_name, "_group", key))


def identity_clusters(members: DataFrame, key: str = "customer_key") -> DataFrame:
    """Each member with cluster_id (smallest key of its cluster) and cluster_size."""
    roots = component_roots(identity_edges(members, key))
    components = members.join(roots, F.col(key) == F.col("node"), "left").select(
        key, F.coalesce("root", key).alias("component")
    )
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        members.join(components, key)
        .join(sizes, "component")
        .select(
            key,
            "customer_name",
            "customer_email",
            F.col("component").cast("int").alias("cluster_id"),
            "cluster_size",
        )
    )
