"""Reading source tables and writing catalog tables without a row-level format.

Parquet tables cannot be merged in place and Spark refuses to overwrite a table
that the same query reads.  ``TableStore`` therefore writes every version of a
table to a new folder and then points the table's name at it.  That is one change
in the catalog: no data is moved or copied, readers of the earlier version are
not disturbed, and a stop before it leaves the earlier version in place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_work_dir


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class TableStore:
    """Catalog tables grouped in namespaces, stored under one root folder.

    Each namespace (``silver``, ``gold``, ``wh`` ...) is a database whose
    location is ``<root>/<namespace>.db``; ``prefix`` keeps the database names
    of independent stores apart within one session.  Earlier versions stay on
    disk for those who still read them until ``remove_replaced``, ``drop`` or
    ``close``, which remove only what this object wrote.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str | None = None):
        self.spark = spark
        self.root = (root or new_work_dir(spark, "tables")).rstrip("/")
        self.prefix = prefix if prefix is not None else f"sm{uuid.uuid4().hex[:8]}_"
        self._written: dict[tuple[str, str], list[str]] = {}
        self._replaced: dict[str, float] = {}  # folders that no table reads any more, with the time since then

    # -- names -------------------------------------------------------------
    def database(self, namespace: str) -> str:
        return f"{self.prefix}{namespace}"

    def name(self, namespace: str, table: str) -> str:
        return f"{self.database(namespace)}.{table}"

    # -- catalog -----------------------------------------------------------
    def ensure_namespace(self, namespace: str) -> None:
        """Create the namespace if it does not exist yet."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database(namespace)} "
            f"LOCATION '{self.root}/{namespace}.db'"
        )

    def exists(self, namespace: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(namespace, table))

    def read(self, namespace: str, table: str) -> DataFrame:
        return self.spark.table(self.name(namespace, table))

    def read_or(self, namespace: str, table: str, initial: DataFrame | None) -> DataFrame | None:
        """The table if the store holds it, else ``initial`` (its current
        contents kept elsewhere, e.g. the warehouse as last published)."""
        if self.spark.catalog.databaseExists(self.database(namespace)) and self.exists(namespace, table):
            return self.read(namespace, table)
        return initial

    def row_count(self, namespace: str, table: str) -> int:
        return self.read(namespace, table).count()

    def create_if_absent(self, df: DataFrame, namespace: str, table: str) -> bool:
        """Create the table from ``df`` only if it is absent; True if created."""
        self.ensure_namespace(namespace)
        if self.exists(namespace, table):
            return False
        self.overwrite(df, namespace, table)
        return True

    def overwrite(self, df: DataFrame, namespace: str, table: str) -> None:
        """Replace the table's rows and schema with ``df``, which may read the table itself."""
        self.ensure_namespace(namespace)
        version = f"{self.root}/{namespace}.db/{table}/{uuid.uuid4().hex[:12]}"
        self._written.setdefault((namespace, table), []).append(version)
        df.write.parquet(version)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(namespace, table)} AS SELECT * FROM parquet.`{version}`")
        self._mark_replaced(namespace, table, {version})

    def merge(
        self,
        source: DataFrame,
        merged: Callable[[DataFrame, DataFrame], DataFrame],
        part: Column,
        namespace: str,
        table: str,
        keys: Sequence[str] = (),
    ) -> None:
        """Replace the table by ``merged(table, source)``, reading and writing only the parts that ``source`` touches.

        ``part`` is computed from the columns that ``merged`` matches rows by,
        and a row must not need rows of another part.  The first merge splits
        the table into parts; later ones add folders for those they rewrite,
        and a short list names the folder that holds each part now.

        If the first merge names the ``keys`` that rows are matched by, each part
        is kept in buckets of them, as many as the session's shuffles have
        partitions.  Later merges then shuffle ``source`` alone, not the table.
        That suits tables of which each merge touches much; others get more and
        smaller files than they need.
        """
        part = F.concat(F.lit("part-"), F.coalesce(part.cast("string"), F.lit("")))
        # At most one name for each part of the table.
        touched = [r[0] for r in source.select(part).distinct().collect()]
        if not touched:
            return
        folder = f"{self.root}/{namespace}.db/{table}"
        properties = dict(map(tuple, self.spark.sql(f"SHOW TBLPROPERTIES {self.name(namespace, table)}").collect()))
        current = self.read(namespace, table)
        columns, stay, rows, buckets = current.columns, None, properties.get("rows"), properties.get("buckets", "")
        if not rows:
            rows = f"{folder}/{uuid.uuid4().hex[:12]}"
            if keys:
                count = self.spark.conf.get("spark.sql.shuffle.partitions")
                buckets = f"CLUSTERED BY ({', '.join(f'`{k}`' for k in keys)}) INTO {count} BUCKETS"
        bucketed = self._bucketed(namespace, current, rows, buckets) if buckets else None
        if "rows" in properties:
            listed = self.spark.read.parquet(properties["parts"])
            stay = listed.where(~F.col("_part").isin(touched))
            if bucketed:
                self.spark.sql(f"MSCK REPAIR TABLE {bucketed}")
            current = self.spark.table(bucketed) if bucketed else self.spark.read.parquet(rows)
            current = current.where(F.col("_part").isin(touched))
            current = current.join(F.broadcast(listed), ["_merge", "_part"], "left_semi").select(columns)
        merge = time.time_ns()
        version, parts = f"{rows}/_merge={merge}", f"{folder}/parts-{merge}"
        self._written.setdefault((namespace, table), []).extend([version, parts])
        changed = merged(current, source)
        if bucketed:
            try:
                # Rows read from buckets are still dealt out by them.
                changed = changed if stay else changed.hint("rebalance", *keys)
                changed.select(*columns, F.lit(merge).alias("_merge"), part.alias("_part")).write.insertInto(bucketed)
            finally:
                self.spark.sql(f"DROP TABLE {bucketed}")
        else:
            changed.withColumn("_part", part).hint("rebalance", "_part").write.partitionBy("_part").parquet(version)
        made = self.spark.read.parquet(version).select(F.lit(merge).alias("_merge"), "_part").distinct()
        (made.unionByName(stay) if stay else made).coalesce(1).write.parquet(parts)
        # The comparison changes nothing, but lets Spark skip the folders of replaced parts.
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(namespace, table)} "
            f"TBLPROPERTIES ('rows' = '{rows}', 'parts' = '{parts}', 'buckets' = '{buckets}') AS "
            f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM parquet.`{rows}` "
            f"LEFT SEMI JOIN (SELECT * FROM parquet.`{parts}` WHERE _merge > 0) USING (_merge, _part)"
        )
        # No more merges than the table has parts.
        merges = self.spark.read.parquet(parts).select("_merge").distinct().collect()
        self._mark_replaced(namespace, table, {parts, *[f"{rows}/_merge={r[0]}" for r in merges]})

    def _bucketed(self, namespace: str, like: DataFrame, rows: str, buckets: str) -> str:
        """A table over the folder ``rows``, since Spark knows of buckets only from its catalog; dropping it leaves the files."""
        name = self.name(namespace, f"buckets_{uuid.uuid4().hex[:12]}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema)
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}, _merge BIGINT, _part STRING) USING parquet "
            f"PARTITIONED BY (_merge, _part) {buckets} LOCATION '{rows}'"
        )
        return name

    def _mark_replaced(self, namespace: str, table: str, in_use: set[str]) -> None:
        for folder in self._written[namespace, table]:
            if folder not in in_use:
                self._replaced.setdefault(folder, time.time())

    def remove_replaced(self, namespace: str, table: str, seconds: float) -> None:
        """Delete what this object wrote and the table hasn't used for ``seconds``.

        Queries that began reading the table earlier than that may fail.  After
        each merge, this keeps the folders of a table that is merged into over and
        over no more than its parts.
        """
        due = time.time() - seconds
        written = self._written.get((namespace, table), [])
        for folder in [f for f in written if self._replaced.get(f, due + 1) <= due]:
            self._delete(folder)
            written.remove(folder)
            del self._replaced[folder]

    def _delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def drop(self, namespace: str, table: str) -> None:
        """Drop the table and delete the versions of it that this object wrote."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name(namespace, table)}")
        for version in self._written.pop((namespace, table), []):
            self._delete(version)

    def close(self) -> None:
        """Drop every table that this object wrote."""
        for namespace, table in list(self._written):
            self.drop(namespace, table)
