"""Exact histogram of encoded document lengths, with sums that answer questions on any context limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import pieces
from starmart.session import stored
from starmart.sources.tables import read_source

_BLOCK = 1024  # lengths whose running sums one window partition makes


def length_histogram(lengths: DataFrame, column: str = "n_tokens") -> DataFrame:
    """One row for each length that occurs, from the table of document lengths.

    ``docs`` have exactly that length.  ``longer_docs`` and ``longer_tokens``
    are suffix sums over greater lengths.  ``tokens_within`` is what remains of
    all documents when each is cut after ``n_tokens`` tokens, ``share_within``
    the share of documents that need no cut.  Null lengths aren't counted.
    """
    # Stored, so that a length that takes work to find is found once.
    counts = stored(lengths.groupBy(F.col(column).alias("n_tokens")).agg(F.count("*").alias("docs")), "lengths")
    counts = counts.where("n_tokens IS NOT NULL")
    counts = counts.select("*", F.floor(F.col("n_tokens") / _BLOCK).alias("block"), (F.col("n_tokens") * F.col("docs")).alias("tokens"))
    # One row for each thousand lengths up to the longest document's, then the sums inside each block.
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("docs").alias("d"), F.sum("tokens").alias("t")).select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(Window.partitionBy()).alias("all_docs"),
        F.sum("t").over(Window.partitionBy()).alias("all_tokens"),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.join(blocks, "block")
        .withColumns(
            {
                "longer_docs": F.col("later_docs") + F.coalesce(F.sum("docs").over(inside), F.lit(0)),
                "longer_tokens": F.col("later_tokens") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)),
            }
        )
        .select(
            "n_tokens",
            "docs",
            "tokens",
            "longer_docs",
            "longer_tokens",
            (F.col("all_tokens") - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_docs")).alias("tokens_within"),
            (1 - F.col("longer_docs") / F.col("all_docs")).alias("share_within"),
        )
    )


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens that remain when every document is cut after ``limit`` tokens, whether or not that length occurs."""
    row = histogram.agg(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("docs"))).first()
    return int(row[0] or 0)


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed; null without documents."""
    return histogram.where(F.col("share_within") >= share).agg(F.min("n_tokens")).first()[0]


def document_lengths(spark, source_dir: str) -> DataFrame:
    """Histogram of the documents' lengths in SentencePiece tokens."""
    docs = read_source(spark, source_dir, "documents")
    return length_histogram(docs.select(F.size(pieces.encode(F.col("text"), end_id=False)).cast("long").alias("n_tokens")))
