"""Benchmark passages in documents, by a prefix-filtered join of word windows.

A window must occur whole, so each of its words is necessary and one is enough
to find it.  Words are ordered by how often the documents use them, and a window
is joined on its rarest word alone.  Its place in the window and the window's
length tell where a match would have to lie; only there the words are compared.
A word of a text takes part with its neighbours alone, and only if a bit table
of the windows' words lets it pass, so texts are never moved and any number of
windows takes the same two scans.  Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import stored
from starmart.sources.tables import read_source

WINDOW = 10
_TABLE_BITS = 1 << 24  # two megabytes, however many words there are; a full table would only let more words pass
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words of digits, ASCII letters and other characters, as written; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATORS, -1), "")


def _lower(word: Column) -> Column:
    """Lower-case A-Z only."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def _bit_table(words: DataFrame) -> Column:
    """Bits as longs, with one set for each ``word``: a quick test that all of them pass and few others."""
    spot = F.pmod(F.xxhash64("word"), F.lit(_TABLE_BITS))
    marked = words.select(F.shiftright(spot, 6).alias("slot"), spot.alias("spot")).selectExpr("slot", "shiftleft(1L, int(spot % 64)) AS bits")
    blank = words.sparkSession.range(_TABLE_BITS // 64).selectExpr("id AS slot", "0L AS bits")
    slots = marked.unionByName(blank).groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    return slots.agg(F.array_sort(F.collect_list(F.struct("slot", "bits"))).alias("slots")).select("slots.bits").scalar()


def _passes(word: Column, table: Column) -> Column:
    spot = F.pmod(F.xxhash64(word), F.lit(_TABLE_BITS))
    return F.getbit(F.get(table, F.shiftright(spot, 6).cast("int")), (spot % 64).cast("int")) == 1


def _windows(items: DataFrame, item_column: str, text_column: str, size: int) -> DataFrame:
    """``(window, items)``: each distinct window of the items' words with the ids of its items as strings."""
    words = items.select(F.col(item_column).cast("string").alias("item"), F.transform(_words(F.col(text_column)), _lower).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        words.where(F.size("words") > 0)
        .select("item", F.explode(F.transform(starts, lambda at: F.slice("words", at, F.lit(size)))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set(F.coalesce("item", F.lit(""))).alias("items"))
    )


def _with_rarest_word(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """``(window, size, items, word, at)``: each window as text, with the word that the texts use least and its 0-based place."""
    used = _bit_table(windows.select(F.explode("window").alias("word")))
    spoken = texts.select(F.explode(_words(F.col("text"))).alias("word")).select(_lower(F.col("word")).alias("word"))
    counts = spoken.where(_passes(F.col("word"), used)).groupBy("word").agg(F.count("*").alias("n"))
    places = windows.select("window", F.posexplode("window").alias("at", "word")).join(counts, "word", "left")
    rarest = places.groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at")).alias("rarest"))
    # A window with a word that no text has can't occur.
    return windows.join(rarest.where("rarest.n > 0"), "window").select(
        F.array_join("window", " ").alias("window"), F.size("window").alias("size"), "items", "rarest.word", "rarest.at"
    )


def passages(
    docs: DataFrame, items: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """``(text_md5, n_hit, items)`` for each distinct text of ``docs`` in which a window of an item occurs.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.  ``n_hit`` counts the text's words inside any occurrence,
    ``items`` are the ids as sorted strings.  Items without words have no
    windows; a null id counts as an empty string.
    """
    texts = docs.select(F.col(text_column).alias("text"))
    windows = stored(_windows(items, item_column, item_text_column, window), "windows")
    if windows.isEmpty():
        return docs.sparkSession.createDataFrame([], "text_md5 string, n_hit long, items array<string>")
    index = stored(_with_rarest_word(windows, texts), "index")
    spoken = texts.select(F.md5("text").alias("text_md5"), _words(F.col("text")).alias("words")).select(
        "*", F.posexplode("words").alias("place", "spoken")
    )
    spoken = spoken.withColumn("word", _lower(F.col("spoken"))).where(_passes(F.col("word"), _bit_table(index)))
    first = F.greatest(F.col("place") - (window - 1), F.lit(0))
    near = spoken.select(
        "text_md5", "word", "place", first.alias("first"), F.slice("words", first + 1, F.lit(2 * window - 1)).alias("near")
    )
    start = F.col("place") - F.col("at")
    end = start + F.col("size")
    # Compared as text, not element by element: the join then stays in generated code.
    same = _lower(F.array_join(F.slice("near", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.col("size")), " ")) == F.col("window")
    found = near.join(index, "word").where((start >= 0) & same).select("text_md5", start.alias("start"), end.alias("end"), "items")
    covered = F.aggregate(
        F.array_sort("hits"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda done, hit: F.struct(
            (done["n"] + F.greatest(hit["end"] - F.greatest(hit["start"], done["reach"]), F.lit(0))).alias("n"),
            F.greatest(hit["end"], done["reach"]).alias("reach"),
        ),
        lambda done: done["n"].cast("long"),
    )
    return (
        found.groupBy("text_md5")
        .agg(F.collect_set(F.struct("start", "end")).alias("hits"), F.collect_set("items").alias("items"))
        .select("text_md5", covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text has no window of an item in it; null texts stay."""
    found = stored(passages(docs, items, text_column, **options).select(F.col("text_md5").alias("_md5")), "contaminated")
    # The list is the side held in memory, so documents are moved once and not sorted.
    return docs.join(found.hint("shuffle_hash"), F.md5(docs[text_column]) == found["_md5"], "left_anti")


def check_documents(spark, source_dir: str) -> DataFrame:
    """Words of every document that lie inside a benchmark passage, and the items that they come from."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    found = passages(docs, read_source(spark, source_dir, "benchmark"))
    counted = docs.select("doc_id", F.md5("text").alias("text_md5"), F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, "text_md5", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
