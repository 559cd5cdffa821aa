"""Finds benchmark items in a corpus through a positional inverted index.

The index stores one posting (term, document row, position) per word.  Every scan task writes the
postings of its own documents, so building needs no shuffle and no sort, and a frequent term is
spread over all segments.  A search takes the rarest terms of each benchmark window, shifts their
postings by the term's offset in the window and intersects the shifted lists; what remains is
compared with the words of the document.  All of it runs as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from banklens.llm.tables import broadcast_if_small, documents, materialize, row_key

#: Runs of letters and digits, in text whose A-Z are lower-cased; all non-ASCII characters count.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Lists intersected before the comparison with the text.
_LISTS = 2


def words_of(text: str) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(WORD), F.lit(0))


def build_index(docs: DataFrame) -> DataFrame:
    """Write the positional index of ``docs`` (doc_id, text): term (hash), row, pos."""
    postings = docs.select(row_key().alias("row"), F.posexplode(words_of("text")).alias("pos", "word")).select(
        F.xxhash64("word").alias("term"), "row", "pos")
    return materialize(postings, "positional-index")


def _windows(items: DataFrame, length: int) -> DataFrame:
    """Distinct windows of the items: words, and the ids of the items that hold them.  An item
    shorter than ``length`` words is one window."""
    words = items.select(F.col("item_id").cast("string").alias("item"), words_of("text").alias("all")).where(F.size("all") > 0)
    starts = words.select("item", "all", F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - length + 1, F.lit(1)))).alias("at"))
    return starts.groupBy(F.slice("all", F.col("at"), length).alias("words")).agg(F.collect_set("item").alias("items"))


def _rarest(terms: DataFrame, index: DataFrame, group: str, count: int) -> DataFrame:
    """The ``count`` rarest terms of each group by number of postings; groups with a term that
    the corpus lacks are dropped."""
    known = broadcast_if_small(materialize(terms.select("term").distinct(), "positional-index"))
    frequency = index.join(known, "term").groupBy("term").agg(F.count("*").alias("postings"))
    order = Window.partitionBy(group).orderBy("postings", "offset")
    ranked = terms.join(frequency, "term", "left").withColumn("rank", F.row_number().over(order)).withColumn(
        "rarest", F.min(F.coalesce("postings", F.lit(0))).over(Window.partitionBy(group)))
    return materialize(ranked.where((F.col("rank") <= count) & (F.col("rarest") > 0)).drop("rarest", "rank"), "positional-index")


def phrase_matches(docs: DataFrame, index: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Occurrences of item windows of ``length`` words, gathered by document row.

    Returns row, matches (array of words, items, start) for the rows that hold any."""
    windows = materialize(_windows(items, length).withColumn("window", F.xxhash64("words")), "positional-index")
    terms = windows.select("window", F.posexplode("words").alias("offset", "word")).select("window", "offset", F.xxhash64("word").alias("term"))
    anchors = _rarest(terms, index, "window", _LISTS)
    needed = windows.select("window", F.least(F.size("words"), F.lit(_LISTS)).alias("lists"), "words", "items")
    shifted = index.join(broadcast_if_small(anchors), "term").select("window", "row", (F.col("pos") - F.col("offset")).alias("start"), "offset")
    # the offset lists hold at most _LISTS entries, so their distinct number follows from the extremes
    found = shifted.where("start >= 0").groupBy("window", "row", "start").agg(
        (F.when(F.min("offset") < F.max("offset"), 2).otherwise(1)).alias("hit"))
    candidates = found.join(broadcast_if_small(needed), "window").where("hit >= lists").groupBy("row").agg(
        F.collect_list(F.struct("words", "items", "start")).alias("candidates"))
    candidates = materialize(candidates, "positional-index")
    texts = docs.withColumn("row", row_key()).join(broadcast_if_small(candidates.select("row")), "row", "left_semi")
    texts = texts.dropDuplicates(["row"]).select("row", words_of("text").alias("all"))
    exact = F.filter("candidates", lambda c: F.slice("all", c.start + 1, F.size(c.words)) == c.words)
    return texts.join(candidates, "row").select("row", exact.alias("matches")).where(F.size("matches") > 0)


def proximity_matches(docs: DataFrame, index: DataFrame, items: DataFrame, terms: int = 3, span: int = 20) -> DataFrame:
    """Documents that hold the ``terms`` rarest distinct words of an item within ``span`` words,
    in any order: item_id, doc_id, start (first position of the earliest such span)."""
    distinct = items.select("item_id", F.explode(F.array_distinct(words_of("text"))).alias("word")).select(
        "item_id", F.xxhash64("word").alias("term"), F.lit(0).alias("offset")).distinct()
    rare = _rarest(distinct, index, "item_id", terms)
    sizes = rare.groupBy("item_id").agg(F.count("*").alias("wanted"))
    near = Window.partitionBy("item_id", "row").orderBy("pos").rangeBetween(0, span - 1)
    hits = index.join(broadcast_if_small(rare), "term").withColumn("held", F.size(F.collect_set("term").over(near)))
    first = hits.join(sizes, "item_id").where("held = wanted").groupBy("item_id", "row").agg(F.min("pos").alias("start"))
    return docs.select("doc_id", row_key().alias("row")).join(first, "row").select("item_id", "doc_id", "start")


def benchmark_hits(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Mark the documents that repeat ``length`` consecutive words of a benchmark item.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored.
    Returns one row per input row: doc_id, n_words, n_hit (words inside matches), n_items,
    items_sha256 (of the sorted ids, comma-joined), contaminated and item_ids.  Null texts have
    no words; repeated rows get equal results; without items nothing is hit."""
    docs = docs.select("doc_id", "text")
    index = build_index(docs)
    covered = F.flatten(F.transform("matches", lambda m: F.sequence(m.start, m.start + F.size(m.words) - 1)))
    hits = phrase_matches(docs, index, items, length).select(
        "row", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("matches.items"))).alias("item_ids"))
    counts = index.groupBy("row").agg((F.max("pos") + 1).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return (docs.select("doc_id", row_key().alias("row")).join(counts, "row", "left").join(hits, "row", "left")
            .select("doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", none).alias("item_ids"))
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                    F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "item_ids"))


def benchmark_hit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document."""
    return benchmark_hits(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
