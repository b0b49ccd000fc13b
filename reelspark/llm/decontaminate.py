"""Find passages of evaluation items in a training corpus through a positional index.

The index holds one posting (document, position) for every occurrence of a term
that the items use.  A phrase is looked up from its rarest terms: their posting
lists, shifted by each term's offset in the phrase, are intersected, which leaves
the few places where the phrase can start; there the words are compared one by
one.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.common import BROADCAST_IDS, documents, prepare, stored
from reelspark.sources.catalog import bounded_broadcast

WINDOW_WORDS = 10
#: Terms and look-ups are sent to every task only up to this many rows.
BROADCAST_ROWS = 200_000
#: Term of the posting that closes every document; its position is the number of words.
_END = ""
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; other letters stay as they are, null has none."""
    text = F.coalesce(text, F.lit(""))
    # lower() also folds letters outside ASCII, so it serves only texts without them.
    folded = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))
    return F.regexp_extract_all(folded, F.lit(_WORD), F.lit(0))


def positional_index(docs: DataFrame, terms: DataFrame | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Stored postings ``(id, pos, term)``; with ``terms``, only those of its ``term`` column.

    One more posting per document, of the empty term, gives its number of words.
    """
    closed = F.concat(words(F.col(text_col)), F.array(F.lit(_END)))
    postings = docs.select(F.col(id_col).alias("id"), F.posexplode(closed).alias("pos", "term"))
    if terms is not None:
        wanted = terms.select("term").union(docs.sparkSession.createDataFrame([(_END,)], "term string")).distinct()
        postings = postings.join(bounded_broadcast(wanted, BROADCAST_ROWS), "term", "left_semi")
    return stored(postings.select("id", "pos", "term"), "decontaminate/index")


def phrases_of(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
               window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Distinct word sequences ``(phrase, want, n, w)`` and the item ids that have them.

    ``w`` is the window length: ``window``, or all words of a shorter item.
    Items without words have no phrase.
    """
    parsed = stored(items.select(F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("want"))
                    .where("size(want) > 0"), "decontaminate/items")
    phrases = stored(parsed.select("want").distinct().select(
        F.monotonically_increasing_id().alias("phrase"), "want", F.size("want").alias("n"),
        F.least(F.size("want"), F.lit(window)).alias("w")), "decontaminate/phrases")
    return phrases, parsed.join(phrases, "want").select("phrase", "item_id").distinct()


def rarest_terms(phrases: DataFrame, index: DataFrame, keep: int = 2) -> DataFrame:
    """The ``keep`` rarest terms of every window: ``(phrase, offset, term, ranks)``, ranks as a bit set."""
    counts = index.groupBy("term").agg(F.count("*").alias("df"))
    terms = phrases.select("phrase", "n", "w", F.posexplode("want").alias("offset", "term")).join(
        counts, "term", "left").na.fill(0, ["df"])
    in_windows = terms.select("*", F.explode(F.sequence(
        F.greatest(F.lit(0), F.col("offset") - F.col("w") + 1),
        F.least(F.col("offset"), F.col("n") - F.col("w")))).alias("start"))
    order = Window.partitionBy("phrase", "start").orderBy("df", "term", "offset")
    return (in_windows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
            .groupBy("phrase", "offset", "term").agg(F.bit_or(F.expr("shiftleft(1, rank - 1)")).alias("ranks")))


def alignments(phrases: DataFrame, index: DataFrame, keep: int = 2) -> DataFrame:
    """Places ``(id, phrase, at)`` where the rarest terms of a window all lie at their offsets.

    ``at`` is the document position of the phrase's first word; it is negative
    when a document starts inside the phrase.
    """
    anchors = bounded_broadcast(rarest_terms(phrases, index, keep), BROADCAST_ROWS)
    met = (index.join(anchors, "term").select("id", "phrase", (F.col("pos") - F.col("offset")).alias("at"), "ranks")
           .groupBy("id", "phrase", "at").agg(F.bit_or("ranks").alias("ranks")))
    needed = phrases.select("phrase", F.expr(f"shiftleft(1, least(w, {keep})) - 1").alias("needed"))
    return met.join(bounded_broadcast(needed, BROADCAST_ROWS), "phrase").where("ranks = needed").select("id", "phrase", "at")


def phrase_matches(docs: DataFrame, phrases: DataFrame, index: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Word counts ``(id, n_words)`` of all documents, and exact matches ``(id, phrase, start, w)``.

    A match is one window of ``w`` words whose first word lies at ``start``.  Only
    texts with a place to compare are read again.
    """
    places = (alignments(phrases, index).join(bounded_broadcast(phrases, BROADCAST_ROWS), "phrase")
              .groupBy("id").agg(F.collect_list(F.struct("phrase", "at", "want", "n", "w")).alias("places")))
    places = stored(places, "decontaminate/places")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        bounded_broadcast(places.select("id"), BROADCAST_IDS), "id", "left_semi")
    read = texts.join(places, "id").select("id", "places", words(F.col("text")).alias("have"))

    def at_place(p: Column) -> Column:
        first = F.greatest(F.lit(0), -p.at)
        last = F.least(p.n, F.size("have") - p.at) - p.w
        starts = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        same = F.filter(starts, lambda s: F.slice("have", p.at + s + 1, p.w) == F.slice(p.want, s + 1, p.w))
        return F.struct(p.phrase.alias("phrase"), p.w.alias("w"), F.transform(same, lambda s: s + p.at).alias("starts"))

    read = stored(read.select("id", F.transform("places", at_place).alias("found")), "decontaminate/matches")
    matches = (read.select("id", F.explode("found").alias("f"))
               .select("id", "f.phrase", "f.w", F.explode("f.starts").alias("start")).distinct())
    return index.where(F.col("term") == _END).select("id", F.col("pos").cast("long").alias("n_words")), matches


def proximity_matches(phrases: DataFrame, index: DataFrame, terms: int = 4, span: int = 30) -> DataFrame:
    """Documents that hold the ``terms`` rarest words of a phrase within ``span`` words, in any order.

    Returns ``(id, phrase, start)``, one row per phrase and document with the
    earliest such place.  Phrases with fewer different words need all of them.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("df"))
    chosen = (phrases.select("phrase", F.explode(F.array_distinct("want")).alias("term")).join(counts, "term", "left")
              .na.fill(0, ["df"])
              .withColumn("rank", F.row_number().over(Window.partitionBy("phrase").orderBy("df", "term")))
              .where(F.col("rank") <= terms))
    needed = chosen.groupBy("phrase").agg(F.count("*").alias("needed"))
    hits = index.join(bounded_broadcast(chosen.select("phrase", "term"), BROADCAST_ROWS), "term")
    ahead = Window.partitionBy("id", "phrase").orderBy("pos").rangeBetween(0, span - 1)
    return (hits.withColumn("near", F.size(F.collect_set("term").over(ahead)))
            .join(bounded_broadcast(needed, BROADCAST_ROWS), "phrase").where("near = needed")
            .groupBy("id", "phrase").agg(F.min("pos").alias("start")))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                  proximity: bool = False) -> DataFrame:
    """Per document: words, words inside an item's window, and the items found.

    With ``proximity``, ``items_nearby`` also lists the items whose rarest words a
    document holds close together, in any order.

    Null and empty texts have no words and are clean, as are all documents when
    there are no items.  Null document ids are kept and never matched; repeated
    rows of a document get one result each.  Items with a null id mark words, but
    are left out of the item list.
    """
    spark = docs.sparkSession
    prepare(spark)
    phrases, owners = phrases_of(items, item_id_col, item_text_col, window)
    index = positional_index(docs, phrases.select(F.explode("want").alias("term")), id_col, text_col)
    counted, matches = phrase_matches(docs, phrases, index, id_col, text_col)

    before = Window.partitionBy("id").orderBy("start", "w", "phrase").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("w")
    covered = (matches.withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0)))
               .groupBy("id").agg(F.sum(F.greatest(F.lit(0), end - F.greatest("start", "reached"))).alias("n_hit")))
    found = (matches.select("id", "phrase").distinct().join(bounded_broadcast(owners, BROADCAST_ROWS), "phrase")
             .groupBy("id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    none = F.array().cast("array<string>")
    nearby = []
    if proximity:
        close = (proximity_matches(phrases, index).join(bounded_broadcast(owners, BROADCAST_ROWS), "phrase")
                 .groupBy("id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("close")))
        counted, nearby = counted.join(close, "id", "left"), [F.coalesce("close", none).alias("items_nearby")]
    items_of = F.coalesce("items", none)
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (counted.join(covered, "id", "left").join(found, "id", "left")
            .select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"),
                    F.size(items_of).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items_of, ",").cast("binary"), 256).alias("items_sha256"),
                    (n_hit > 0).alias("contaminated"), items_of.alias("items"), *nearby))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold ten consecutive words of an evaluation item, and how many of their words."""
    return contamination(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"), proximity=True)
