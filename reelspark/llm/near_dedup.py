"""Near-duplicate classes of documents by weighted min-hashing.

A text is a weighted set of five-word shingles.  The weight of a shingle is its
count in the text times a damped inverse document frequency, so boilerplate
lines count less than rare passages.  Improved consistent weighted sampling
draws a fixed number of samples per text such that two texts draw the same
sample with a probability equal to their weighted Jaccard similarity; samples
are grouped into bands, texts that agree in a whole band become candidates, and
each candidate pair is verified with the exact weighted Jaccard similarity.

Document frequencies are counted over all texts in a table of fixed size that is
indexed by shingle hash (shingles that share a cell share their frequency), so
neither the counts nor their broadcast grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.common import (BROADCAST_IDS, classes, documents, prepare, stored, sum_tables, table_rows,
                                  text_slices)
from reelspark.llm.tokens import mix, shingle_hashes, word_hashes
from reelspark.sources.catalog import bounded_broadcast

FREQUENCY_CELLS = 1 << 20
BANDS = 9
BAND_ROWS = 3
_CHUNK = 1 << 15
#: Buckets of up to so many members have all pairs compared that the first comparison leaves open.
_ALL_PAIRS = 6
#: Texts that are compared with each other in one task, and their bytes.
_GROUP_TEXTS = 2_000
_GROUP_BYTES = 16_000_000

_DRAWS = np.random.default_rng(11)
_SCALE = _DRAWS.gamma(2.0, 1.0, 1 << 16).astype(np.float32)
_LOG_COST = np.log(_DRAWS.gamma(2.0, 1.0, 1 << 16)).astype(np.float32)
_SHIFT = _DRAWS.random(1 << 16).astype(np.float32)


def _multipliers(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def texts_of_batch(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row index and word hashes of each text of an Arrow column."""
    for first, part in text_slices(texts):
        words, rows = word_hashes(part)
        for k in range(len(part)):
            yield first + k, words[rows[k]:rows[k + 1]]


def shingle_weights(frequencies: np.ndarray, n_docs: int) -> np.ndarray:
    """Weight per cell between 0.5 (in every document) and 1 (in one)."""
    share = np.log1p(frequencies) / max(np.log1p(n_docs), 1e-9)
    return (1 - 0.5 * np.clip(share, 0, 1)).astype(np.float32)


def document_frequencies(texts: DataFrame, text_col: str) -> np.ndarray:
    """Number of texts per shingle cell, over all texts."""
    def count(batches):
        total = np.zeros(FREQUENCY_CELLS, dtype=np.int64)
        for batch in batches:
            for _, words in texts_of_batch(batch.column(0)):
                shingles = np.unique(shingle_hashes(words))
                np.add.at(total, (shingles % np.uint64(FREQUENCY_CELLS)).astype(np.int64), 1)
        if total.any():
            yield table_rows(total)

    return sum_tables(texts.select(text_col), count, FREQUENCY_CELLS)


def weighted_set(words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text, sorted, with their weights."""
    shingles, counts = np.unique(shingle_hashes(words), return_counts=True)
    return shingles, counts * weights[(shingles % np.uint64(len(weights))).astype(np.int64)]


def samples(shingles: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """``n`` consistent weighted samples of one weighted set, as 64-bit values."""
    keys = _multipliers(n)[:, None]
    best = np.full(n, np.inf, dtype=np.float32)
    out = np.zeros(n, dtype=np.uint64)
    which = np.arange(n)
    for at in range(0, len(shingles), _CHUNK):
        part = shingles[at:at + _CHUNK]
        fields = (part[None, :] * keys).view(np.uint16).reshape(n, len(part), 4)
        scale, shift = _SCALE.take(fields[..., 3]), _SHIFT.take(fields[..., 2])
        step = np.log(weights[at:at + _CHUNK]).astype(np.float32) / scale
        step += shift
        np.floor(step, out=step)
        cost = _LOG_COST.take(fields[..., 1])
        shift -= step
        shift -= 1
        shift *= scale
        cost += shift
        low = cost.argmin(axis=1)
        value = cost[which, low]
        better = value < best
        best = np.where(better, value, best)
        chosen = part[low] + step[which, low].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        out = np.where(better, chosen, out)
    return mix(out)


def band_keys(sampled: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band; keys of different bands never count as equal."""
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in sampled.reshape(bands, rows).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: the sum of minima over the sum of maxima."""
    common, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][at_a], b[1][at_b]).sum() if len(common) else 0.0
    whole = a[1].sum() + b[1].sum() - both
    return float(both / whole) if whole else 0.0


def _signatures(docs: DataFrame, weights, bands: int, rows: int) -> DataFrame:
    def sign(batches):
        for batch in batches:
            ids = batch.column(0)
            kept, first, second, keys = [], [], [], []
            for k, words in texts_of_batch(batch.column(1)):
                if not len(words) or not ids[k].is_valid:
                    continue
                place = mix(words + np.arange(len(words), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                kept.append(k)
                first.append(place.sum())
                second.append(mix(place).sum())
                keys.append(band_keys(samples(*weighted_set(words, weights.value), bands * rows), bands, rows))
            flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(kept, pa.int64())),
                 pa.array(np.array(first, np.uint64).view(np.int64)), pa.array(np.array(second, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * bands), pa.array(flat))],
                ["id", "c1", "c2", "bands"])

    return docs.mapInArrow(sign, "id long, c1 long, c2 long, bands array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, weights, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` with ``near``: whether their similarity reaches the threshold."""
    def compare(batches):
        for batch in batches:
            # A text is often part of many pairs of a batch, so each is cut into shingles once.
            sets = []
            for ids, texts in ((batch.column(0), batch.column(2)), (batch.column(1), batch.column(3))):
                _, rows, at = np.unique(ids.to_numpy(), return_index=True, return_inverse=True)
                distinct = [weighted_set(words, weights.value) for _, words in texts_of_batch(texts.take(pa.array(rows)))]
                sets.append([distinct[k] for k in at])
            near = [similarity(x, y) >= threshold for x, y in zip(*sets, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(near, pa.bool_())],
                                             ["a", "b", "near"])

    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, near boolean"))


def class_links(ids: np.ndarray, labels: np.ndarray, asked: np.ndarray, sets: list[tuple[np.ndarray, np.ndarray]],
                threshold: float) -> list[tuple[int, int]]:
    """Links that join the classes of a group of texts wherever two of their texts are similar enough.

    Each ``asked`` text is compared with all others at once, and classes that it joins become
    one.  Texts of the largest class are left out: whoever is similar to them asks.  So a group
    gives fewer links than it has classes.
    """
    names, counts = np.unique(labels, return_counts=True)
    labels, home = labels.copy(), names[counts.argmax()]
    _, codes = np.unique(np.concatenate([shingles for shingles, _ in sets]), return_inverse=True)
    weight = np.concatenate([w for _, w in sets]).astype(np.float64)
    ends = np.cumsum([len(w) for _, w in sets])
    starts = np.append(0, ends[:-1])
    whole = np.add.reduceat(weight, starts)
    own = np.zeros(codes.max() + 1)
    links = []
    for k in np.flatnonzero(asked):
        if asked.all() and labels[k] == home:
            continue
        mine = slice(starts[k], ends[k])
        own[codes[mine]] = weight[mine]
        both = np.add.reduceat(np.minimum(own[codes], weight), starts)
        own[codes[mine]] = 0
        near = np.flatnonzero((both / (whole + whole[k] - both) >= threshold) & (labels != labels[k]))
        joined, first = np.unique(labels[near], return_index=True)
        links += [(int(ids[k]), int(ids[j])) for j in near[first]]
        joined = np.append(joined, labels[k])
        labels[np.isin(labels, joined)] = home if home in joined else labels[k]
    return links


def _group_links(groups: DataFrame, texts: DataFrame, weights, threshold: float) -> DataFrame:
    """Links ``(a, b)`` between classes within groups ``(lot, id, class_id, asked)``."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        sets = [weighted_set(words, weights.value) for _, words in texts_of_batch(table.column("text").combine_chunks())]
        links = class_links(ids, table.column("class_id").to_numpy(), table.column("asked").to_numpy(), sets, threshold)
        return pa.table({"a": pa.array([min(pair) for pair in links], pa.int64()),
                         "b": pa.array([max(pair) for pair in links], pa.int64())})

    return groups.join(texts.select("id", "text"), "id").groupBy("lot").applyInArrow(compare, "a long, b long").distinct()


def _mixed(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the buckets that still hold several classes, with their class and the bucket's number of groups."""
    placed = members.join(classes(links), "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    parts = F.ceil(F.greatest(F.count("*") / _GROUP_TEXTS, F.sum("size") / _GROUP_BYTES)).alias("parts")
    mixed = placed.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"), parts).where("low < high")
    return placed.join(mixed.select("bucket", "parts"), "bucket")


def _links_between_classes(members: DataFrame, links: DataFrame, texts: DataFrame, weights, threshold: float) -> DataFrame:
    """Links that join all similar members of a bucket that ``links`` leave in different classes.

    A bucket is one group, and a very large one is dealt into several.  Where these still hold
    several classes, the members outside the bucket's largest class are compared with all others.
    """
    members = members.join(texts.select("id", F.octet_length("text").alias("size")), "id")
    placed = stored(_mixed(members, links), "near_dedup/mixed")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    groups = placed.select(F.xxhash64("bucket", part).alias("lot"), "id", "class_id", F.lit(True).alias("asked"))
    found = stored(_group_links(groups, texts, weights, threshold), "near_dedup/joined")
    large = placed.where("parts > 1").select("bucket", "id", "size")
    if large.isEmpty():
        return found
    placed = stored(_mixed(large, links.union(found)), "near_dedup/mixed")
    home = (placed.groupBy("bucket", "class_id").agg(F.count("*").alias("n")).groupBy("bucket")
            .agg(F.max(F.struct("n", "class_id"))["class_id"].alias("home"), (F.sum("n") - F.max("n")).alias("others")))
    placed = placed.join(home, "bucket").withColumn("part", part)
    askers = F.least("parts", F.ceil(F.col("others") / _GROUP_TEXTS))

    def each(n):
        return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))

    asked = placed.where("class_id <> home").select(
        "bucket", each(F.col("parts")).alias("part"), F.pmod(F.xxhash64("id", F.lit(1)), askers).alias("asker"),
        "id", "class_id", F.lit(True).alias("asked"))
    rest = placed.select("bucket", "part", each(askers).alias("asker"), "id", "class_id", F.lit(False).alias("asked"))
    groups = (asked.union(rest).groupBy("bucket", "part", "asker", "id", "class_id").agg(F.max("asked").alias("asked"))
              .select(F.xxhash64("bucket", "part", "asker").alias("lot"), "id", "class_id", "asked"))
    return found.union(_group_links(groups, texts, weights, threshold))


def near_duplicate_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                         bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """Links ``(a, b)`` that join every document to others of its near-duplicate class.

    Documents with equal words are linked to the smallest id among them, and only
    that one is compared further.  In each band bucket all members are compared
    with the smallest id, which connects those similar to it.  A member that is not
    is compared with all others of a bucket of up to ``_ALL_PAIRS`` members.  Where a
    larger bucket still holds several classes, its texts are brought together and
    compared until no two similar ones are in different classes.  So no class is
    split, while members known to belong together cost nothing more.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    table = shingle_weights(document_frequencies(docs, "text"), docs.count())
    weights = spark.sparkContext.broadcast(table)
    signed = stored(_signatures(docs, weights, bands, rows), "near_dedup/signatures")
    texts = signed.groupBy("c1", "c2").agg(F.min("id").alias("first"), F.first("bands").alias("bands"))
    texts = stored(texts, "near_dedup/texts")
    copies = signed.select("c1", "c2", "id").join(texts.select("c1", "c2", "first"), ["c1", "c2"]) \
        .where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))

    members = texts.select(F.explode("bands").alias("bucket"), F.col("first").alias("id"))
    centres = members.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(centres, "bucket"), "near_dedup/members")
    pairs = members.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    wanted = members.select("id").distinct()
    found = docs.join(bounded_broadcast(wanted, BROADCAST_IDS), "id", "left_semi").dropDuplicates(["id"])
    found = stored(found, "near_dedup/candidates")
    tested = stored(_verified(pairs, found, weights, threshold), "near_dedup/tested")

    apart = members.join(tested.where("not near").select(F.col("a").alias("centre"), F.col("b").alias("id")), ["centre", "id"])
    apart = stored(apart.select("bucket", "n", F.col("id").alias("u")), "near_dedup/apart")
    more = (members.where(F.col("n") <= _ALL_PAIRS).join(apart.drop("n"), "bucket").where("id <> u")
            .select(F.least("id", "u").alias("a"), F.greatest("id", "u").alias("b")).distinct().join(tested, ["a", "b"], "left_anti"))
    near = stored(tested.union(_verified(more, found, weights, threshold)).where("near").select("a", "b"), "near_dedup/near")
    many = members.where(F.col("n") > _ALL_PAIRS).join(apart.select("bucket").distinct(), "bucket", "left_semi").select("bucket", "id")
    last = _links_between_classes(many, near, found, weights, threshold)
    return stored(copies.union(near).union(last).distinct(), "near_dedup/links")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           threshold: float = 0.8, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """One row per input row: its id, ``class_id`` (the smallest id of its class) and ``n_links``.

    A text of fewer than five words is one shingle.  Null ids get a null class;
    null texts and texts without words are alone in their class.  Repeated rows
    get equal results.  An empty table gives an empty result.  ``n_links`` counts
    the links that were made to or from the document, each to a different one.
    """
    links = near_duplicate_links(docs, id_col, text_col, threshold, bands, rows)
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links"))
    found = classes(links).join(ends, "id")
    return (docs.select(F.col(id_col).cast("long").alias("id")).join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class the smallest id stays, once.

    Rows with a null id stay, since nothing tells them apart.
    """
    classed = near_duplicate_classes(docs, id_col, text_col, threshold)
    counted = stored(classed.groupBy(id_col).agg(F.min("class_id").alias("class_id"), F.count("*").alias("n")),
                     "near_dedup/classes")
    others = counted.where(F.col(id_col) != F.col("class_id")).select(id_col)
    out = docs.join(bounded_broadcast(others, BROADCAST_IDS), id_col, "left_anti")
    repeated = counted.where("n > 1").where(F.col(id_col).isNotNull()).select(id_col)
    if repeated.isEmpty():
        return out.select(docs.columns)
    return (out.join(repeated, id_col, "left_anti").select(docs.columns)
            .union(out.join(repeated, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col])))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document: five-word shingles, similarity of 0.8 or more."""
    return near_duplicate_classes(documents(spark, root))
