"""Find passages that repeat across documents, by compact windows.

A text is a sequence of short runs of words, and a hash function orders them.  The
Cartesian tree of those hashes splits the text into compact windows: all
subsequences that lie in a window and hold its lowest run share that run as their
min-hash.  However the changes of a repeated passage lie, one stretch of it is the
same word for word in both texts (:func:`equal_run`).  Windows are made for stretches
of that length, so both texts have a window with the same lowest run.

Texts that meet in a window are told apart by the words around its lowest run, as far as
a shortest passage can reach.  Texts with the same surroundings are compared with one of
them, and each of these with the smallest id that has the window.  Where that text
lacks the passage, the others are compared with each other too.  If they are many, they
are brought together in groups, which give only the pairs that join different classes.
So texts that share a passage are always in one class.  Every candidate pair is verified
word by word.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.common import BROADCAST_IDS, classes, documents, prepare, stored, text_slices
from reelspark.llm.near_dedup import texts_of_batch
from reelspark.llm.tokens import SHINGLE_WORDS, mix, shingle_hashes, span_hashes, word_hashes
from reelspark.sources.catalog import bounded_broadcast

#: Shortest passage, in words.
PASSAGE_WORDS = 50
SIMILARITY = 0.8
#: Longest run of words that windows are joined on; longer ones are rarer but need more windows.
_RUN_WORDS = 10
#: Windows with up to so many different surroundings have all pairs compared that the first comparison leaves open.
_ALL_PAIRS = 8
#: Places of a window that one task compares, about 6 MB of shingles.
_GROUP_PLACES = 4000


def compact_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, first and last position of every compact window of at least ``least`` values.

    A centre is the lowest value of its window (the first one among equals) and
    the window can't be extended without meeting a lower one.  Centres are the
    lowest values of all runs of ``least`` values, so only those enter the tree.
    """
    n = len(values)
    if n < least:
        return (np.zeros(0, np.int64),) * 3
    # Rank by value and then position, so that every comparison has one winner.
    bits = np.uint64(max(1, int(n).bit_length()))
    packed = ((values >> bits) << bits) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // least) * least, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = packed
    block = padded.reshape(-1, least)
    ahead = np.minimum.accumulate(block, axis=1).ravel()
    behind = np.minimum.accumulate(block[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(behind[:n - least + 1], ahead[least - 1:n])
    keys = lowest[np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))]
    centres = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first, last = [0] * len(keys), [n - 1] * len(keys)
    open_nodes: list[int] = []
    places, order = centres.tolist(), keys.tolist()
    for k, key in enumerate(order):
        while open_nodes and order[open_nodes[-1]] > key:
            last[open_nodes.pop()] = places[k] - 1
        if open_nodes:
            first[k] = places[open_nodes[-1]] + 1
        open_nodes.append(k)
    first, last = np.array(first), np.array(last)
    long = last - first + 1 >= least
    return centres[long], first[long], last[long]


def equal_run(words: int, similarity: float) -> int:
    """Words in a row that two texts have in common at least, if they share a passage of ``words`` words or more.

    A changed, added or missing word spoils four shingles or more.  Longer passages
    hold one of less than twice the shortest length that is similar enough, too.
    """
    least, runs = words - SHINGLE_WORDS + 1, []
    for n in range(least, 2 * least):
        common = math.ceil(similarity * n - 1e-6)
        runs.append(-(-common // ((n - common) // (SHINGLE_WORDS - 1) + 1)))
    return min(runs) + SHINGLE_WORDS - 1


def text_windows(words: np.ndarray, rows: np.ndarray, least: int, similarity: float) -> list[np.ndarray]:
    """Windows of many texts at once: lowest run, hash of its surroundings, text, and position within the text.

    ``words`` holds the words of all texts and ``rows`` the first word of each.
    Texts of fewer than ``least`` words have no windows.
    """
    if not (np.diff(rows) >= least).any():
        return [np.zeros(0, np.int64)] * 4
    equal = equal_run(least, similarity)
    size = min(_RUN_WORDS, equal)
    runs = shingle_hashes(words, size)
    # Runs that reach into the next text become borders, the lowest values of all.
    border = np.zeros(len(runs) + 1, dtype=bool)
    for back in range(1, size):
        border[np.clip(rows[1:] - back, 0, len(runs))] = True
    border = border[:-1]
    values = mix(runs)
    values[border] = 0
    centre, _, _ = compact_windows(values, equal - size + 1)
    text = np.searchsorted(rows, centre, side="right") - 1
    kept = ~border[centre] & (np.diff(rows)[text] >= least)
    centre, text = centre[kept], text[kept]
    around = span_hashes(words, np.maximum(rows[text], centre - 2 * least), np.minimum(rows[text + 1], centre + size + 2 * least))
    return [runs[centre], around, text, centre - rows[text]]


def _windows(docs: DataFrame, least: int, similarity: float) -> DataFrame:
    def cut(batches):
        for batch in batches:
            for start, part in text_slices(batch.column(1)):
                key, around, text, at = text_windows(*word_hashes(part), least, similarity)
                ids = batch.column(0).take(pa.array(text.astype(np.int64) + start))
                rows = pa.RecordBatch.from_arrays(
                    [pa.array(key.astype(np.uint64).view(np.int64)), pa.array(around.astype(np.uint64).view(np.int64)), ids,
                     pa.array(at.astype(np.int32))], ["key", "around", "id", "at"])
                yield rows.filter(ids.is_valid())

    return docs.mapInArrow(cut, "key long, around long, id long, at int")


def common_stretches(common: np.ndarray, first: int, last: int, least: int, similarity: float) -> list[tuple[int, int]]:
    """Stretches of ``first..last`` made of common shingles, as first and last shingle positions.

    ``common`` lists the shingles that the other text has too.  Short gaps, as one
    or two changed words leave, belong to a stretch as long as the share of common
    shingles stays at ``similarity`` or more.  The longest such stretch is taken
    first, then the longest ones before and after it.
    """
    common = common[np.searchsorted(common, first):np.searchsorted(common, last, side="right")]
    found: list[tuple[int, int]] = []
    rest = np.split(common, np.flatnonzero(np.diff(common) > 2 * SHINGLE_WORDS) + 1)
    while rest:
        part = rest.pop()
        if not len(part) or part[-1] - part[0] + 1 < least:
            continue
        # A stretch from shingle i to j has a high enough share if its end weighs at least as much as its start.
        order = np.arange(len(part))
        start, end = order - similarity * part, order + 1 - similarity * (part + 1)
        best_after = np.maximum.accumulate(end[::-1])
        farthest = len(part) - 1 - np.searchsorted(best_after, start - 1e-6)
        i = int(np.argmax(part[farthest] - part))
        j = int(farthest[i])
        if part[j] - part[i] + 1 >= least:
            found.append((int(part[i]), int(part[j])))
            rest += [part[:i], part[j + 1:]]
    return sorted(found)


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    wanted = bounded_broadcast(ids.select("id").distinct(), BROADCAST_IDS)
    return docs.join(wanted, "id", "left_semi").dropDuplicates(["id"])


def _verified(pairs: DataFrame, docs: DataFrame, least: int, similarity: float) -> DataFrame:
    """The passages that pairs ``(id, other)`` have in common."""
    texts = stored(_texts(docs, pairs.select(F.explode(F.array("id", "other")).alias("id"))), "passages/texts")

    def verify(batches):
        for batch in batches:
            rows = []
            left, right = texts_of_batch(batch.column(2)), texts_of_batch(batch.column(3))
            for (k, a), (_, b) in zip(left, right, strict=True):
                a, b = shingle_hashes(a), shingle_hashes(b)
                common = np.flatnonzero(np.isin(a, b))
                for start, end in common_stretches(common, 0, len(a) - 1, least, similarity):
                    back = np.flatnonzero(np.isin(b, a[start:end + 1]))
                    rows.append((k, start, end - start + SHINGLE_WORDS, int(back[0]), int(back[-1] - back[0]) + SHINGLE_WORDS))
            take = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(take), *[pa.array([r[c] for r in rows], pa.int64()) for c in (1, 2)],
                 batch.column(1).take(take), *[pa.array([r[c] for r in rows], pa.int64()) for c in (3, 4)]],
                ["id", "start", "n_words", "other_id", "other_start", "other_n_words"])

    joined = (pairs.join(texts.select("id", F.col("text").alias("text_a")), "id")
              .join(texts.select(F.col("id").alias("other"), F.col("text").alias("text_b")), "other"))
    return stored(joined.select("id", "other", "text_a", "text_b").mapInArrow(
        verify, "id long, start long, n_words long, other_id long, other_start long, other_n_words long"), "passages/found")


def may_hold_stretch(common: np.ndarray, starts: np.ndarray, least: int, similarity: float) -> np.ndarray:
    """Which texts have ``least`` or more shingles in a row of which a share of ``similarity`` is common.

    ``common`` tells it for each shingle of all texts, ``starts`` is the first one of each text.
    Gaps of any length are allowed, so :func:`common_stretches` may find none in some of them.
    """
    if len(common) < least:
        return np.zeros(len(starts), bool)
    weight = common * np.int64(1000) - int(similarity * 1000)
    # A steep drop between texts keeps stretches from crossing it.
    drop = np.zeros(len(common), np.int64)
    drop[starts] = 1000 * len(common)
    total = np.cumsum(weight - drop)
    good = np.zeros(len(common), bool)
    good[least - 1:] = total[least - 1:] >= np.minimum.accumulate(total - weight)[:len(total) - least + 1]
    return np.logical_or.reduceat(good, starts)


def shared_links(ids: np.ndarray, labels: np.ndarray, asked: np.ndarray, texts: list[np.ndarray], least: int,
                 similarity: float) -> list[tuple[int, int]]:
    """Pairs ``(larger id, smaller id)`` that join the classes of a group wherever two of its texts share a passage.

    ``texts`` holds the shingles of each text in order, 0 where some are left out.  Each ``asked``
    text is compared at once with all others that share more than the most frequent shingles,
    and classes that it joins become one.  So a group gives fewer pairs than it has classes.
    """
    _, codes = np.unique(np.concatenate([np.zeros(1, np.uint64), *texts]), return_inverse=True)
    codes = np.split(codes[1:], np.cumsum([len(t) for t in texts])[:-1])
    sets = [np.unique(c, return_counts=True) for c in codes]
    flat = np.concatenate([c for c, _ in sets])
    enough, order = math.ceil(similarity * least - 1e-6), np.arange(len(ids))
    holders = np.repeat(order, [len(c) for c, _ in sets])[np.argsort(flat, kind="stable")]
    spread = np.bincount(flat)
    ends = np.cumsum(spread)
    most = np.zeros(len(spread), np.int64)
    np.maximum.at(most, flat, np.concatenate([n for _, n in sets]))
    own, labels, links = np.zeros(len(spread), np.int64), labels.copy(), []

    def firsts(parts: list[np.ndarray]) -> np.ndarray:
        return np.append(0, np.cumsum([len(p) for p in parts])[:-1])

    def candidates(k: int, near: np.ndarray) -> np.ndarray:
        """Those of ``near`` that may share a passage, which is looked for in the text with the larger id."""
        above, below, kept = near[ids[near] > ids[k]], near[ids[near] <= ids[k]], []
        mine = sets[k][0]
        if len(above):
            parts = [codes[j] for j in above]
            own[mine[mine > 0]] = 1
            kept.append(above[may_hold_stretch(own[np.concatenate(parts)] > 0, firsts(parts), least, similarity)])
            own[mine] = 0
        if len(below):
            parts = [sets[j][0] for j in below]
            own[mine] = np.arange(1, len(mine) + 1)
            has = np.zeros((len(below), len(mine) + 1), bool)
            has[np.repeat(np.arange(len(below)), [len(p) for p in parts]), own[np.concatenate(parts)]] = True
            common = has[:, own[codes[k]]] & (codes[k] > 0)
            own[mine] = 0
            kept.append(below[may_hold_stretch(common.ravel(), np.arange(len(below)) * len(codes[k]), least, similarity)])
        return np.concatenate(kept)

    def share(k: int, j: int) -> bool:
        k, j = (k, j) if ids[k] > ids[j] else (j, k)
        common = np.flatnonzero(np.isin(codes[k], sets[j][0]) & (codes[k] > 0))
        return bool(common_stretches(common, 0, len(codes[k]) - 1, least, similarity))

    for k in np.flatnonzero(asked):
        # Without its most frequent shingles, a text still has one in common with each that shares a passage.
        mine = sets[k][0][sets[k][0] > 0]
        mine = mine[np.argsort(-spread[mine], kind="stable")]
        rare = mine[np.cumsum(most[mine]) >= enough]
        near = np.unique(np.concatenate([order[:0], *(holders[ends[c] - spread[c]:ends[c]] for c in rare[spread[rare] > 1])]))
        # Texts that ask later are compared then.
        near = near[(labels[near] != labels[k]) & (~asked[near] | (near < k))]
        if not len(near):
            continue
        near = candidates(k, near)
        for label in np.unique(labels[near]):
            j = next((j for j in near[labels[near] == label] if share(k, j)), None)
            if j is not None:
                links.append((int(max(ids[k], ids[j])), int(min(ids[k], ids[j]))))
                labels[labels == label] = labels[k]
    return links


def _classed(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with the class of their id among the documents that ``found`` links."""
    linked = classes(found.select(F.col("other_id").alias("a"), F.col("id").alias("b")))
    return rows.join(linked, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))


def _left_open(met: DataFrame, found: DataFrame) -> DataFrame:
    """Windows ``(key, id, at, class_id, open, n)`` to look at again; ``open`` if their smallest id lacks a passage there.

    Windows with many different surroundings count only while their texts are in different
    classes, so a large group of edited copies costs no more once it is linked.
    """
    passages = found.groupBy("id", F.col("other_id").alias("low")).agg(F.collect_list(F.struct("start", "n_words")).alias("passages"))
    inside = F.exists("passages", lambda p: F.col("at").between(p.start, p.start + p.n_words - SHINGLE_WORDS))
    # One text for each surroundings, as the others are compared with it.
    places = met.where("id = first").groupBy("key", "around", "id", "low").agg(F.min("at").alias("at")).join(passages, ["id", "low"], "left")
    places = stored(_classed(places, found).select(
        "key", "id", "at", "class_id", (~F.coalesce(inside, F.lit(False)) & (F.col("id") > F.col("low"))).alias("open")), "passages/places")
    counts = (places.groupBy("key").agg(F.count("*").alias("n"), F.max("open").alias("any"), F.min("class_id").alias("a"), F.max("class_id").alias("b"))
              .where("any").where((F.col("n") <= _ALL_PAIRS) | (F.col("a") < F.col("b"))))
    return stored(places.join(counts.select("key", "n"), "key"), "passages/open")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.where("id <> u").select(F.greatest("id", "u").alias("id"), F.least("id", "u").alias("other")).distinct()


def _first_pairs(places: DataFrame) -> DataFrame:
    """All open pairs of windows with few surroundings; else each open text with the smallest id among them."""
    few, many = places.where(F.col("n") <= _ALL_PAIRS), places.where(F.col("n") > _ALL_PAIRS).where("open")
    few = few.where("open").join(few.select("key", F.col("id").alias("u")), "key").select("id", "u")
    lowest = many.groupBy("key").agg(F.min("id").alias("u"))
    return _ordered(few.union(many.join(lowest, "key").select("id", "u")))


def _groups(places: DataFrame, found: DataFrame) -> DataFrame:
    """Texts ``(id, windows)`` of the windows that still hold several classes, with the groups to compare them in.

    A window is one group, and a very large one is dealt into several, so that each text outside
    the window's largest class meets all others in one of them.
    """
    members = stored(_classed(places.groupBy("key", "id").agg(F.collect_set("at").alias("places")), found), "passages/members")
    sizes = members.groupBy("key", "class_id").agg(F.sum(F.size("places")).alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "class_id"))["class_id"].alias("home"), F.count("*").alias("k"),
        F.ceil(F.sum("n") / _GROUP_PLACES).alias("parts"), F.ceil((F.sum("n") - F.max("n")) / _GROUP_PLACES).alias("askers"))
    part, asker = F.pmod(F.xxhash64("id"), F.col("parts")), F.pmod(F.xxhash64("id", F.lit(1)), F.col("askers"))

    def group(part, asker, asked):
        return F.struct(F.xxhash64("key", part, asker).alias("lot"), asked.alias("asked"))

    asks = F.col("class_id") != F.col("home")
    listens = F.transform(F.sequence(F.lit(0).cast("long"), F.col("askers") - 1), lambda a: group(part, a, asks & (a == asker)))
    asking = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: group(p, asker, asks))
    return (members.join(sizes.where("k > 1"), "key")
            .withColumn("groups", F.when(asks, F.array_union(listens, asking)).otherwise(listens))
            .groupBy("id").agg(F.collect_list(F.struct("class_id", "places", "groups")).alias("windows")))


def _pairs_between_classes(places: DataFrame, found: DataFrame, docs: DataFrame, least: int, similarity: float) -> DataFrame:
    """Pairs that join the classes of a window's texts wherever two of them share a passage around it."""
    reach = 2 * (least + SHINGLE_WORDS - 1)

    def cut(batches):
        for batch in batches:
            for k, words in texts_of_batch(batch.column(2)):
                shingles, rows = shingle_hashes(words), []
                for window in batch.column(1)[k].as_py():
                    near = np.unique(np.add.outer(np.array(window["places"]), np.arange(-reach, _RUN_WORDS + reach)))
                    near = near[(near >= 0) & (near < len(shingles))]
                    # Zeros part stretches of the text that don't touch.
                    breaks = np.repeat(np.flatnonzero(np.diff(near) > 1) + 1, 2 * SHINGLE_WORDS + 1)
                    around = np.insert(shingles[near], breaks, 0).tobytes()
                    rows += [(g["lot"], window["class_id"], g["asked"], around) for g in window["groups"]]
                lots, labels, asked, around = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lots, pa.int64()), batch.column(0).take(pa.array([k] * len(rows))), pa.array(labels, pa.int64()),
                     pa.array(asked, pa.bool_()), pa.array(around, pa.binary())], ["lot", "id", "class_id", "asked", "around"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        texts = [np.frombuffer(around.as_buffer(), np.uint64) for around in table.column("around")]
        links = shared_links(*(table.column(c).to_numpy() for c in ("id", "class_id", "asked")), texts, least, similarity)
        return pa.table({"id": pa.array([a for a, _ in links], pa.int64()), "other": pa.array([b for _, b in links], pa.int64())})

    groups = stored(_groups(places, found), "passages/groups")
    return (groups.join(_texts(docs, groups), "id").select("id", "windows", "text")
            .mapInArrow(cut, "lot long, id long, class_id long, asked boolean, around binary")
            .groupBy("lot").applyInArrow(compare, "id long, other long").distinct())


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = PASSAGE_WORDS,
                      similarity: float = SIMILARITY) -> DataFrame:
    """Verified passages: ``(id, start, n_words, other_id, other_start, other_n_words)``, positions in words.

    A passage has at least ``words`` words, and the share of its shingles that the other
    text has too is at least ``similarity``.  Documents with the same passage are compared
    with the smallest id that has it, so a passage in many documents gives one row for each.
    """
    prepare(docs.sparkSession)
    least = words - SHINGLE_WORDS + 1
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    key, same = Window.partitionBy("key"), Window.partitionBy("key", "around")
    met = stored(_windows(docs, words, similarity)
                 .select("*", F.min("id").over(same).alias("first"), F.min("id").over(key).alias("low"), F.max("id").over(key).alias("high"))
                 .where("low < high").drop("high"), "passages/shared")
    pairs = stored(met.select("id", F.when(F.col("id") > F.col("first"), F.col("first")).otherwise(F.col("low")).alias("other"))
                   .where("id <> other").distinct(), "passages/pairs")
    found = _verified(pairs, docs, least, similarity)
    places = _left_open(met, found)
    more = stored(_first_pairs(places).join(pairs, ["id", "other"], "left_anti"), "passages/pairs")
    found = found.union(_verified(more, docs, least, similarity))
    last = stored(_pairs_between_classes(places.where(F.col("n") > _ALL_PAIRS), found, docs, least, similarity), "passages/pairs")
    return stored(found.union(_verified(last, docs, least, similarity)).distinct(), "passages/all")


def passage_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per input row: its id, class, links and repeated passages.

    ``class_id`` is the smallest id of the documents connected by shared passages,
    ``n_links`` the number of documents it is linked to, and ``passages`` lists
    word position, length and the linked document.  Null ids have a null class;
    texts shorter than a passage, empty and null texts are alone.  Repeated rows
    get equal results.  An empty table gives an empty result.
    """
    found = repeated_passages(docs, id_col, text_col, **options)
    both = found.select("id", "start", "n_words", "other_id").union(found.select("other_id", "other_start", "other_n_words", "id"))
    # A passage in many documents is linked to one of them, which lists its places without repeats.
    links = both.groupBy("id").agg(F.countDistinct("other_id").alias("n_links"))
    places = (both.groupBy("id", "start", "n_words").agg(F.min("other_id").alias("other_id")).groupBy("id")
              .agg(F.array_sort(F.collect_list(F.struct("start", "n_words", "other_id"))).alias("passages")))
    groups = classes(found.select(F.col("other_id").alias("a"), F.col("id").alias("b")))
    none = F.array().cast("array<struct<start:bigint,n_words:bigint,other_id:bigint>>")
    return (docs.select(F.col(id_col).cast("long").alias("id")).join(groups, "id", "left").join(links, "id", "left")
            .join(places, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("passages", none).alias("passages")))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which documents share passages of 50 words or more, and where."""
    return passage_classes(documents(spark, root))
