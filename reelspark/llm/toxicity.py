"""Score texts for toxicity with a learned lexicon that tolerates misspelling.

The lexicon holds word beginnings that labelled toxic texts use and others do
not.  It is kept as a trie, and every distinct word of a batch is run through the
Levenshtein automaton of all entries at once: the automaton's state (the band of
edit distances around the diagonal) is advanced along the trie's branches, and
words whose state can no longer accept leave the branch.  A hit counts in full
unless its context window shows a quotation.  A text's evidence is turned into a
probability by logistic regression.

Labels are read from a bounded sample of documents (``TRAINING_ROWS``); scores
are computed from every whole text.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.common import documents, prepare, text_slices
from reelspark.llm.tokens import text_buffer, word_spans, words_from_spans

TRAINING_ROWS = 16_000
MAX_ENTRIES = 400
_PREFIXES = range(3, 9)
_LETTERS = 12
#: Entries of at least this length may be matched with one edit.
_FUZZY_FROM = 5
_CONTEXT_BYTES = 48
_QUOTES = [(b'"', b'"'), ("“".encode(), "”".encode()), ("«".encode(), "»".encode()),
           ("„".encode(), "“".encode())]
#: Words that introduce a mention of a term rather than its use.
_MENTIONS = (b"word ", b"term ", b"insult ", b"called ", b"slur ", b"quote ", b"said ")
QUOTED_WEIGHT = 0.25


@dataclass
class Lexicon:
    """Entries, their trie, and the weight of a hit by entry and number of edits."""

    entries: list[str]
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0
    trie: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        for number, entry in enumerate(self.entries):
            node = self.trie
            for letter in entry:
                node = node.setdefault(ord(letter), {})
            node[-1] = number

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * evidence)))


def match_words(words: list[str], lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the entry that its beginning matches best (-1: none) and the number of edits, 0 or 1."""
    best = np.full(len(words), -1, dtype=np.int64)
    edits = np.full(len(words), 2, dtype=np.int8)
    if not words or not lexicon.entries:
        return best, edits
    letters = np.array(words, dtype=f"U{_LETTERS}").view(np.uint32).reshape(len(words), _LETTERS).astype(np.int32)
    # One column before and two after the word, so the band never leaves the table.
    letters = np.pad(letters, ((0, 0), (1, 2))).T.copy()

    def walk(node: dict, depth: int, rows: np.ndarray, low: np.ndarray, mid: np.ndarray, high: np.ndarray) -> None:
        # low, mid, high: edits between the entry so far and the word's first depth-1, depth, depth+1 letters.
        if (entry := node.get(-1)) is not None:
            cost = np.minimum(np.minimum(low, mid), high)
            allowed = cost <= (1 if depth >= _FUZZY_FROM else 0)
            hit, cost = rows[allowed], cost[allowed]
            better = cost < edits[hit]
            best[hit[better]], edits[hit[better]] = entry, cost[better]
        if depth + 1 > _LETTERS:
            return
        for letter, child in node.items():
            if letter < 0:
                continue
            here = letters[depth:depth + 3, rows]
            now_low = np.minimum(low + (here[0] != letter), mid + 1) if depth else mid + 1
            now_mid = np.minimum(np.minimum(mid + (here[1] != letter), high + 1), now_low + 1)
            now_high = np.minimum(high + (here[2] != letter), now_mid + 1)
            # Letters beyond the word's end don't exist.
            now_mid = np.where(here[1] == 0, 9, now_mid)
            now_high = np.where(here[2] == 0, 9, now_high)
            alive = np.minimum(np.minimum(now_low, now_mid), now_high) <= 1
            if alive.any():
                walk(child, depth + 1, rows[alive], now_low[alive], now_mid[alive], now_high[alive])

    n = len(words)
    walk(lexicon.trie, 0, np.arange(n), np.full(n, 9), np.zeros(n, int), np.where(letters[1] == 0, 9, 1))
    return best, edits


def context_weight(text: bytes, start: int, end: int) -> float:
    """Weight of a hit at ``start:end`` of its context window: less when the window quotes or mentions the term."""
    before, after = text[:start], text[end:]
    for opening, closing in _QUOTES:
        opened = before.count(opening) % 2 if opening == closing else before.rfind(opening) > before.rfind(closing)
        if opened and closing in after:
            return QUOTED_WEIGHT
    return QUOTED_WEIGHT if before.lower().endswith(_MENTIONS) else 1.0


def find_hits(texts: pa.Array, lexicon: Lexicon) -> list[tuple[int, int, int, float]]:
    """Every lexicon hit in a string column: row, entry, edits and context weight."""
    hits = []
    for first, part in text_slices(texts):
        data, offsets = text_buffer(part)
        if not len(data):
            continue
        starts, ends, rows, folded = word_spans(data, offsets)
        hashes = words_from_spans(starts, ends, folded)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        raw = data.tobytes()
        words = [raw[a:b].decode("utf-8", "replace").lower()
                 for a, b in zip(starts[example].tolist(), np.minimum(ends, starts + 4 * _LETTERS)[example].tolist(), strict=True)]
        entry, edits = match_words(words, lexicon)
        for word in np.flatnonzero(entry[which] >= 0):
            row = int(np.searchsorted(rows, word, side="right")) - 1
            low, high = max(offsets[row], starts[word] - _CONTEXT_BYTES), min(offsets[row + 1], ends[word] + _CONTEXT_BYTES)
            weight = context_weight(raw[low:high], starts[word] - low, ends[word] - low)
            k = which[word]
            hits.append((first + row, int(entry[k]), int(edits[k]), weight))
    return hits


def evidence_of(hits: list[tuple[int, int, int, float]], n: int, weights: np.ndarray) -> np.ndarray:
    """Evidence per text: each entry counts once, with its strongest hit."""
    strongest: dict[tuple[int, int], float] = {}
    for row, entry, edits, context in hits:
        value = float(weights[entry, edits]) * context
        if value > strongest.get((row, entry), 0.0):
            strongest[row, entry] = value
    out = np.zeros(n)
    for (row, _), value in strongest.items():
        out[row] += value
    return out


def choose_entries(counts: dict[str, tuple[int, int]], toxic: int, clean: int, limit: int = MAX_ENTRIES) -> list[str]:
    """Word beginnings that mark toxic texts, from the number of toxic and clean texts that hold each.

    An entry must beat chance clearly (log-likelihood ratio of 11 or more) and be
    at least 20 times as frequent among toxic texts.  Of a beginning and a longer
    one the longer stays if it covers nearly the same texts, else the shorter.
    """
    prior = toxic / max(1, toxic + clean)
    kept: dict[str, int] = {}
    for entry in sorted(counts, key=lambda e: (len(e), e)):
        a, b = counts[entry]
        share = a / (a + b)
        gain = a * np.log(share / prior) + (b * np.log((1 - share) / (1 - prior)) if b else 0)
        if gain < 11 or (a + 0.5) / (toxic + 1) < 20 * (b + 0.5) / (clean + 1):
            continue
        shorter = next((entry[:k] for k in range(len(entry) - 1, 2, -1) if entry[:k] in kept), None)
        if shorter is None or a >= 0.9 * kept[shorter]:
            kept.pop(shorter, None)
            kept[entry] = a
    return sorted(kept, key=lambda e: (-kept[e], e))[:limit]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a one-feature logistic regression (Newton, small ridge)."""
    features, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (y - p) - 0.05 * beta
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.05 * np.eye(2), gradient)
        beta += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit_lexicon(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> Lexicon:
    """Learn a lexicon from rows ``(id, text, toxic)``.

    At most about ``max_rows`` rows are used, chosen by a hash of the id so that
    reruns agree.  Without toxic rows the lexicon is empty and every text scores
    the share of toxic rows (0 when there are no rows).
    """
    n = labelled.count()
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(max(n, 1))) < max_rows) if n > max_rows else labelled

    def count(batches):
        totals = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data = text_buffer(pa.array([text], pa.string()))
                starts, ends, _, _ = word_spans(*data) if len(data[0]) else ([], [], None, None)
                raw = data[0].tobytes()
                words = {raw[a:b] for a, b in zip(starts, ends, strict=True)}
                words = {w[:40].decode("utf-8", "ignore").lower() for w in words}
                totals[toxic].update({w[:k] for w in words for k in _PREFIXES if k <= len(w)})
                totals[toxic][""] += 1
        for toxic, total in enumerate(totals):
            if total:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(total), pa.string()), pa.array([toxic] * len(total), pa.int32()),
                     pa.array(list(total.values()), pa.int64())], ["entry", "toxic", "n"])

    counts = (sample.select("text", F.col("toxic").cast("int")).mapInArrow(count, "entry string, toxic int, n long")
              .groupBy("entry").agg(F.sum(F.expr("if(toxic = 1, n, 0)")).alias("a"),
                                    F.sum(F.expr("if(toxic = 1, 0, n)")).alias("b"))
              .where("entry = '' or a >= 4 and a > b").collect())  # at most the beginnings in the bounded sample
    table = {r.entry: (r.a, r.b) for r in counts}
    toxic, clean = table.pop("", (0, 0))
    entries = choose_entries(table, toxic, clean)
    draft = Lexicon(entries, np.ones((len(entries), 2)))

    def look_up(batches):
        for batch in batches:
            hits = find_hits(batch.column(0), draft)
            found: list[list[int]] = [[] for _ in range(batch.num_rows)]
            for row, entry, edits, _ in hits:
                found[row].append(2 * entry + edits)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([sorted(set(f)) for f in found], pa.list_(pa.int32()))],
                                             ["toxic", "found"])

    rows = sample.select("text", F.col("toxic").cast("int")).mapInArrow(look_up, "toxic int, found array<int>").collect()
    seen = np.zeros((len(entries) * 2, 2))
    for row in rows:
        seen[row.found, row.toxic] += 1
    odds = np.log((seen[:, 1] + 0.5) / (toxic + 1)) - np.log((seen[:, 0] + 0.5) / (clean + 1))
    weights = np.where((odds > 2) & (seen[:, 1] + seen[:, 0] > 0), odds, 0).reshape(-1, 2)
    # Misspellings that the sample lacks count somewhat less than the entry itself.
    unseen = seen.sum(axis=1).reshape(-1, 2)[:, 1] == 0
    weights[unseen, 1] = 0.7 * weights[unseen, 0]
    x = np.array([sum(weights[f // 2, f % 2] for f in row.found) for row in rows], dtype=float)
    y = np.array([row.toxic for row in rows], dtype=float)
    if not len(y):
        return Lexicon([], np.zeros((0, 2)), 1.0, -30.0)
    slope, intercept = _logistic(x, y)
    return Lexicon(entries, weights, slope, intercept)


def toxicity_score(spark: SparkSession, lexicon: Lexicon) -> Callable[[Column], Column]:
    """A function from a text column to the probability that each text is toxic.

    Null and empty texts have no evidence and get the lowest score.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(lexicon)  # at most MAX_ENTRIES entries

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.string(), from_pandas=True)
        hits = find_hits(column, shared.value)
        return pd.Series(shared.value.score(evidence_of(hits, len(column), shared.value.weights)))

    return score


def held_out(doc_id: Column) -> Column:
    """Rows kept away from training: a fifth, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled texts ``(id, text, toxic)`` outside the held-out fifth; unlabelled and null labels are left out."""
    known = (labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    return docs.select(F.col("doc_id"), F.col("text")).join(known, "doc_id").select(
        F.col("doc_id").alias("id"), "text", "toxic")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels outside the held-out fifth."""
    docs = documents(spark, root)
    prepare(spark)
    lexicon = fit_lexicon(training_rows(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")))
    scored = docs.select("doc_id", toxicity_score(spark, lexicon)(F.col("text")).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
