"""Score documents by masked pseudo-likelihood.

A small network sees two words on either side of a masked word and predicts it.
The sum of the log-probabilities of all words of a text, each masked in turn, is
the text's score.  Words are hashed into ``CODES`` codes of two digits, and the
network predicts the first digit and then the second, so a prediction is a full
distribution at the cost of two small ones.  A word's probability is that of its
code times the word's share of all words with this code.  Shares come from a table
of the counts of all words, which grows with the texts and stays distributed.

Training masks every word of all documents once.  The words of a text are dealt over
the rounds in turn.  In every round each task trains on its own documents, starting
from the shared parameters, and the results are averaged by the number of words seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.common import documents, prepare, stored, sum_tables, table_rows, text_slices
from reelspark.llm.tokens import word_hashes

DIGITS = 64
CODES = DIGITS * DIGITS
WIDTH = 16
OFFSETS = (-2, -1, 1, 2)
ROUNDS = 2
_BATCH = 4096
_SCORED_AT_ONCE = 512
#: Words that make up at least one in so many of all words are looked up in each task, the others by a join.
_FREQUENT = 1 << 17
#: Count of a word that no text had when the words were counted; all such words of a code share it.
_UNSEEN = 0.5
_RATE = 0.05
#: Parameters are averaged as fixed-point numbers, so the order of tasks doesn't matter.
_POINT = 1 << 16
#: So are the logarithms of word counts when they are summed.
_LOG_POINT = 1 << 32

#: Context embeddings, first-digit layer, embedding of the first digit, second-digit layer.
_SHAPES = [(len(OFFSETS), CODES + 1, WIDTH), (WIDTH, DIGITS), (DIGITS, WIDTH), (WIDTH, DIGITS)]
_SIZES = [int(np.prod(s)) for s in _SHAPES]
_ONES = np.ones(DIGITS, dtype=np.float32)


class Network:
    """Parameters in one vector, on top of the corpus frequencies of the codes.

    ``counts`` gives every prediction its starting point: the frequency of each
    first digit, and of each second digit after it.  The network learns how the
    words around change them.  ``words`` is the table ``(word, n)`` behind the counts.
    """

    def __init__(self, counts: np.ndarray, flat: np.ndarray | None = None, words: DataFrame | None = None) -> None:
        self.counts, self.words = counts, words
        if flat is None:
            flat = np.random.default_rng(5).normal(0, 0.05, sum(_SIZES))
        self.flat = flat.astype(np.float32)
        parts = np.split(self.flat, np.cumsum(_SIZES)[:-1])
        self.context, self.w1, self.first, self.w2 = (p.reshape(s) for p, s in zip(parts, _SHAPES, strict=True))
        table = (counts + _UNSEEN).reshape(DIGITS, DIGITS)
        self.base1 = np.log(table.sum(axis=1) / table.sum()).astype(np.float32)
        self.base2 = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)

    def hidden(self, around: np.ndarray) -> np.ndarray:
        return np.tanh(sum(self.context[k].take(around[k], axis=0) for k in range(len(OFFSETS))))

    def log_probability(self, codes: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Log-probability of each word's code given the codes around it."""
        hidden, rows = self.hidden(around), np.arange(len(codes))
        one, two = codes // DIGITS, codes % DIGITS
        a = hidden @ self.w1 + self.base1
        b = (hidden + self.first.take(one, axis=0)) @ self.w2 + self.base2.take(one, axis=0)
        return a[rows, one] + b[rows, two] - np.log((np.exp(a) @ _ONES) * (np.exp(b) @ _ONES))

    def train(self, codes: np.ndarray, around: np.ndarray, squares: np.ndarray) -> None:
        """One Adagrad step on a batch of masked words."""
        hidden, rows = self.hidden(around), np.arange(len(codes))
        one, two = codes // DIGITS, codes % DIGITS
        a = np.exp(hidden @ self.w1 + self.base1)
        a /= (a @ _ONES)[:, None]
        middle = hidden + self.first.take(one, axis=0)
        b = np.exp(middle @ self.w2 + self.base2.take(one, axis=0))
        b /= (b @ _ONES)[:, None]
        a[rows, one] -= 1
        b[rows, two] -= 1
        back = b @ self.w2.T
        inner = (a @ self.w1.T + back) * (1 - hidden * hidden)
        first = np.stack([np.bincount(one, back[:, d], DIGITS) for d in range(WIDTH)], axis=1)
        context = [np.stack([np.bincount(c, inner[:, d], CODES + 1) for d in range(WIDTH)], axis=1) for c in around]
        gradient = np.concatenate([g.ravel() for g in (*context, hidden.T @ a, first, middle.T @ b)]).astype(np.float32)
        squares += gradient * gradient
        gradient /= np.sqrt(squares)
        gradient *= _RATE
        self.flat -= gradient


def coded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words of a column, the codes around each, and the word offset of each row."""
    return coded_words(*word_hashes(texts))


def coded_words(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same from the hashes of the words."""
    codes = (words % np.uint64(CODES)).astype(np.int64)
    # Texts are set apart by enough padding that no window reaches another text.
    reach = max(OFFSETS)
    at = np.arange(len(codes)) + np.repeat(np.arange(len(rows) - 1), np.diff(rows)) * reach + reach
    line = np.full((at[-1] if len(at) else 0) + reach + 1, CODES, dtype=np.int64)
    line[at] = codes
    return codes, np.stack([line[at + o] for o in OFFSETS]), rows


def masked_in(number: int, rounds: int, rows: np.ndarray) -> np.ndarray:
    """Positions of the words that a round masks; ``rows`` holds the first word of each text."""
    place = np.arange(rows[-1]) - np.repeat(rows[:-1], np.diff(rows))
    return np.flatnonzero(place % rounds == number)


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: how often each word occurs in all texts, words given by their hashes."""
    def count(batches):
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                words, n = np.unique(word_hashes(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return stored(counted, "likelihood/words")


def fit_network(docs: DataFrame, text_col: str = "text", rounds: int = ROUNDS) -> Network:
    """Train on all texts; only parameters and code counts, of fixed size, reach the driver."""
    spark = docs.sparkSession
    prepare(spark)
    words = word_counts(docs, text_col)
    counts = np.zeros(CODES, dtype=np.int64)
    for code, n in words.groupBy(F.col("word").bitwiseAND(CODES - 1)).agg(F.sum("n")).collect():
        counts[code] = n
    network = Network(counts)
    for number in range(rounds):
        shared = spark.sparkContext.broadcast((counts, network.flat))

        def learn(batches, shared=shared, number=number):
            local, squares, seen = Network(*shared.value), np.full(sum(_SIZES), 1.0, dtype=np.float32), 0
            for batch in batches:
                for _, part in text_slices(batch.column(0)):
                    codes, around, rows = coded(part)
                    chosen = masked_in(number, rounds, rows)
                    for k in range(0, len(chosen), _BATCH):
                        at = chosen[k:k + _BATCH]
                        local.train(codes[at], around[:, at], squares)
                    seen += len(chosen)
            if seen:
                weighted = np.append(np.rint(local.flat.astype(np.float64) * _POINT) * seen, seen)
                yield table_rows(weighted.astype(np.int64))

        total = sum_tables(docs.select(text_col), learn, sum(_SIZES) + 1)
        if not total[-1]:
            break
        network = Network(counts, total[:-1] / (float(total[-1]) * _POINT))
    return Network(counts, network.flat, words)


def pseudo_likelihood(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: id, words, summed log-probability, and its mean per word.

    Null texts and texts without words have a sum of 0 and a null mean.  Null ids
    and repeated rows are kept.  An empty table gives an empty result.
    """
    frequent = network.words.where(F.col("n") * _FREQUENT >= int(network.counts.sum())).orderBy("word").toArrow()
    known, times = (frequent.column(k).to_numpy() for k in ("word", "n"))
    shared = docs.sparkSession.sparkContext.broadcast((network.counts, network.flat, known, np.log(times)))

    def score(batches):
        counts, flat, known, log_times = shared.value
        local, log_counts = Network(counts, flat), np.log(counts + _UNSEEN)
        for batch in batches:
            sums, sizes, others = np.zeros(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64), []
            other_sizes = np.zeros(batch.num_rows + 1, dtype=np.int32)
            for first, part in text_slices(batch.column(2)):
                words, rows = word_hashes(part)
                codes, around, _ = coded_words(words, rows)
                words = words.view(np.int64)
                values = -log_counts[codes]
                for k in range(0, len(codes), _SCORED_AT_ONCE):
                    values[k:k + _SCORED_AT_ONCE] += local.log_probability(codes[k:k + _SCORED_AT_ONCE], around[:, k:k + _SCORED_AT_ONCE])
                at = np.searchsorted(known, words)
                found = np.append(known, 0)[at] == words
                found &= at < len(known)
                values[found] += log_times[at[found]]
                others.append(words[~found])
                running = np.append(0.0, np.cumsum(values))
                sums[first:first + len(part)] = running[rows[1:]] - running[rows[:-1]]
                sizes[first:first + len(part)] = np.diff(rows)
                other_sizes[first + 1:first + len(part) + 1] = np.diff(np.append(0, np.cumsum(~found))[rows])
            others = pa.ListArray.from_arrays(pa.array(np.cumsum(other_sizes, dtype=np.int32)),
                                              pa.array(np.concatenate([np.zeros(0, np.int64), *others])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes), pa.array(sums), others],
                                             ["row", "id", "n_words", "part", "others"])

    kind = docs.schema[id_col].dataType.simpleString()
    # Stored, so that row numbers stay the same for both uses.
    scored = stored(docs.select(F.monotonically_increasing_id(), id_col, text_col).mapInArrow(
        score, f"row long, id {kind}, n_words long, part double, others array<long>"), "likelihood/scored")
    log_times = F.round(F.log(F.coalesce(F.col("n").cast("double"), F.lit(_UNSEEN))) * _LOG_POINT).cast("long")
    others = (scored.select("row", F.explode("others").alias("word")).join(network.words, "word", "left")
              .groupBy("row").agg((F.sum(log_times) / _LOG_POINT).alias("rest")))
    total = F.col("part") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("others").join(others, "row", "left").select(
        F.col("id").alias(id_col), "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_probability"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    prepare(spark)
    docs = documents(spark, root)
    return pseudo_likelihood(docs, fit_network(docs))
