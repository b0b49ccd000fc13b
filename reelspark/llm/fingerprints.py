"""SimHash fingerprints of texts, and search for fingerprints within a Hamming radius.

Every word of a text votes on each bit of the fingerprint with its own hash; its
vote weighs more the longer the word is, since short words are common to all
texts.  Texts that share most of their words get fingerprints that differ in few
bits.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.common import documents, prepare, stored

#: Fingerprints have 64 bits for each of these hash seeds.
_SEEDS = (1, 2)
BITS = 64 * len(_SEEDS)
RADIUS = 3
#: The bits are cut into this many blocks; fingerprints within the radius agree in all but ``RADIUS`` of them.
BLOCKS = 6
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Longest word length that still adds weight; words of up to two letters have weight 1.
_MOST_WEIGHT = 12
#: Documents in a range of ids whose texts are read together, about, and how many ranges there are at most.
_RANGE_ROWS = 2_000
_MOST_RANGES = 1 << 16
_STEP = 256


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """Fingerprint of each row: ``keys`` and the 64-bit columns ``f0``, ``f1``.

    ``keys`` must identify a row.  A text without words votes on no bit and has
    all bits 0.  Two bit counters share each summed number, 32 bits apart.
    """
    words = texts.select(*keys, F.explode_outer(F.regexp_extract_all(
        F.lower(F.coalesce(text_col, F.lit(""))), F.lit(_WORD), F.lit(0))).alias("word"))
    weight = F.when(F.col("word").isNull(), 0).otherwise(
        F.greatest(F.lit(1), F.least(F.length("word"), F.lit(_MOST_WEIGHT)) - 2)).cast("long")
    hashed = words.select(*keys, weight.alias("w"), *[F.xxhash64("word", F.lit(s)).alias(f"h{i}") for i, s in enumerate(_SEEDS)])
    votes = [F.sum(F.shiftrightunsigned(f"h{i}", k).bitwiseAND(F.lit(0x100000001)) * F.col("w")).alias(f"v{i}_{k}")
             for i in range(len(_SEEDS)) for k in range(32)]
    summed = hashed.groupBy(*keys).agg(F.sum("w").alias("total"), *votes)

    def bits(i: int) -> Column:
        out = F.lit(0).cast("long")
        for k in range(32):
            low, high = F.col(f"v{i}_{k}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"v{i}_{k}", 32)
            for count, place in ((low, k), (high, k + 32)):
                one = F.shiftleft(F.lit(1).cast("long"), place)
                out = out.bitwiseOR(F.when(count * 2 > F.col("total"), one).otherwise(F.lit(0).cast("long")))
        return out

    return summed.select(*keys, *[bits(i).alias(f"f{i}") for i in range(len(_SEEDS))])


def likeness(a: list[Column], b: list[Column]) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - sum(F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b, strict=True)) / F.lit(float(BITS))


def as_text(parts: list[Column]) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(p), 16, "0") for p in parts]))


def _blocks(parts: list[str]) -> list[Column]:
    """The bits of a fingerprint, cut into BLOCKS runs."""
    text = F.concat(*[F.lpad(F.bin(p), 64, "0") for p in parts])
    edges = [round(k * BITS / BLOCKS) for k in range(BLOCKS + 1)]
    return [F.conv(F.substring(text, a + 1, b - a), 2, 10).cast("long") for a, b in zip(edges, edges[1:])]


def count_neighbours(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each distinct fingerprint of ``queries``, the rows of ``prints`` within ``radius`` bits.

    Returns ``(f0, f1, n_near)``; a row of ``prints`` counts ``times`` times.

    One table per choice of ``BLOCKS - radius`` blocks holds all fingerprints by
    those blocks; two fingerprints within the radius meet in at least one table.
    Equal fingerprints are one row with a count, so groups of copies are cheap.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must lie in 0..{BLOCKS - 1}")
    own = [f"f{i}" for i in range(len(_SEEDS))]

    def tables(df: DataFrame) -> DataFrame:
        cut = df.withColumn("cut", F.array(*_blocks(own)))
        keys = [F.xxhash64(F.lit(n), *[F.col("cut")[b] for b in chosen])
                for n, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - radius))]
        return cut.select("*", F.explode(F.array(*keys)).alias("table_key")).drop("cut")

    asked = tables(queries.select(*own).distinct())
    held = tables(prints.groupBy(*own).agg(F.sum("times").alias("n"))).select(
        "table_key", "n", *[F.col(f).alias(f"p_{f}") for f in own])
    differing = sum(F.bit_count(F.col(f).bitwiseXOR(F.col(f"p_{f}"))) for f in own)
    return (asked.join(held, "table_key").where(differing <= radius)
            .select(*own, "n", *[f"p_{f}" for f in own]).distinct()
            .groupBy(*own).agg(F.sum("n").alias("n_near")))


def _same(a: str, b: str, *names: str) -> Column:
    out = F.lit(True)
    for name in names:
        out = out & F.col(f"{a}.{name}").eqNullSafe(F.col(f"{b}.{name}"))
    return out


def _edges_below(value: Column, edges: list[int]) -> Column:
    """How many of the ascending ``edges`` are lower than ``value``, looked up in two steps."""
    def constant(numbers: list[int]) -> Column:
        text = ",".join(map(str, numbers))
        return F.split(F.lit(text), ",").cast("array<bigint>") if numbers else F.array().cast("array<bigint>")

    def below(found: Column) -> Column:
        return F.size(F.filter(found, lambda e: e < value))

    block = F.greatest(below(constant(edges[::_STEP])) - 1, F.lit(0)) * _STEP
    return block + below(F.slice(constant(edges), block + 1, F.lit(_STEP)))


def with_next(docs: DataFrame) -> DataFrame:
    """From ``(id, text)``: every document with its key, text, edited text and the key of the next one.

    Documents follow each other by descending id, the first one after the last.
    An edited text has its last third replaced by the beginning of the next
    document.  Rows equal in id and text are one document, ``times`` counts them.

    Ids are cut into ranges of about equally many documents.  Texts move once, to
    their range, where each sees the next one; the last of a range gets the first
    document of the range that follows, which is looked up by its key.
    """
    docs = docs.select("id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("id", F.xxhash64("text").alias("h"), "text").withColumn("times", F.lit(1).cast("long"))
    keys = stored(docs.select("id", "h"), "fingerprints/keys")
    total = keys.count()
    repeated = stored(keys.groupBy("id", "h").agg(F.count("*").alias("copies")).where("copies > 1"), "fingerprints/repeated")
    if not repeated.isEmpty():
        docs = (docs.dropDuplicates(["id", "h"]).alias("d").join(repeated.alias("r"), _same("d", "r", "id", "h"), "left")
                .select("d.id", "d.h", "d.text", F.coalesce("copies", "times").alias("times")))
    ranges = max(1, min(total // _RANGE_ROWS, _MOST_RANGES))
    shares = [k / ranges for k in range(1, ranges)]
    edges = (keys.agg(F.percentile_approx("id", shares, 20 * ranges)).first()[0] if shares else None) or []
    # Ranges count upwards as ids fall; null ids come last.
    part = F.when(F.col("id").isNull(), ranges).otherwise(ranges - 1 - _edges_below(F.col("id"), sorted(set(edges))))
    place = F.struct(F.col("id").isNull().alias("last"), (-F.col("id")).alias("down"), "h")

    firsts = keys.groupBy(part.alias("part")).agg(F.min(F.struct(place.alias("place"), "id", "h")).alias("first"))
    everything, by_part = Window.orderBy("part"), F.col("first")  # one row per range
    heads = firsts.select("part", F.coalesce(F.lead(by_part).over(everything), F.first(by_part).over(
        everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("first"))
    heads = heads.select("part", "first.id", "first.h")
    heads = (docs.alias("d").join(F.broadcast(heads).alias("h"), _same("d", "h", "id", "h"))
             .select("h.part", F.struct("d.id", "d.h", "d.text").alias("head")))

    order = Window.partitionBy("part").orderBy("place")
    rows = docs.withColumns({"part": part, "place": place})
    rows = rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in ("id", "h", "text")}).join(heads, "part", "left")
    within = F.when(F.col("next_h").isNotNull(), F.struct(*[F.col(f"next_{c}").alias(c) for c in ("id", "h", "text")]))
    rows = rows.withColumn("following", F.coalesce(within, "head")).drop("next_id", "next_h", "next_text")
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    return rows.select("id", "h", "times", "n_chars", F.col("following.id").alias("next_id"), F.col("following.h").alias("next_h"), "text",
                       F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut),
                                F.substring("following.text", F.lit(1), cut)).alias("edited"))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and its edited text, and how alike they and their neighbours are.

    Null texts count as empty; empty texts have the fingerprint of all zeros.
    Rows with a null id come last in the order.  Repeated rows get equal results,
    one each.  An empty table gives an empty result.  ``n_near`` is the number of
    documents (itself included) within three bits, for ids divisible by 20.
    """
    prepare(docs.sparkSession)
    rows = with_next(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    rows = rows.select("*", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    keys = ["id", "h", "times", "n_chars", "next_id", "next_h", "edited_sha256"]
    both = rows.select(*keys, F.posexplode(F.array("text", "edited")).alias("which", "text"))
    keys.append("which")
    prints = stored(fingerprints(both, keys), "fingerprints/prints")
    own = [f"f{i}" for i in range(len(_SEEDS))]
    texts = prints.where("which = 0")
    edited = prints.where("which = 1").select("id", "h", *[F.col(f).alias(f"e_{f}") for f in own])
    following = texts.select(F.col("id").alias("next_id"), F.col("h").alias("next_h"),
                             *[F.col(f).alias(f"n_{f}") for f in own])
    near = count_neighbours(texts.where("id % 20 = 0"), texts)
    mine = [F.col(f"t.{f}") for f in own]
    return (texts.alias("t").join(edited.alias("e"), _same("t", "e", "id", "h"))
            .join(following.alias("n"), _same("t", "n", "next_id", "next_h"))
            .join(near.alias("c"), _same("t", "c", *own), "left")
            .select(F.col("t.id").alias(id_col), "t.n_chars", "t.edited_sha256", as_text(mine).alias("fingerprint"),
                    as_text([F.col(f"e_{f}") for f in own]).alias("edited_fingerprint"),
                    likeness(mine, [F.col(f"e_{f}") for f in own]).alias("near_edited"),
                    likeness(mine, [F.col(f"n_{f}") for f in own]).alias("near_next"),
                    F.when(F.col("t.id") % 20 == 0, F.col("n_near")).alias("n_near"),
                    F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy_number")).drop("copy_number"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document, of its edited text, and their likeness."""
    return fingerprint_documents(documents(spark, root))
