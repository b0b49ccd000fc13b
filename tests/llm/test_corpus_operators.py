"""Corpus operators on small made-up rows, against brute force, and on odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelspark.llm import decontaminate, fingerprints, likelihood, main_text, mixing, near_dedup, passages, preferences, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, size string, id string"


def words(seed: int, n: int) -> list[str]:
    """Made-up words; no seed shares a run of words with another."""
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(draw.randint(2, 9))) for _ in range(n)]


PASSAGE = " ".join(words(1000, 70))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Ids 0-9 differ; 10 copies 0, 11 nearly copies 1, 12 and 13 share a passage; the rest is odd."""
    texts = [" ".join(words(k, 120)).capitalize() + "." for k in range(10)]
    near = texts[1].split()
    near[60] = "changed"
    out = [*texts, texts[0], " ".join(near), " ".join(words(50, 40)) + f" {PASSAGE}", f"{PASSAGE} " + " ".join(words(51, 40)),
           None, "", " \n\t ", "### !!!", "Été é", " ".join(words(60, 30_000))]
    made = [(k, t, None if k == 3 else "en", None if k % 5 == 4 else f"s{k % 3}", len(t or ""), 1, "x", "y") for k, t in enumerate(out)]
    return [*made, made[5]]  # one repeated row


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, empty, rows):
    got = near_dedup.near_duplicate_classes(docs).toPandas()
    assert len(got) == len(rows)
    expected = {k: k for k in range(20)} | {10: 0, 11: 1}
    assert dict(zip(got.doc_id, got.class_id)) == expected
    kept = near_dedup.one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [k for k in range(20) if k not in (10, 11)]
    assert near_dedup.near_duplicate_classes(empty).count() == 0


def test_large_mixed_buckets_lose_no_link(spark):
    """Texts that share a passage fall into common buckets; similar ones among them must meet there."""
    draw, shared, rows = random.Random(3), words(900, 60), []
    for k in range(120):
        own = shared + words(1000 + k, 40)
        rows.append((k, " ".join(own)))
        for copy in range(k % 3):
            own[draw.randrange(62, 98)] = f"edit{copy}"
            rows.append((1000 * (copy + 1) + k, " ".join(own)))
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.near_duplicate_classes(docs).toPandas().set_index("doc_id").class_id

    texts = [text for _, text in near_dedup.texts_of_batch(pa.array([text for _, text in rows]))]
    counts = np.zeros(near_dedup.FREQUENCY_CELLS)
    for text in texts:
        np.add.at(counts, (np.unique(near_dedup.shingle_hashes(text)) % np.uint64(len(counts))).astype(np.int64), 1)
    table = near_dedup.shingle_weights(counts, len(rows))
    sets = [near_dedup.weighted_set(text, table) for text in texts]
    keys = [set(near_dedup.band_keys(near_dedup.samples(*s, near_dedup.BANDS * near_dedup.BAND_ROWS),
                                     near_dedup.BANDS, near_dedup.BAND_ROWS).tolist()) for s in sets]
    parent = {doc: doc for doc, _ in rows}

    def top(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    assert max(Counter(key for found in keys for key in found).values()) > 20
    for i in range(len(rows)):
        for j in range(i):
            if keys[i] & keys[j] and near_dedup.similarity(sets[i], sets[j]) >= 0.8:
                low, high = sorted((top(rows[i][0]), top(rows[j][0])))
                parent[high] = low
    assert {doc: top(doc) for doc, _ in rows} == got.to_dict()


def test_near_misses_add_few_pairs_and_large_buckets_are_split(spark, monkeypatch):
    """Edited copies just below the threshold meet in groups, not pair by pair, also where a bucket needs several groups."""
    draw, shared, rows = random.Random(5), words(950, 100), []
    for k in range(200):
        text = list(shared)
        for at in draw.sample(range(100), 2 if k % 4 else 1):
            text[at] = f"edit{k}"
        rows.append((k, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    verified, compared = near_dedup._verified, []
    monkeypatch.setattr(near_dedup, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    whole = near_dedup.near_duplicate_classes(docs).toPandas().set_index("doc_id").class_id.to_dict()
    assert 1 < len(set(whole.values())) < 200
    assert sum(compared) < 8 * len(rows)
    monkeypatch.setattr(near_dedup, "_GROUP_TEXTS", 30)
    assert near_dedup.near_duplicate_classes(docs).toPandas().set_index("doc_id").class_id.to_dict() == whole


def test_samples_agree_as_often_as_weighted_sets():
    shingles = near_dedup.mix(np.arange(1, 1501, dtype=np.uint64))
    weights = np.linspace(0.5, 2, 1500).astype(np.float32)
    a, b = (shingles[:1200], weights[:1200]), (shingles[300:], weights[300:])
    agree = (near_dedup.samples(*a, 3000) == near_dedup.samples(*b, 3000)).mean()
    assert agree == pytest.approx(near_dedup.similarity(a, b), abs=0.04)


def test_repeated_passages(docs, empty):
    got = passages.passage_classes(docs).toPandas().drop_duplicates("doc_id").set_index("doc_id")
    assert got.class_id[13] == 12 and got.class_id[12] == 12
    (found,) = got.passages[13]
    assert found["other_id"] == 12 and found["start"] == 0 and found["n_words"] == 70
    assert (got.n_links[[2, 3, 4, 5, 14, 15, 16, 17, 18, 19]] == 0).all()
    assert passages.passage_classes(empty).count() == 0


def test_excerpts_in_smaller_ids_hide_no_passage(spark):
    """Ids 0-3 of each group hold under 50 words of a passage that ids 4 and 5 share."""
    made = []
    for group in range(12):
        passage = words(3000 + group, 60)
        for k, part in enumerate([passage[:45], passage[15:], passage[:45], passage[15:], passage, passage]):
            own = words(4000 + 10 * group + k, 80)
            made.append((10 * group + k, " ".join(own[:40] + part + own[40:])))
    got = passages.passage_classes(spark.createDataFrame(made, "doc_id long, text string")).toPandas().set_index("doc_id")
    assert {k: got.class_id[k] for k, _ in made} == {k: k - (k % 10 == 5) for k, _ in made}


def test_edited_passages_meet_without_the_smallest_id(spark):
    """Ids 0-3 of each group hold excerpts of under 50 words of a passage; 4 and 5 share it whole, with one word changed."""
    made = []
    for group in range(12):
        passage = words(5000 + group, 60)
        edited = [*passage[:30], f"changed{group}", *passage[31:]]
        for k, part in enumerate([passage[:28], passage[32:], passage[:28], passage[32:], passage, edited]):
            own = words(6000 + 10 * group + k, 80)
            made.append((10 * group + k, " ".join(own[:40] + part + own[40:])))
    got = passages.passage_classes(spark.createDataFrame(made, "doc_id long, text string")).toPandas().set_index("doc_id")
    assert {k: got.class_id[k] for k, _ in made} == {k: k - (k % 10 == 5) for k, _ in made}


def test_passages_around_a_common_phrase(spark):
    """Made-up texts with one phrase of 30 words; only pairs that also have the words around it in common share a passage."""
    phrase, made = words(7000, 30), []
    for k in range(24):
        before, after = words(7100 + k // 2, 14), words(7200 + k // 2, 14)
        if k % 2:
            before[5] = f"changed{k}"
        made.append((k, " ".join(words(7300 + k, 60) + (before if k < 12 else words(7400 + k, 14)) + phrase + after + words(7500 + k, 60))))
    got = passages.passage_classes(spark.createDataFrame(made, "doc_id long, text string")).toPandas().set_index("doc_id")
    assert {k: got.class_id[k] for k, _ in made} == {k: k - k % 2 if k < 12 else k for k, _ in made}


def passage_classes_by_pairs(texts: dict[int, np.ndarray], least: int = 46) -> dict[int, int]:
    """The smallest id of each text's class when all pairs are compared."""
    top = {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if b < a and top[a] != top[b] and passages.common_stretches(
                    np.flatnonzero(np.isin(texts[a], texts[b])), 0, len(texts[a]) - 1, least, 0.8):
                low, high = sorted((top[a], top[b]))
                top = {k: low if v == high else v for k, v in top.items()}
    return top


def test_many_barely_different_passages_add_few_pairs(spark, monkeypatch):
    """Made-up edits leave most pairs of a passage just below the threshold; classes are those of all pairs."""
    draw, passage, made = random.Random(11), words(8000, 60), []
    for k in range(150):
        part = list(passage)
        for at in draw.sample(range(60), 2 + k % 3):
            part[at] = f"edit{k}x{at}"
        made.append((k, " ".join(words(8100 + k, 30) + part + words(8300 + k, 30))))
    verified, compared = passages._verified, []
    monkeypatch.setattr(passages, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    monkeypatch.setattr(passages, "_GROUP_PLACES", 60)
    docs = spark.createDataFrame(made, "doc_id long, text string")
    got = passages.passage_classes(docs).toPandas().set_index("doc_id").class_id.to_dict()
    cut = passages.texts_of_batch(pa.array([text for _, text in made]))
    expected = passage_classes_by_pairs({k: passages.shingle_hashes(text) for k, text in cut})
    assert len(set(expected.values())) > 10 and got == expected
    assert len(compared) == 3 and sum(compared) < 10 * len(made)


def test_links_of_a_group_join_the_classes_of_all_pairs():
    draw = np.random.default_rng(5)
    for _ in range(30):
        whole = draw.integers(1, 2 ** 63, 90).astype(np.uint64)
        whole[40:44] = whole[10]
        texts = {}
        for k in draw.permutation(25).tolist():
            text = whole[draw.integers(0, 40):draw.integers(50, 90)].copy()
            spoiled = draw.random(len(text)) < draw.choice([0, 0.1, 0.2])
            text[spoiled] = draw.integers(1, 2 ** 63, spoiled.sum()).astype(np.uint64)
            texts[k] = text
        ids = np.arange(25)
        links = passages.shared_links(ids, ids, ids != 3, [texts[k] for k in ids], 20, 0.8)
        top = {k: k for k in texts}
        for a, b in links:
            low, high = sorted((top[a], top[b]))
            assert a > b and low < high
            top = {k: low if v == high else v for k, v in top.items()}
        assert top == passage_classes_by_pairs(texts, 20)


def test_contamination_equals_brute_force(spark, docs, empty, rows):
    items = [(1, " ".join(words(2, 120)[20:35])), (2, " ".join(words(2, 120)[30:42]).upper()), (3, "été É"), (4, None), (5, ""),
             (1, " ".join(words(2, 120)[20:35])), (6, "Été é")]
    got = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = []
    for k, text, *_ in rows:
        have, hit, found = split(text), set(), set()
        for item, phrase in items:
            want = split(phrase)
            w = min(10, len(want))
            for s in range(len(want) - w + 1 if w else 0):
                for at in range(len(have) - w + 1):
                    if have[at:at + w] == want[s:s + w]:
                        hit.update(range(at, at + w))
                        found.add(str(item))
        expected.append((k, len(have), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    assert sorted(tuple(r)[:6] for r in got) == sorted(expected)
    assert decontaminate.contamination(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_proximity_finds_terms_in_any_order(spark):
    items = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x delta alpha y beta gamma"), (2, "alpha " + "z " * 40 + "beta gamma delta")], "doc_id long, text string")
    phrases, _ = decontaminate.phrases_of(items)
    assert [r.id for r in decontaminate.proximity_matches(phrases, decontaminate.positional_index(docs)).collect()] == [1]


def test_mix_meets_targets(docs, empty, rows):
    got = mixing.balanced_mix(docs).toPandas()
    assert len(got) == len(rows) and (got.taken <= 2 * got["size"]).all()
    for _, part in got.groupby(got.source.fillna("~")):
        assert part["size"].sum() == part.source_size.iloc[0]
        assert part.taken.sum() == pytest.approx(part.target.iloc[0], abs=30_000 if part["size"].max() > 1000 else 5)
    assert got.groupby(got.source.fillna("~")).target.first().sum() == pytest.approx(1.5 * got["size"].sum())
    assert mixing.apply_mix(docs).columns == docs.columns
    assert mixing.balanced_mix(empty).count() == 0


def test_shards_are_balanced(spark, docs, empty, rows):
    got = sharding.shard_documents(docs).toPandas()
    assert sorted(got.doc_id) == sorted(r[0] for r in rows)
    text = {r[0]: r[1] for r in rows}
    assert all(c == zlib.crc32((text[k] or "").encode()) and s == len((text[k] or "").encode()) + 1
               for k, c, s in zip(got.doc_id, got.text_crc32, got["size"]))
    assert got.shard[got.doc_id == 0].tolist() == got.shard[got.doc_id == 10].tolist()
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("repeat(cast(id as string), cast(id % 97 as int))").alias("text"))
    sizes = sharding.shard_documents(many).groupBy("shard").agg(F.sum("size").alias("s"), F.count("*").alias("n")).toPandas()
    assert sizes.s.max() < 1.01 * sizes.s.min() and sizes.n.max() < 1.05 * sizes.n.min()
    assert sharding.shard_documents(empty).count() == 0


def test_fingerprints(docs, empty, rows):
    got = fingerprints.fingerprint_documents(docs).toPandas()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got.itertuples():
        text, following = texts[r.doc_id], texts[(r.doc_id - 1) % 20]
        cut = len(text) // 3
        assert r.edited_sha256 == hashlib.sha256((text[:len(text) - cut] + following[:cut]).encode()).hexdigest()
    one = got.drop_duplicates("doc_id").set_index("doc_id")
    assert one.fingerprint[0] == one.fingerprint[10] and one.fingerprint[14] == "0" * 32
    assert (one.near_edited[range(10)] > one.near_next[range(10)]).all()
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_toxicity_learns_terms_and_quotation(spark):
    # "blarg" and "snorf" are made-up insults of this test.
    made = [(k, " ".join(words(k, 30)) + (" you Blarg snorf" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(200)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(made, "id long, text string, toxic int"))
    score = toxicity.toxicity_score(spark, lexicon)
    tried = ["what a blarg and snorf", "what a blrag", "a blaarg, snorff", 'they wrote "blarg" here', " ".join(words(900, 50)), "", None]
    got = [r.s for r in spark.createDataFrame(list(enumerate(tried)), "i int, t string").select(score("t").alias("s")).collect()]
    assert got[0] > 0.5 and got[2] > 0.5 and got[3] < got[0] and max(got[4:]) < 0.5
    assert got[5] == got[6]
    assert toxicity.fit_lexicon(spark.createDataFrame([], "id long, text string, toxic int")).entries == []


def test_likelihood_prefers_word_order(spark, docs, empty, rows):
    order = words(70, 40)
    texts = [(k, " ".join((order * 8)[k % 40:k % 40 + 200])) for k in range(300)]
    network = likelihood.fit_network(spark.createDataFrame(texts, "doc_id long, text string").repartition(2), rounds=3)
    straight, mixed = " ".join(order * 3), " ".join(random.Random(3).sample(order * 3, 120))
    score = lambda t: network.log_probability(*likelihood.coded(pa.array([t]))[:2]).mean()
    assert score(straight) > score(mixed)
    got = likelihood.pseudo_likelihood(docs, network).toPandas()
    assert len(got) == len(rows) and got.log_likelihood[got.n_words == 0].eq(0).all()
    assert likelihood.pseudo_likelihood(empty, likelihood.fit_network(empty)).count() == 0


def test_likelihood_masks_every_word_once(spark, monkeypatch):
    masked, add_up = [], likelihood.sum_tables

    def noted(*args):
        masked.append(int((total := add_up(*args))[-1]))
        return total

    monkeypatch.setattr(likelihood, "sum_tables", noted)
    texts = [(k, " ".join(words(k, 1 + 37 * k))) for k in range(12)]
    likelihood.fit_network(spark.createDataFrame(texts, "doc_id long, text string").repartition(3))
    assert sum(masked) == sum(len(text.split()) for _, text in texts)
    rows = np.array([0, 5, 5, 6, 17])
    assert sorted(np.concatenate([likelihood.masked_in(k, 3, rows) for k in range(3)])) == list(range(17))


def test_likelihood_tells_words_of_one_code_apart(spark):
    """A rare word is less likely than a frequent one with the same code, and all words of a code share its probability."""
    pool = [w for k in range(40) for w in words(2000 + k, 400) if len(w) > 4]
    codes = likelihood.coded(pa.array([" ".join(pool)]))[0]
    code = Counter(codes.tolist()).most_common(1)[0][0]
    often, seldom = [w for w, c in zip(pool, codes, strict=True) if c == code][:2]
    texts = [(0, f"{often} " * 99 + seldom), (1, " ".join(pool[:300])), (2, often), (3, seldom), (2, often), (None, seldom)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    network = likelihood.fit_network(docs)
    assert network.words.count() == len(set(pool[:300]) | {often, seldom})
    got = likelihood.pseudo_likelihood(docs, network).toPandas()
    assert len(got) == len(texts)
    one = got.drop_duplicates("doc_id").set_index("doc_id").log_likelihood
    times = Counter(" ".join(text for _, text in texts).split())
    assert one[2] - one[3] == pytest.approx(np.log(times[often] / times[seldom]), abs=1e-4)


def test_main_text(spark):
    def page(body: str) -> str:
        return f"<html><head><title>t</title></head><body><ul class='menu'><li>Home<li>News</ul>{body}<div id=footer>End</div></body></html>"

    made = [(k, "http://A.example/x", page(f"<div class=content><h1>Title {k}</h1><p>One &amp; <b>t</b>wo\n {k}<p>More<div class=comments>Bad</div></div>"))
            for k in range(8)]
    made += [(8, None, None), (9, "http://a.example/", ""), (10, "nothing", "<p>plain <p>text"), (11, "http://a.example", "<div>" * 3000), made[0]]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    got = main_text.extract_main_text(pages, main_text.host_wrappers(pages)).toPandas()
    text = dict(zip(got.page_id, got.text))
    assert len(got) == len(made) and text[3].startswith("Title 3 One & two 3") and "Bad" not in text[3] and "Home" not in text[3]
    assert text[8] == text[9] == text[11] == "" and text[10] == "plain text"


def test_main_text_keeps_copies_and_constant_headings(spark):
    """Made-up hosts: one with copies of a page only, one whose articles share a heading, one with nearly equal texts."""
    page = "<body><div class=menu>Home</div><article><h1>{}</h1><p>{}</p></article></body>"
    made = [(k, "http://copies.example", page.format("Title", "The only story")) for k in range(7)]
    made += [(10 + k, "http://daily.example", page.format("Daily news", f"Story {k}")) for k in range(7)]
    made += [(20 + k, "http://parts.example", f"<body><p>Part {k} of the story</p><div>Always here</div></body>") for k in range(7)]
    pages = spark.createDataFrame(made, "page_id long, url string, html string").repartition(3)
    got = main_text.extract_main_text(pages, main_text.host_wrappers(pages)).toPandas()
    text = dict(zip(got.page_id, got.text))
    assert {k: text[k] for k in range(7)} == dict.fromkeys(range(7), "Title The only story")
    assert [text[10 + k] for k in range(7)] == [f"Daily news Story {k}" for k in range(7)]
    assert [text[20 + k] for k in range(7)] == [f"Part {k} of the story" for k in range(7)]


def test_main_text_reads_every_layout_of_a_host(spark):
    """Made-up pages of two layouts, on one host and without a url."""
    layouts = ["<body><article><p>{}</p></article></body>", "<body><div class=menu>Home</div><div class=content><p>{}</p></div></body>"]
    made = [(100 * host + k, url, layouts[k % 10 == 0].format(f"Story {k} " * 20))
            for host, url in enumerate(["http://mixed.example/a", None]) for k in range(30)]
    pages = spark.createDataFrame(made, "page_id long, url string, html string").repartition(3)
    got = main_text.extract_main_text(pages, main_text.host_wrappers(pages)).toPandas()
    assert dict(zip(got.page_id, got.text)) == {k: (f"Story {k % 100} " * 20).strip() for k, *_ in made}


def test_preference_pairs(spark):
    # Made-up chat turns.
    turns = "conv_id long, turn long, role string, text string, pair string"
    chosen = [(1, 0, "user", "hi", ""), (1, 1, "assistant", "good", ""), (1, 1, "assistant", "good", ""), (2, 0, None, None, ""),
              (3, 0, "user", "only", ""), (None, 0, "user", "x", ""), (4, None, "user", "x", "")]
    rejected = [(1, 0, "user", "hi", ""), (1, 1, "assistant", "bad", ""), (1, 2, "user", "why", ""), (2, 0, "user", "", "")]
    got = {r.conv_id: r for r in preferences.preference_pairs(
        spark.createDataFrame(chosen, turns), spark.createDataFrame(rejected, turns)).collect()}
    assert set(got) == {1, 2, 3}
    one = got[1]
    assert one.prompt == "<|user|>\nhi<|end|>\n" and one.n_prompt_turns == 1
    assert [one.chosen[m.start:m.end] for m in one.chosen_mask] == ["good<|end|>\n"]
    assert [one.rejected[m.start:m.end] for m in one.rejected_mask] == ["bad<|end|>\n"]
    assert got[2].chosen == got[2].rejected == "" and got[3].prompt == got[3].rejected == ""


def test_preference_pairs_keep_different_rows_of_a_turn(spark):
    # Made-up chat turns.
    turns = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", None), (1, 0, "user", "long question"), (1, 0, "user", "long question"), (1, 1, "assistant", "b"), (1, 1, "assistant", "a")]
    rejected = [*chosen[:3], (1, 1, "assistant", "a"), (1, 1, "assistant", "c")]
    (got,) = preferences.preference_pairs(spark.createDataFrame(chosen, turns), spark.createDataFrame(rejected, turns)).collect()
    assert got.prompt == "<|user|>\n<|end|>\n<|user|>\nlong question<|end|>\n<|assistant|>\na<|end|>\n" and got.n_prompt_turns == 3
    assert got.chosen == "<|assistant|>\nb<|end|>\n" and got.rejected == "<|assistant|>\nc<|end|>\n"


def test_preference_pairs_compare_turns_by_place(spark):
    """Made-up chat turns: the same beginning, numbered differently."""
    turns = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 4, "assistant", "yes"), (1, 5, "user", "bye")]
    rejected = [(1, 1, "user", "hi"), (1, 2, "assistant", "yes"), (1, 3, "user", "why")]
    (got,) = preferences.preference_pairs(spark.createDataFrame(chosen, turns), spark.createDataFrame(rejected, turns)).collect()
    assert (got.n_prompt_turns, got.chosen, got.rejected) == (2, "<|user|>\nbye<|end|>\n", "<|user|>\nwhy<|end|>\n")


def test_preference_pairs_equal_plain_python(spark):
    draw = random.Random(8)
    turns = "conv_id long, turn long, role string, text string"
    sides = [[(c, t, draw.choice(["user", "assistant"]), draw.choice(["a", "b" * 30_000])) for c in range(40)
              for t in range(draw.randrange(5))] for _ in range(2)]
    got = {r.conv_id: r for r in preferences.preference_pairs(*[spark.createDataFrame(s, turns) for s in sides]).collect()}
    assert set(got) == {r[0] for s in sides for r in s}
    for conv, row in got.items():
        a, b = [[f"<|{r[2]}|>\n{r[3]}<|end|>\n" for r in s if r[0] == conv] for s in sides]
        n = 0
        while n < min(len(a), len(b)) and a[n] == b[n]:
            n += 1
        assert (row.prompt, row.chosen, row.rejected) == ("".join(a[:n]), "".join(a[n:]), "".join(b[n:]))
    none = spark.createDataFrame([], turns)
    assert preferences.preference_pairs(none, none).collect() == []


def test_contamination_lists_items_nearby(spark):
    terms = words(77, 12)
    docs = spark.createDataFrame([(1, " ".join(reversed(terms))), (2, "other words"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([("q", " ".join(terms))], "item_id string, text string")
    found = {r.doc_id: (r.contaminated, r.items_nearby) for r in decontaminate.contamination(docs, items, proximity=True).collect()}
    assert found == {1: (False, ["q"]), 2: (False, []), 3: (False, [])}


def test_next_document_across_ranges(spark, monkeypatch):
    """Small ranges of ids, gaps between ids, repeated rows and null ids."""
    monkeypatch.setattr(fingerprints, "_RANGE_ROWS", 7)
    monkeypatch.setattr(fingerprints, "_STEP", 4)
    rows = [(k * k, " ".join(words(k, 3 + k % 9))) for k in range(100)]
    docs = spark.createDataFrame([*rows, *rows[:5], (None, "no id at all")], "doc_id long, text string").repartition(4)
    order = sorted(rows, reverse=True) + [(None, "no id at all")]
    want = Counter()
    for n, row in enumerate(order):
        text, following = row[1], order[(n + 1) % len(order)][1]
        cut = len(text) // 3
        want[row[0], hashlib.sha256((text[:len(text) - cut] + following[:cut]).encode()).hexdigest()] += 2 if row in rows[:5] else 1
    got = Counter((r.doc_id, r.edited_sha256) for r in fingerprints.fingerprint_documents(docs).collect())
    assert got == want


def test_neighbours_equal_all_pairs(spark):
    draw = random.Random(4)
    base = [draw.getrandbits(128) for _ in range(6)]
    prints = [b ^ sum(1 << k for k in draw.sample(range(128), draw.randrange(6))) for b in base for _ in range(25)]

    def halves(value):
        return tuple(int.from_bytes(part.to_bytes(8, "big"), "big", signed=True) for part in (value >> 64, value & (1 << 64) - 1))

    table = spark.createDataFrame([(*halves(p), 1) for p in prints], "f0 long, f1 long, times long")
    found = {(r.f0, r.f1): r.n_near for r in fingerprints.count_neighbours(table, table).collect()}
    assert found == {halves(p): sum((p ^ q).bit_count() <= 3 for q in prints) for p in prints}


def test_mix_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(k, "a b c", "s", k) for k in range(20)], "doc_id long, text string, source string, copy_number int")
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns and mixed.where("copy_number <> doc_id").isEmpty() and mixed.count() > 20


def test_main_text_ignores_names_of_the_whole_page(spark):
    """Made-up pages whose body and article carry names that elsewhere mark menus and the like; a comment stays out."""
    made = [(k, f"http://named.example/{k}", '<body class="home has-sidebar"><nav>Menu</nav><article class="post share-enabled">'
             f"<p>{text}</p></article><article class='comment'><p>Nice {k}!</p></article></body>")
            for k, text in ((k, " ".join(words(k, 60))) for k in range(8))]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    got = main_text.extract_main_text(pages, main_text.host_wrappers(pages)).toPandas()
    assert dict(zip(got.page_id, got.text)) == {k: " ".join(words(k, 60)) for k in range(8)}


def test_main_text_takes_its_bounds_from_the_aligned_pages(spark):
    """Made-up pages without telling names; only pages with two parts show that a part is not the whole article."""
    page = "<body><div class=x>Fixed</div><div class=y><div class=a>Title {0}</div>{1}</div></body>"
    part = "<div class=b><p>{}</p></div>"
    made = [(k, "http://parts.example", page.format(k, "".join(part.format(f"Part {k} {n} " * 20) for n in range(1 + (k == 0)))))
            for k in range(8)]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    wrappers = main_text.host_wrappers(pages)
    got = main_text.extract_main_text(pages, wrappers).toPandas()
    assert dict(zip(got.page_id, got.text)) == {
        k: " ".join([f"Title {k}", *[(f"Part {k} {n} " * 20).strip() for n in range(1 + (k == 0))]]) for k in range(8)}
    assert "(<div.b><p>#</p></div>)+" in wrappers.first().wrapper
    # Without the page that has two parts, nothing tells the part from the article.
    one, two = (main_text.page_slots(made[k][2])[1][2] for k in (1, 0))
    assert main_text.repeated_boxes(one) == []
    assert main_text.repeated_boxes(main_text.align(one, two)) == ["/body/div.y/div.b"]


def test_main_text_reads_names_by_what_they_are_about():
    apart = ["comment-list", "readerComments", "site-footer", "related-posts", "ad-slot-3", "nav"]
    kept = ["related-work", "has-sidebar", "share-enabled", "entry-content", "header-text"]
    for names, expected in ((apart, True), (kept, False)):
        for name in names:
            (path, _), = main_text.page_slots(f"<div class='{name}'>x</div>")[0]
            assert main_text._apart(path) is expected, name


def test_common_stretches_equal_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(200):
        common = np.flatnonzero(rng.random(60) < rng.uniform(0.5, 1))
        got = passages.common_stretches(common, 0, 59, 20, 0.8)
        spans = [(b - a, a, b) for k, a in enumerate(common) for b in common[k:] if b - a >= 19
                 and np.sum((common >= a) & (common <= b)) >= 0.8 * (b - a + 1) - 1e-6
                 and not np.any(np.diff(common[(common >= a) & (common <= b)]) > 10)]
        assert bool(got) == bool(spans)
        if spans:
            assert max(b - a for a, b in got) == max(spans)[0]
            assert all((b - a, a, b) in spans for a, b in got) and all(x[1] < y[0] for x, y in zip(got, got[1:]))


def test_edited_passages_are_found(spark):
    """Made-up pairs of texts whose common passage has changed words but keeps four fifths of its shingles."""
    made, edits = [], ((60, 1), (60, 2), (80, 3), (100, 4))
    for pair in range(120):
        n, changes = edits[pair % len(edits)]
        passage = words(20_000 + pair, n)
        edited = list(passage)
        for k in range(changes):
            edited[(k + 1) * n // (changes + 1)] = f"changed{pair}x{k}"
        made += [(2 * pair, " ".join(words(30_000 + pair, 40) + passage)), (2 * pair + 1, " ".join(edited + words(40_000 + pair, 70)))]
    got = passages.passage_classes(spark.createDataFrame(made, "doc_id long, text string")).where("doc_id % 2 = 1").toPandas()
    right = got.class_id == got.doc_id - 1
    assert ((got.class_id == got.doc_id) | right).all()
    assert right.groupby(got.doc_id // 2 % len(edits)).mean().min() >= 0.9
