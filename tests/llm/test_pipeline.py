"""Every stage of the corpus pipeline on small made-up documents, odd rows and an empty table."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghiklmnoprstu") for _ in range(draw.randint(3, 8))) for _ in range(n))


ITEM = text(900, 14)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Ids 0-39 are clean and 40-99 toxic; 100 copies 0, 101 holds an evaluation item; the rest is odd."""
    root = str(tmp_path_factory.mktemp("corpus"))
    made = [(k, text(k) if k < 40 else f"{text(k)} grobnak {text(k + 500, 5)}") for k in range(100)]
    made += [(100, made[0][1]), (101, f"{text(101)} {ITEM}"), (102, None), (103, ""), (None, text(104)), (1, made[1][1])]
    docs = [(k, t, "en", f"s{(k or 0) % 2}", len(t or "")) for k, t in made]
    labels = [(k, int(k >= 40), 1) for k in range(100)]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("i", ITEM), (None, None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def ids(df) -> list:
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)


CLEAN = [*range(40), 1, 100, 101, 102, 103, None]


def test_toxic_documents_go(spark, corpus):
    docs = corpus_pipeline.documents(spark, corpus)
    kept = corpus_pipeline.drop_toxic(spark, docs, corpus)
    assert ids(kept) == sorted(CLEAN, key=str) and kept.columns == docs.columns


def test_one_of_each_group_of_copies_stays(spark, corpus):
    docs = corpus_pipeline.documents(spark, corpus).where("doc_id < 40 or doc_id >= 100 or doc_id is null")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, corpus)
    assert ids(kept) == sorted([*range(40), 101, 102, 103, None], key=str) and kept.columns == docs.columns


def test_documents_with_evaluation_items_go(spark, corpus):
    docs = corpus_pipeline.documents(spark, corpus)
    kept = corpus_pipeline.drop_contaminated(spark, docs, corpus)
    assert ids(kept) == sorted((k for k in ids(docs) if k != 101), key=str) and kept.columns == docs.columns


def test_mix_repeats_documents(spark, corpus):
    docs = corpus_pipeline.documents(spark, corpus)
    mixed = corpus_pipeline.mix_sources(spark, docs, corpus)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(docs)) and mixed.count() > docs.count()


def test_shards_hold_every_row_once(spark, corpus):
    docs = corpus_pipeline.documents(spark, corpus)
    placed = corpus_pipeline.place_in_shards(spark, docs.union(docs), corpus).toPandas()
    assert placed.columns[:5].tolist() == docs.columns
    want = sorted(map(str, [tuple(r) for r in docs.collect()] * 2))
    rows = placed[docs.columns].astype(object).where(placed[docs.columns].notna(), None)
    assert sorted(str((None if d is None else int(d), *rest)) for d, *rest in rows.itertuples(index=False)) == want
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_whole_run_and_empty_table(spark, corpus, scratch):
    done = corpus_pipeline.run(spark, corpus)
    assert set(ids(done)) <= {*range(40), 102, 103, None} and done.where("text is not null").count() > 40
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
