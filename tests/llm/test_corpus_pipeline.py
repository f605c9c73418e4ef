"""The stages from documents to shards, on a small made-up corpus with awkward columns."""

import random

import pytest

import corpus_pipeline
from ledgerline.llm import mixing, near_duplicates, sharding

# Names that operators might use for columns of their own.
OWN = ["row", "copy", "slot", "shard", "toxicity", "given", "block", "place", "class_id", "id"]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in OWN)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(900)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Prose, of which each tenth text holds a made-up insult; copies, a benchmark item, and odd rows."""
    folder, item = str(tmp_path_factory.mktemp("corpus")), prose("item", 40)
    texts = {i: prose(i, 60) + (" you grumblest grumbler" if i % 10 == 0 else "") for i in range(1, 301)}
    texts |= {401: texts[1], 402: texts[1] + " more", 403: f"{prose('x', 30)} {item} {prose('y', 30)}", 404: None, 405: "", 406: prose("long", 60_000)}
    rows = [(i, t, "en", [None, "a", "b"][i % 3], *[f"{c}{i}" for c in OWN]) for i, t in texts.items()]
    spark.createDataFrame(rows + rows[:1], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1, 301)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_drop_what_they_should_and_keep_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    clean = {i for i in range(1, 301) if i % 10} | {404, 405, 406}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, corpus), name)
        assert docs.columns == spark.read.parquet(f"{corpus}/documents.parquet").columns
    rows = docs.collect()
    assert sorted(r.doc_id for r in rows) == sorted(clean)
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in OWN)


def test_the_whole_run(spark, corpus):
    out = corpus_pipeline.run(spark, corpus)
    rows = out.collect()
    assert set(out.columns) == set(spark.read.parquet(f"{corpus}/documents.parquet").columns) and len(rows) > 200
    assert all(0 <= r.shard < sharding.SHARDS and r[c] == f"{c}{r.doc_id}" for r in rows for c in OWN if c != "shard")
    assert not {r.doc_id for r in rows} & {401, 402, 403, *range(10, 301, 10)}


def test_stages_take_empty_tables(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    assert [stage(spark, docs, corpus).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_an_own_shard_column_is_replaced(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    mixed = mixing.mix(docs, shards=4)
    assert sorted(mixed.columns) == sorted(docs.columns) and {r.shard for r in mixed.select("shard").distinct().collect()} <= set(range(4))
    assert near_duplicates.near_duplicate_classes(docs).columns == ["id", "class_id"]
