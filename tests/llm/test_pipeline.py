import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_scores import labelled
from tests.llm.texts import words
from tidemark.llm.codec import codec, tokenizer_text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["row_key", "nth", "copies", "copy", "kept_text", "doc", "key", "count"]


@pytest.fixture(scope="module")
def docs(spark):
    """Different texts under missing, shared and own ids, and one row twice."""
    rng = random.Random(3)
    texts = [" ".join(words(rng, 80, of=5000)) for _ in range(12)]
    ids = [None, None, None, 7, 7, 7, 1, 2, 3, 4, 5, 6]
    rows = [(i, t, "en", "north", len(t)) for i, t in zip(ids, texts)]
    return spark.createDataFrame([*rows, rows[0]], COLUMNS).repartition(3)


def found(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_different_texts_with_missing_or_shared_ids_all_stay(spark, docs):
    every = found(docs)
    assert found(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == Counter(set(every))
    assert found(corpus_pipeline.mix_sources(spark, docs, "")) == every


def test_only_the_row_with_the_repeat_is_cut(spark, docs):
    distinct = docs.distinct()
    passage = distinct.where("doc_id = 1").first().text
    more = spark.createDataFrame([(7, passage + " end", "en", "north", 0), (None, "start " + passage, "en", "north", 0)], COLUMNS)
    cut = found(corpus_pipeline.cut_repeats(spark, distinct.union(more), ""))
    assert cut == found(distinct) + Counter([(7, "end"), (None, "start ")])


def test_toxic_rows_go_alone(spark, tmp_path):
    # Toxic words made up for the test.
    docs, labels = labelled(spark, lambda w, rng: [x if rng.random() > 0.1 else rng.choice(["badword", "worseword"]) for x in w] + ["badword"])
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).where("doc_id < 400").collect()
    clean = next(r for r in kept if r.doc_id is not None)
    toxic = docs.join(labels.where("toxic = 1"), "doc_id").where("text like '%badword%worseword%badword'").select(docs.columns).first()
    odd = spark.createDataFrame([{**clean.asDict(), "doc_id": toxic.doc_id}, {**toxic.asDict(), "doc_id": None}], docs.schema)
    after = found(corpus_pipeline.drop_toxic(spark, docs.union(odd), str(tmp_path)))
    assert after[toxic.doc_id, clean.text] == 1
    assert after[toxic.doc_id, toxic.text] == after[None, toxic.text] == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_all_stages_in_turn(spark, docs, tmp_path):
    """Clean different texts all get through, whatever else their table holds."""
    docs = docs.distinct()
    named = docs.select("*", *(F.concat(F.lit(name), F.xxhash64("text").cast("string")).alias(name) for name in CLASHING))
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(1, 7)], "doc_id long, quality int, toxic int").limit(0)
    labels.write.parquet(f"{tmp_path}/full/labels.parquet")
    named.write.parquet(f"{tmp_path}/full/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, named, f"{tmp_path}/full")
        assert after.columns == named.columns
        assert {tuple(r) for r in after.collect()} == {tuple(r) for r in named.collect()}
    coder = codec(tokenizer_text())
    encoded = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    assert {(r.doc_id, coder.decode(r.ids).decode()) for r in encoded} == {(r.doc_id, r.text) for r in docs.collect()}

    named.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    labels.write.parquet(f"{tmp_path}/empty/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
