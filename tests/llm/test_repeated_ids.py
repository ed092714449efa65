"""Rows that share an id, very large ids, and questions copied word for word; all rows are made up for these tests."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadstar.llm import decontamination, mixing, simhash, toxicity, vector_duplicates, warc
from roadstar.llm.components import connected_components

DOCUMENTS = "doc_id long, text string, source string"


def test_large_ids(spark):
    links = [(2**62 + i, 2**62 + i + 1) for i in range(9)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {(r.node, r.component) for r in got} == {(2**62 + i, 2**62) for i in range(10)}


def test_vectors_that_share_an_id(spark):
    base = np.random.default_rng(1).normal(size=32)
    near = base + 0.05
    rows = [(1, base.tolist()), (2, near.tolist()), (2, near.tolist()), (2, near.tolist()), (3, None), (3, (-base).tolist())]
    got = {(r.vec_id, r.n_links, r.component_id) for r in vector_duplicates.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {(1, 3, 1), (2, 3, 1), (3, 0, 3)}


def test_pages_that_share_an_id(spark, scratch_dir):
    pages = spark.createDataFrame([(5, "u", "AAA"), (5, "u", "BBB"), (9, "u", "AAA")], "page_id long, url string, html string")
    got = {(r.page_id, r.record_type, r.refers_to, r.payload) for r in warc.read_records(warc.write_archive(pages, f"{scratch_dir}/archive")).collect()}
    assert got == {(5, "revisit", 9, None), (5, "response", None, "BBB"), (9, "response", None, "AAA")}


def test_stages_judge_rows_that_share_an_id_one_by_one(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "a"), (2, "something else altogether, and only here", "a"), (None, text, "a")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    kept = simhash.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "2", "None"] and {r.text for r in kept if r.doc_id == 2} == {rows[3][1]}
    many = spark.createDataFrame([(7, "w " * (1 + i % 5), "a") for i in range(300)], DOCUMENTS)
    copies = mixing.mix_sources(many).agg({"copies": "sum"}).first()[0]
    assert mixing.take_mix(spark, many, "").count() == copies


QUESTIONS = {1: "The cat sat on the old mat", 2: "Tom has 3 apples and eats 2", 3: "Compute 12 + 7 + 9 + 31 + 8", 4: "Why so?", 5: "If a train leaves Paris at 9 and drives 80 km in an hour, when does it arrive?"}


def test_questions_are_found_wherever_they_stand(spark):
    fill = "nothing of this kind stands here"
    texts = [f"{before}{question}{after}" for question in QUESTIONS.values() for before, after in (("", ""), (f"{fill} ", f" {fill}"), (f"{fill}. ", f". {fill}"))]
    texts += [fill, "Anna has 5 apples and eats 4", f"{fill} Anna has 5 apples and eats 4 {fill}", "Compute 12 + 8 + 9 + 31 + 8"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCUMENTS)
    items = spark.createDataFrame(list(QUESTIONS.items()), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    verbatim = {(i, item) for (i, text), (item, question) in itertools.product(enumerate(texts), QUESTIONS.items()) if question in text}
    assert got == verbatim | {(len(texts) - 3, 2), (len(texts) - 2, 2)}


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_held_out_labels_teach_nothing(spark, small, scratch_dir):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    turned = labels.withColumn("toxic", F.when(toxicity.held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    turned.write.parquet(f"{scratch_dir}/labels.parquet")
    assert turned.exceptAll(labels).count() > 0
    assert toxicity.learn(spark, docs, scratch_dir) == toxicity.learn(spark, docs, small)


def test_pipeline_leads_from_documents_to_token_files(spark, small):
    got = corpus_pipeline.run(spark, small).orderBy("start").collect()
    documents = {r.doc_id for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert got and {r.doc_id for r in got} <= documents
    assert [r.start for r in got] == [0, *itertools.accumulate(r.n_tokens for r in got)][:-1]
