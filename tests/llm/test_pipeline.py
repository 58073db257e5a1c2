"""Test the five-stage pipeline end to end on a corpus that exercises every stage."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, rows
from tickloom.llm import frames

PASSAGE, ITEM = prose(50, 70), prose(51, 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = [
        *(f"{prose(n)}\nShare this page" for n in range(4)),
        prose(4, 10),
        *[prose(5, 200)] * 2,
        prose(5, 195),
        f"{prose(8)}<{PASSAGE}>",
        f"[{PASSAGE}]{prose(9)}",
        f"{prose(10)} {ITEM}",
        None,
    ]
    root = tmp_path_factory.mktemp("corpus")
    corpus_df = documents(
        spark, texts, lang=[None] * len(texts), source=["a"] * len(texts)
    )
    with_lengths_df = corpus_df.withColumn("n_chars", F.length("text").cast("long"))
    with_lengths_df.write.parquet(f"{root}/documents.parquet")
    documents(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        f"{root}/benchmark.parquet"
    )
    return str(root)


@pytest.mark.parametrize("broadcast_limit", [frames.MAX_BROADCAST_ENTRIES, -1])
def test_pipeline_applies_every_stage(spark, folder, monkeypatch, broadcast_limit):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ENTRIES", broadcast_limit)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected_texts = {n: prose(n) for n in range(4)}
    expected_texts |= {5: prose(5, 200), 8: f"{prose(8)}<>", 9: f"[]{prose(9)}"}
    actual = rows(corpus_pipeline.run(session, folder))
    assert [(row["doc_id"], row["decoded_sha256"]) for row in actual] == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, folder, name, stage):
    texts = [prose(1, 50_000), prose(2), prose(3), prose(3), *EDGE_CASE_TEXTS]
    colliding_columns = (
        "kept kept_text repeats contaminated component_id original ids source".split()
    )
    input_df = documents(
        spark,
        texts,
        [0, None, 1, 1, *range(2, 2 + len(EDGE_CASE_TEXTS))],
        **dict.fromkeys(colliding_columns, ["mine", *[None] * (len(texts) - 1)]),
    ).withColumn("n_chars", F.length("text").cast("long"))
    result_df = stage(spark, input_df, folder)
    actual = rows(result_df)
    dropped_counts = {
        "quality_rules": len(EDGE_CASE_TEXTS),
        "near_duplicates": 1,
        "repeated_passages": 2,
    }
    assert len(actual) == len(texts) - dropped_counts.get(name, 0)
    if stage is not corpus_pipeline.encode_tokens:
        assert result_df.dtypes == input_df.dtypes and actual[0] == rows(input_df)[0]
    assert stage(spark, input_df.filter("doc_id < 0"), folder).count() == 0
