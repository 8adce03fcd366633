"""End-to-end corpus pipeline tests with injected records and edge cases. The insults and address are synthetic."""

from collections import defaultdict

import numpy as np

import corpus_pipeline
from ledgerloom.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCS,
    document_rows,
    documents,
    make_prose,
    word_ids,
    write_corpus,
)
from tests.support import multiset, collect_ordered, rows

CLEAN = [(100 + i, make_prose(40, 100 + i)) for i in range(150)]
TOXIC = [
    (300 + i, f"{make_prose(20, 300 + i)} stupid moron {make_prose(20, 400 + i)}")
    for i in range(50)
]
LABELS = [(doc_id, int(doc_id >= 300)) for doc_id, _ in CLEAN + TOXIC]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = make_prose(20_000, seed=7)
    injected_docs = [
        (1, f"{long_text} you stuupid m-o-r-o-n"),
        (2, long_text),
        (3, f"{long_text} more"),
        (4, "ask jo [at] example.org"),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=document_rows(CLEAN + TOXIC + injected_docs), labels=LABELS
    )
    packed_ids = defaultdict(list)
    for doc_id, ids in collect_ordered(
        corpus_pipeline.run(spark, corpus_dir).orderBy("start"), "doc_id", "ids"
    ):
        packed_ids[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert packed_ids == {
        doc_id: [*word_ids(text), 1]
        for doc_id, text in [*CLEAN, (2, long_text), (4, "ask [EMAIL]")]
    }


def test_all_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=document_rows(CLEAN + TOXIC), labels=LABELS
    )
    pii_doc = (20, "at 192.0.2.1")
    unique_docs = [doc for doc in EDGE_CASE_DOCS[1:] if doc[0] not in (2, 4, 5)]
    docs_df = documents(spark, [*EDGE_CASE_DOCS, pii_doc, (None, "stupid moron")])
    expected_by_stage = [
        [*EDGE_CASE_DOCS, pii_doc],
        [*unique_docs, pii_doc],
        [*unique_docs, (20, "at [IP]")],
    ]
    for (_, stage), expected_docs in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=False
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == documents(spark, []).dtypes
        assert rows(docs_df) == rows(documents(spark, expected_docs))
    lengths_df = (
        corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert rows(lengths_df) == multiset(
        *((doc_id, len(word_ids(text)) + 1) for doc_id, text in expected_by_stage[-1])
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
