"""Test the corpus pipeline end to end and stage by stage. The email address is synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from marketframe.llm.tables import CORPUS_TABLE_SCHEMAS
from marketframe.sources.tables import table_path
from marketframe.storage.outputs import write_table
from tests.building import table
from tests.llm.building import (
    documents,
    replace_random_words,
    edge_case_documents,
    prose,
    collect_sorted_rows,
    token_ids,
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """Return a directory containing empty documents and labels tables."""
    for name in ("documents", "labels"):
        table(spark, CORPUS_TABLE_SCHEMAS[name], []).write.parquet(
            table_path(str(tmp_path), name)
        )
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    extra_rows = [
        (20, prose(20).replace(" ", " | ")),
        (21, prose(21, 3000)),
        (22, replace_random_words(prose(21, 3000), 0)),
        (23, prose(23) + " Write to jo@mail.example."),
    ]
    docs = edge_case_documents(
        spark, extra_rows + [(i, prose(i), "en", "large") for i in range(100, 300)]
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_table(stage(spark, docs, folder), f"{folder}/{name}")
        ids_by_stage[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs.filter("source IS NULL"), "doc_id"
            )
        ]
        assert docs.dtypes == input_dtypes
    assert ids_by_stage["quality"] == [
        None,
        -(2**63),
        7,
        8,
        8,
        9,
        21,
        22,
        23,
        2**63 - 1,
    ]
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["personal_data"]
        == ids_by_stage["mixing"]
        == [None, -(2**63), 7, 8, 21, 23, 2**63 - 1]
    )
    texts = dict(collect_sorted_rows(docs, "doc_id", "text"))
    assert texts[23].endswith(" Write to [EMAIL].")

    token_bytes_by_doc = defaultdict(bytes)
    for doc_id, _, piece in collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, folder),
        "doc_id",
        "start",
        "token_ids",
    ):
        token_bytes_by_doc[doc_id] += piece
    assert token_bytes_by_doc == {
        doc_id: np.array(token_ids(text, 0), "<u4").tobytes()
        for doc_id, text in texts.items()
    }


def test_mixing_downsamples_dominant_source(spark, folder):
    docs = documents(
        spark, [(i, "x", None, "large" if i % 10 else "small") for i in range(1000)]
    )
    source_counts = Counter(
        source
        for (source,) in collect_sorted_rows(
            corpus_pipeline.mix_documents(spark, docs, folder), "source"
        )
    )
    assert source_counts == {"small": 100, "large": pytest.approx(750, abs=35)}


def test_packing_preserves_write_order_across_unevenly_sized_files(spark, folder):
    docs = (
        spark.range(0, 26000, 1, 4)
        .filter("id % 5 <= id div 6500")
        .selectExpr("id AS doc_id", "'a' AS text")
    )
    pieces = corpus_pipeline.pack_sequences(
        spark, write_table(docs, f"{folder}/mixing"), folder
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(pieces, "sequence_id", "offset", "doc_id")
    ] == collect_sorted_rows(docs, "doc_id")


def test_empty_input_returns_no_pieces(spark, folder):
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_pipeline_retains_most_sample_documents(spark, tables):
    pieces = corpus_pipeline.run(spark, tables)
    first_pieces = collect_sorted_rows(pieces.filter("start = 0"), "doc_id")
    assert len(set(first_pieces)) == len(first_pieces) and 600 < len(first_pieces) < 850
