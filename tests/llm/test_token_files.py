"""Test that token files round-trip exactly for both full and partial reads."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketframe.llm import queries
from marketframe.llm.token_files import (
    TokenFileLayout,
    read_shards,
    read_token_range,
    read_tokens,
    write_tokens,
)
from marketframe.sources.tables import table_path
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    edge_case_documents,
    prose,
    collect_sorted_rows,
    token_ids,
)

MANY = [(i * 37 % 1009, prose(i, 30 + i % 50)) for i in range(1009)]


def expected_rows(rows) -> list[tuple]:
    tokenized_docs = [(doc_id, token_ids(text, 2)) for doc_id, text in sort_rows(rows)]
    offsets = accumulate((len(tokens) for _, tokens in tokenized_docs), initial=0)
    return [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, tokens), start in zip(tokenized_docs, offsets)
    ]


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path):
    edge_case_documents(spark).write.parquet(table_path(str(tmp_path), "documents"))
    contents_df = queries.token_file_contents(spark, str(tmp_path))
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4")))
        for *metadata, ids in expected_rows(EDGE_CASE_ROWS)
    ]
    assert (
        collect_sorted_rows(contents_df, "doc_id", "start", "n_tokens", "ids_crc32")
        == expected
    )


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_are_sorted_and_use_configured_layout(spark, output, encoding, stored_as):
    write_tokens(
        documents(spark, MANY),
        output,
        layout=TokenFileLayout(encoding, 20_000, 4000),
        shards=3,
    )
    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(output, "tokens").glob("*.parquet"))
    ]
    assert [ids for file in files for ids in file.read()["token_ids"].to_pylist()] == [
        ids for *_, ids in expected_rows(MANY)
    ]
    assert len(files) == read_shards(spark, output).count() == 3
    for file in files:
        token_column = file.metadata.row_group(0).column(4)
        assert (
            file.num_row_groups > 1
            and stored_as in token_column.encodings
            and token_column.has_offset_index
        )
        assert file.metadata.row_group(0).column(0).has_column_index


def count_scanned_rows(df) -> int:
    """Return the number of token file rows decoded by an executed query's scan."""
    node = df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    while "Scan" not in node.nodeName():
        node = (
            node.plan() if "QueryStage" in node.nodeName() else node.children().head()
        )
    return node.metrics().apply("numOutputRows").value()


def test_partial_reads_use_predicate_pushdown_and_column_pruning(spark, output):
    write_tokens(
        documents(spark, MANY),
        output,
        layout=TokenFileLayout(page_documents=16),
        shards=3,
    )
    token_stream = [token_id for *_, ids in expected_rows(MANY) for token_id in ids]
    for start, stop in (
        (0, 1),
        (500, len(token_stream) - 500),
        (9, 9),
        (len(token_stream) - 3, 10**12),
        (10**11, 10**12),
    ):
        rows = collect_sorted_rows(
            read_token_range(spark, output, start, stop), "start", "token_ids"
        )
        assert [token_id for _, ids in rows for token_id in ids] == token_stream[
            start:stop
        ]

    for filtered_df in (
        read_token_range(spark, output, 70_000, 70_400),
        read_tokens(spark, output).filter("doc_id = 500"),
    ):
        assert filtered_df.collect() and count_scanned_rows(filtered_df) <= 48
    lengths_df = read_tokens(spark, output).select("doc_id", "start", "n_tokens")
    assert "token_ids" not in lengths_df._jdf.queryExecution().executedPlan().toString()


def test_empty_corpus_round_trips(spark, output):
    write_tokens(documents(spark, []), output)
    assert (
        read_tokens(spark, output).isEmpty()
        and read_token_range(spark, output, 0, 9).isEmpty()
    )
