"""Queries that run each corpus operator with typical parameters over a full standard table in a dataset folder."""

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from marketframe.llm.lm_scoring import score_documents
from marketframe.llm.main_text import (
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from marketframe.llm.minhash import minhash_classes
from marketframe.llm.mixing import schedule_sources, compute_temperature_weights
from marketframe.llm.packing import MIN_GAP, pack_documents
from marketframe.llm.pii import BASE_RECOGNIZERS, find_personal_data
from marketframe.llm.quality import evaluate_quality, train_line_model
from marketframe.llm.simhash import simhash_groups
from marketframe.llm.tables import read_corpus_table
from marketframe.llm.token_files import read_tokens, write_tokens
from marketframe.llm.tokenizing import TOKEN_ID
from marketframe.storage.scratch import scratch_folder


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so that a loader can verify the token ids it reads."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in packed training sequences of 1,024 tokens."""
    pieces = pack_documents(
        _read_documents(spark, sf_dir), window=1024, end_id=0, min_gap=MIN_GAP
    )
    return with_piece_checksums(pieces).drop("token_ids")


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts of the four base PII kinds, a digest of those spans, and all its spans."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    spans = col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return find_personal_data(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
        spans.score.alias("scores"),
    )


def minhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return minhash_classes(_read_documents(spark, sf_dir))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights learned from pages whose markup identifies the article."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    return extract_main_text(pages, fit_token_weights(label_by_markup(pages)))


def _checksum_token_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = (
            batch["token_ids"].values.to_numpy().view(TOKEN_ID),
            batch["token_ids"].offsets.to_pylist(),
        )
        checksums = pa.array(
            [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )
        yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the tokenized corpus, then read it back to report each document's offset, length and checksum."""
    folder = scratch_folder(spark, "token-files")
    write_tokens(_read_documents(spark, sf_dir), folder, end_id=2)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return read_tokens(spark, folder).mapInArrow(_checksum_token_ids, schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using a line model trained on the labeled documents."""
    docs = _read_documents(spark, sf_dir)
    quality_results = evaluate_quality(
        docs, train_line_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_results.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "content_share",
        "boilerplate_lines",
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its connected component at Hamming distance <= 4."""
    groups = simhash_groups(
        _read_documents(spark, sf_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position in a data mixture that downweights the largest sources."""
    docs = _read_documents(spark, sf_dir)
    return schedule_sources(docs, compute_temperature_weights(docs))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability under language models trained with one seventh of the documents held out."""
    return score_documents(
        _read_documents(spark, sf_dir),
        held_out=crc32(col("doc_id").cast("string")) % 7 == 2,
    )
