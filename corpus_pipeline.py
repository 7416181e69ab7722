"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its result is
checkpointed to shared storage as Parquet, so a failure recomputes at most one stage. See each operator's docstring for
how it handles nulls, duplicate rows and extra columns. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    struct,
    substring_index,
)

from marketframe.llm.mixing import mix_sources, compute_temperature_weights
from marketframe.llm.packing import MIN_GAP, pack_documents
from marketframe.llm.pii import mask_personal_data
from marketframe.llm.quality import drop_low_quality, train_line_model
from marketframe.llm.queries import with_piece_checksums
from marketframe.llm.simhash import drop_near_duplicates
from marketframe.llm.tables import read_corpus_table
from marketframe.storage.scratch import stage_to_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and boilerplate documents, using a model trained on the labels in ``sf_dir``."""
    model = train_line_model(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_low_quality(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type. No rows are dropped."""
    return mask_personal_data(docs)


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, downsampling the largest to their target weights. Null is treated as its own source."""
    return mix_sources(docs, compute_temperature_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences in file order, returning one row per document piece."""
    # Spark scans the largest files first, so order by file name to recover the write order.
    file_name = substring_index(input_file_name(), "/", -1)
    sort_key = struct(
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    )
    pieces = pack_documents(
        docs, window=1024, end_id=0, arrival=sort_key, min_gap=MIN_GAP
    )
    return with_piece_checksums(pieces)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_documents),
    ("mixing", mix_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces with their token ids."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name, large_rows=True)
    return docs
