"""Derive metadata records (WAT) and plain-text conversion records (WET) from a crawl's response records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    concat,
    inline_outer,
    instr,
    lit,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    trim,
    when,
)

from marketframe.functions.ids import stable_uuid
from marketframe.llm.http_responses import parse_responses, read_responses
from marketframe.llm.warc_files import get_header_field, format_header_lines, write_warc


def _parse_header_fields(header: Column) -> Column:
    """Parse a header into name/value structs, preserving order and duplicates; folded lines stay with their field."""
    lines = array_remove(split(header, r"\r?\n(?![ \t])"), "")

    def parse_field(line: Column) -> Column:
        value = trim(substr(line, instr(line, ":") + 1))
        return struct(substring_index(line, ":", 1).alias("name"), value.alias("value"))

    return transform(lines, parse_field)


def _metadata_json() -> Column:
    response = col("response")
    file_name = substring_index("source_file", "/", -1)
    return to_json(
        struct(
            struct(file_name.alias("file"), col("source_offset").alias("offset")).alias(
                "container"
            ),
            _parse_header_fields(col("source_header")).alias("warc_headers"),
            response.status.alias("http_status"),
            _parse_header_fields(response.headers).alias("http_headers"),
            *(
                response[name].alias(name)
                for name in ("block_digest", "payload_digest", "digests_match")
            ),
            *(response[name].alias(name) for name in ("title", "links", "problem")),
        )
    )


def _build_record(
    record_type: str,
    suffix: str,
    content_type: str,
    block: Column,
    extra_headers: dict[str, Column],
) -> Column:
    """Build a derived record struct with the id in column ``<record_type>_id``, or null if that id is null."""
    record_id = col(f"{record_type}_id")
    header = format_header_lines(
        {
            "WARC-Type": lit(record_type),
            "WARC-Record-ID": record_id,
            "WARC-Date": col("date"),
            "WARC-Target-URI": col("target_uri"),
            "WARC-Refers-To": col("source_id"),
            **extra_headers,
            "WARC-Source-Block-Digest": col("response.block_digest"),
            "WARC-Source-Payload-Digest": col("response.payload_digest"),
            "Content-Type": lit(content_type),
        }
    )
    fields = {
        "record_type": lit(record_type),
        "record_id": record_id,
        "suffix": lit(suffix),
        "header": header,
    }
    columns = (
        value.alias(name)
        for name, value in {**fields, "block": block.cast("binary")}.items()
    )
    return when(record_id.isNotNull(), struct(*columns))


def derive_records(records: DataFrame) -> DataFrame:
    """Transform ``read_warc`` output into WAT and WET rows for ``write_warc``, without a shuffle.

    Each response produces a JSON ``metadata`` record with its source file and offset, all WARC and HTTP headers,
    digests, title and links. A response with non-null text, even if empty, also produces a UTF-8 ``conversion``
    record. Both reference the response's id and copy its URI, date and digests; ``digests_match`` indicates whether
    its declared digests are correct. Record ids are deterministic, based on the source id, file name and offset.

    Fields missing from the source are omitted. A null, empty or unparseable block produces a metadata record with
    ``problem`` set, and error rows from corrupt files pass through without a record. Duplicate records are each
    converted, other record types and empty input produce no rows, and extra columns are ignored.
    """
    return _derive_from_responses(parse_responses(records))


def _derive_from_responses(responses: DataFrame) -> DataFrame:
    parsed = responses.select(
        col("warc_file").alias("source_file"),
        col("warc_offset").alias("source_offset"),
        col("header").alias("source_header"),
        get_header_field("header", "WARC-Record-ID").alias("source_id"),
        get_header_field("header", "WARC-Target-URI").alias("target_uri"),
        get_header_field("header", "WARC-Date").alias("date"),
        col("problem").alias("damage"),
        "response",
    )

    def build_record_id(record_type: str) -> Column:
        source_key = (
            col("source_id"),
            substring_index("source_file", "/", -1),
            col("source_offset"),
        )
        return concat(
            lit("<urn:uuid:"), stable_uuid(record_type, *source_key), lit(">")
        )

    with_ids = parsed.withColumns(
        {
            "metadata_id": when(col("damage").isNull(), build_record_id("metadata")),
            "conversion_id": when(
                col("response.text").isNotNull(), build_record_id("conversion")
            ),
        }
    )
    conversion_ref = {"WARC-Concurrent-To": col("conversion_id")}
    derived_records = array(
        _build_record(
            "metadata",
            "warc.wat.gz",
            "application/json",
            _metadata_json(),
            conversion_ref,
        ),
        _build_record(
            "conversion",
            "warc.wet.gz",
            "text/plain; charset=utf-8",
            col("response.text"),
            {},
        ),
    )
    return with_ids.withColumn("derived", derived_records).select(
        inline_outer(array_compact("derived")),
        col("source_id").alias("refers_to"),
        "target_uri",
        "source_file",
        "source_offset",
        col("response.payload_digest").alias("source_payload_digest"),
        "response.digests_match",
        coalesce("damage", "response.problem").alias("problem"),
    )


def build_derivatives(
    spark: SparkSession, crawl_folder: str, output_folder: str
) -> DataFrame:
    """Write ``.warc.wat.gz`` and ``.warc.wet.gz`` files for all WARC files in a folder and return their index."""
    return write_warc(
        _derive_from_responses(read_responses(spark, crawl_folder)), output_folder
    )
