"""Parse recorded HTTP responses into status, headers and digests, plus text, title and links for HTML pages."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from marketframe.llm.batches import slice_by_bytes
from marketframe.llm.markup import parse_page
from marketframe.llm.warc_files import (
    RECORD_SCHEMA,
    compute_digest,
    list_warc_files,
    records_in_files,
)

_RESPONSE_ARROW_TYPE = pa.struct(
    {
        "status": pa.int32(),
        "headers": pa.string(),
        "block_digest": pa.string(),
        "payload_digest": pa.string(),
        "digests_match": pa.bool_(),
        "title": pa.string(),
        "links": pa.list_(pa.string()),
        "text": pa.string(),
        "problem": pa.string(),
    }
)

# Payloads that would decompress beyond this size are reported as errors instead.
MAX_PAYLOAD_BYTES = 256 << 20

_SLICE_BYTES = 8 << 20
_RECORD_PARTS = ("header", "block", "problem")
_WARC_FIELD = re.compile(
    r"\nWARC-(Type|Block-Digest|Payload-Digest):[ \t]*(\S*)", re.IGNORECASE
)
_HEAD = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})[^\n]*\n(.*?)(?<=\n)\r?\n", re.DOTALL)
_FIELD = re.compile(
    r"^(content-type|content-encoding|transfer-encoding):[ \t]*([^\r\n]*)", re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,12})(?:[; \t][^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE | re.ASCII)
_HTML_TYPES = ("text/html", "application/xhtml+xml")


def _verify_digest(declared: str | None, *contents: bytes) -> bool | None:
    """Return whether a hex or Base32 digest matches any of the contents, or None if its algorithm is unknown."""
    algorithm, _, expected = (
        (declared or "").replace("-", "").lower().rstrip("=").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digests = (hashlib.new(algorithm, content).digest() for content in contents)
    return any(
        expected == digest.hex()
        or expected == base64.b32encode(digest).decode().rstrip("=").lower()
        for digest in digests
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding if present. Some crawlers decode the body but leave the header."""
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : position])
        if position == size_match.end():
            break
    return b"".join(chunks) if chunks else body


def _decompress(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding: {encoding}")
    has_header = (
        payload.startswith(b"\x1f\x8b") or int.from_bytes(payload[:2]) % 31 == 0
    )
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
    )
    content = decompressor.decompress(payload, MAX_PAYLOAD_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError("payload too large to unpack")
    return content


def _decode_text(content: bytes, content_type: str) -> str:
    """Decode using the header's charset, falling back to the charset declared in the page and then to UTF-8."""
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        content[:1024].decode("latin-1")
    )
    try:
        text = content.decode(
            charset_match[1] if charset_match else "utf-8", errors="replace"
        )
        text.encode()
    except (LookupError, UnicodeError):
        text = content.decode(errors="replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")


def _resolve_url(base_url: str, link: str) -> str:
    try:
        return urljoin(base_url, link)
    except ValueError:
        return link


def _parse_html_page(html: str) -> dict:
    """Extract a page's title, visible text and links. Links are resolved only if the page has a ``base`` element."""
    title, base_url, links, text = parse_page(html)
    return {
        "title": title,
        "links": (
            [_resolve_url(base_url, link) for link in links] if base_url else links
        ),
        "text": text,
    }


def read_response(
    block: bytes, block_digest: str | None = None, payload_digest: str | None = None
) -> dict:
    """Parse one HTTP response. Declared digests are verified and kept, and missing ones are computed.

    ``text`` is set only for HTML and plain text responses.
    """
    response = {
        "block_digest": block_digest or compute_digest(block),
        "payload_digest": payload_digest,
    }
    if not (head := _HEAD.match(block)):
        return response | {"problem": "not an HTTP response"}
    headers = head[2].decode("latin-1").rstrip("\r\n")
    body = block[head.end() :]
    fields = dict(_FIELD.findall(headers.lower()))
    payload = (
        _decode_chunked(body)
        if "chunked" in fields.get("transfer-encoding", "")
        else body
    )
    response |= {
        "status": int(head[1]),
        "headers": headers,
        "payload_digest": payload_digest or compute_digest(payload),
    }

    # Crawlers differ on whether the payload digest covers the transfer encoding.
    checks = {
        _verify_digest(block_digest, block),
        _verify_digest(payload_digest, payload, body),
    } - {None}
    response["digests_match"] = all(checks) if checks else None

    content_type = fields.get("content-type", "text/html")
    if not content_type.startswith((*_HTML_TYPES, "text/plain")):
        return response
    try:
        text = _decode_text(
            _decompress(payload, fields.get("content-encoding", "").strip()),
            content_type,
        )
    except (ValueError, zlib.error) as exc:
        return response | {"problem": str(exc)}
    return response | (
        _parse_html_page(text)
        if content_type.startswith(_HTML_TYPES)
        else {"text": text}
    )


def _parse_response_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["block"], _SLICE_BYTES)
    ):
        selected_indices, responses = [], []
        for index, (header, block, error) in enumerate(
            zip(*(rows[name].to_pylist() for name in _RECORD_PARTS))
        ):
            fields = {
                name.lower(): value
                for name, value in reversed(_WARC_FIELD.findall(f"\n{header}"))
            }
            if error or fields.get("type", "").lower() == "response":
                selected_indices.append(index)
                responses.append(
                    read_response(
                        block or b"",
                        fields.get("block-digest"),
                        fields.get("payload-digest"),
                    )
                )
        metadata = rows.drop_columns("block").take(
            pa.array(selected_indices, pa.int64())
        )
        yield metadata.append_column(
            "response", pa.array(responses, _RESPONSE_ARROW_TYPE)
        )


def _parsed_schema() -> StructType:
    fields = [
        field for field in StructType.fromDDL(RECORD_SCHEMA) if field.name != "block"
    ]
    return StructType(fields).add("response", from_arrow_type(_RESPONSE_ARROW_TYPE))


def parse_responses(records: DataFrame) -> DataFrame:
    """Filter ``RECORD_SCHEMA`` rows to responses and corrupt records, replacing ``block`` with a ``response`` struct."""
    return records.select(StructType.fromDDL(RECORD_SCHEMA).names).mapInArrow(
        _parse_response_batches, _parsed_schema()
    )


def read_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's WARC files and parse as ``parse_responses`` does, without copying blocks between processes."""
    return list_warc_files(spark, input_dir).mapInArrow(
        lambda files: _parse_response_batches(records_in_files(files)), _parsed_schema()
    )
