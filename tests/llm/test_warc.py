"""Test WARC I/O and WAT/WET derivatives. All responses are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import json
import zlib
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest

from marketframe.llm.http_responses import read_response
from marketframe.llm.warc_derivatives import build_derivatives, derive_records
from marketframe.llm.warc_files import (
    RECORD_SCHEMA,
    get_header_field,
    read_warc,
    write_warc,
)
from tests.building import table
from tests.llm.building import prose, collect_sorted_rows, with_clashing_columns

PAGE = '<title>A &amp; B</title><base href="http://h.example/a/"><p>Café <a HREF=b?x=1&amp;y>on</a><script>no</script>'


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def http_response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def warc_record(
    name: str, block: bytes, *extra_headers: str, kind: str = "response"
) -> bytes:
    headers = [
        f"warc-type: {kind}",
        f"WARC-Record-ID: <urn:{name}>",
        "WARC-Date: 2025-01-02T03:04:05Z",
        *extra_headers,
    ]
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def record_at(row: dict) -> tuple[dict, bytes]:
    """Read and validate one record by its file offset and length, independently of the library's reader."""
    file_bytes = Path(row["warc_file"].removeprefix("file:")).read_bytes()
    record_bytes = gzip.decompress(
        file_bytes[row["warc_offset"] : row["warc_offset"] + row["warc_length"]]
    )
    header_bytes, _, remainder = record_bytes.removeprefix(b"WARC/1.1\r\n").partition(
        b"\r\n\r\n"
    )
    headers = BytesHeaderParser().parsebytes(header_bytes)
    block = remainder.removesuffix(b"\r\n\r\n")
    assert headers.get_all("Content-Length") == [str(len(block))] and headers[
        "WARC-Block-Digest"
    ] == sha1(block)
    return dict(headers), block


def test_reads_plain_and_gzipped_files_and_reports_corruption(spark, tmp_path):
    blocks = [b"", b"\r\n\r\nWARC/1.0\r\n\x00\xff", prose(0, 40_000).encode()]
    records = [warc_record(str(i), block) for i, block in enumerate(blocks)]
    members = list(map(gzip.compress, records))
    files = {
        "plain 100%.warc": (b"".join(records), blocks),
        "members.warc.gz": (b"".join(members), blocks),
        "whole.warc.gz": (gzip.compress(b"".join(records)), blocks),
        "empty.warc": (b"", []),
        "cut.warc": (b"".join(records)[:-9], [*blocks[:2], None]),
        "cut.warc.gz": (b"".join(members)[:-99], [*blocks[:2], None]),
        "noise.warc.gz": (
            members[0] + b"not gzip" + members[1],
            [blocks[0], None, blocks[1]],
        ),
        "torn.warc.gz": (
            members[0] + members[2][:5000] + members[1],
            [blocks[0], None, blocks[1]],
        ),
        "length.warc": (
            records[1].replace(b"Length: 16", b"Length: 2") + records[2],
            [None, blocks[2]],
        ),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    rows = read_warc(spark, str(tmp_path)).collect()
    for name, (_, expected) in files.items():
        file_rows = [row for row in rows if row.warc_file.endswith(name)]
        assert [row.block for row in file_rows] == expected, name
        assert all(
            (row.block is None) == (row.problem is not None) for row in file_rows
        )
        if segments := {"members.warc.gz": members, "plain 100%.warc": records}.get(
            name
        ):
            assert [row.warc_offset for row in file_rows] == [
                0,
                len(segments[0]),
                len(segments[0] + segments[1]),
            ]


def test_records_round_trip_unchanged(spark, output):
    rows = [
        (
            "warc.gz",
            f"Content-Length: 1\r\nWARC-Type: resource\r\nX: {n}",
            bytes(range(n)),
        )
        for n in range(200)
    ]
    rows += [
        (None, "WARC-Type: resource\r\nX: 200", None),
        ("warc.gz", None, b"no header"),
    ]
    index = write_warc(
        table(spark, "suffix string, header string, block binary", rows).repartition(3),
        output,
    )
    expected = {str(i): bytes(range(i % 200)) for i in range(201)}
    written_records = [record_at(row) for row in index.dropna().toArrow().to_pylist()]
    assert {
        headers["X"]: block for headers, block in written_records
    } == expected and index.count() == 202
    actual = collect_sorted_rows(
        read_warc(spark, output), get_header_field("header", "x"), "block"
    )
    assert [name for name, _ in actual[:3]] == [None] * 3 and dict(
        actual[3:]
    ) == expected
    with pytest.raises(FileExistsError):
        write_warc(index, output)


GZIPPED_BODY = gzip.compress("é".encode())


@pytest.mark.parametrize(
    "block, text, problem",
    [
        (http_response(b"<p>a</p>b"), "a\nb", None),
        (
            http_response(
                "é".encode("cp1252"), "Content-Type: text/plain; charset=Windows-1252"
            ),
            "é",
            None,
        ),
        (
            http_response(
                '<meta charset="koi8-r">ж'.encode("koi8-r"), "content-type: text/html"
            ),
            "ж",
            None,
        ),
        (
            http_response("é".encode(), "Content-Type: text/html; charset=unheard-of"),
            "é",
            None,
        ),
        (http_response(zlib.compress(b"a"), "Content-Encoding: deflate"), "a", None),
        (
            http_response(
                b"2;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n"
                % (GZIPPED_BODY[:2], len(GZIPPED_BODY) - 2, GZIPPED_BODY[2:]),
                "Transfer-Encoding: chunked",
                "Content-Encoding: gzip",
            ),
            "é",
            None,
        ),
        (http_response(b"\x89PNG", "Content-Type: image/png"), None, None),
        (
            http_response(b"?", "Content-Encoding: br"),
            None,
            "unsupported content encoding: br",
        ),
        (b"", None, "not an HTTP response"),
    ],
)
def test_payloads_are_decoded(block, text, problem):
    response = read_response(block)
    assert (response.get("text"), response.get("problem")) == (text, problem)


def test_derived_records_reference_source_and_preserve_headers_and_digests(
    spark, tmp_path, output
):
    block = http_response(PAGE.encode(), "Set-Cookie: a", "Set-Cookie: b")
    uri = "http://h.example/"
    digest = "sha256:" + hashlib.sha256(PAGE.encode()).hexdigest()
    request = warc_record("request", b"GET / HTTP/1.1\r\n\r\n", kind="request")
    page = warc_record(
        "page",
        block,
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: {digest}",
        "X-Own: 1",
    )
    image = warc_record(
        "image",
        http_response(b"changed", "Content-Type: image/png"),
        f"WARC-Block-Digest: {sha1(b'original')}",
    )
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.warc").write_bytes(request + page + image + b"WARC/")

    index = build_derivatives(spark, f"{tmp_path}/crawl", output).toArrow().to_pylist()
    assert [
        (row["refers_to"], row["record_type"], row["digests_match"], row["problem"])
        for row in index
    ] == [
        ("<urn:page>", "metadata", True, None),
        ("<urn:page>", "conversion", True, None),
        ("<urn:image>", "metadata", False, None),
        (None, None, None, "file ends inside a record"),
    ]
    (wat_headers, wat_block), (wet_headers, wet_block), (image_wat_headers, _) = map(
        record_at, index[:3]
    )
    for headers in (wat_headers, wet_headers):
        assert (headers["WARC-Refers-To"], headers["WARC-Target-URI"]) == (
            "<urn:page>",
            uri,
        )
        assert (
            headers["WARC-Source-Payload-Digest"],
            headers["WARC-Source-Block-Digest"],
        ) == (digest, sha1(block))
        assert headers["WARC-Date"] == "2025-01-02T03:04:05Z"
    assert (
        wat_headers["WARC-Record-ID"]
        != wat_headers["WARC-Concurrent-To"]
        == wet_headers["WARC-Record-ID"]
    )
    assert (
        image_wat_headers["WARC-Source-Block-Digest"] == sha1(b"original")
        and wet_block.decode() == "Café on"
    )

    metadata = json.loads(wat_block)
    assert metadata["container"] == {"file": "a.warc", "offset": len(request)}
    assert {"name": "X-Own", "value": "1"} in metadata["warc_headers"] and len(
        metadata["warc_headers"]
    ) == 7
    assert metadata["http_headers"] == [
        {"name": "Set-Cookie", "value": value} for value in "ab"
    ]
    assert (metadata["title"], metadata["links"]) == (
        "A & B",
        ["http://h.example/a/b?x=1&y"],
    )
    assert metadata["payload_digest"] == digest and image_wat_headers[
        "WARC-Source-Payload-Digest"
    ] == sha1(b"changed")
    assert sorted(path.name.partition(".")[2] for path in Path(output).glob("*.*")) == [
        "warc.wat.gz",
        "warc.wet.gz",
    ]


def test_derivation_handles_edge_case_records_and_empty_input(spark, output):
    long_text = prose(0, 100_000).encode()
    rows = [
        (None, None, None, None),
        ("f", 0, "WARC-Type: response", None),
        *[("f", 1, "WARC-Type: response", http_response(b""))] * 2,
        (
            "f",
            2,
            "WARC-Type: response",
            http_response(long_text, "Content-Type: text/plain"),
        ),
    ]
    derived_df = derive_records(
        with_clashing_columns(table(spark, RECORD_SCHEMA, rows))
    )
    actual = collect_sorted_rows(derived_df, "record_type", "source_offset", "block")
    assert actual[:3] == [
        ("conversion", 1, b""),
        ("conversion", 1, b""),
        ("conversion", 2, long_text),
    ]
    assert [row[:2] for row in actual[3:]] == [
        ("metadata", offset) for offset in (0, 1, 1, 2)
    ]
    assert write_warc(derive_records(table(spark, RECORD_SCHEMA, [])), output).isEmpty()
    assert build_derivatives(spark, output, f"{output}-derived").isEmpty()
