"""Web archives that other programs wrote. All records here are made up for the tests."""

from __future__ import annotations

import gzip

import pytest

from carerisk.llm import warc

HTTP = b"HTTP/1.1 200 OK\r\n"


def record(*headers: bytes, block: bytes = b"", length: int | None = None) -> bytes:
    size = str(len(block) if length is None else length).encode()
    return b"\r\n".join([b"WARC/1.0", *headers, b"Content-Length: " + size, b"", block, b"", b""])


def response(name: bytes, block: bytes, *headers: bytes) -> bytes:
    return record(b"WARC-Type:response", b"WARC-Record-ID: <" + name + b">", b"content-type:\tapplication/http; msgtype=response", *headers, block=block)


CHUNKED = HTTP + b"Transfer-Encoding: Chunked\r\n\r\n"
BODY = b"4;note=x\r\nWiki\r\nB\r\n pedia\r\nin \r\n0\r\n\r\n"
DIGEST = lambda payload: b"WARC-Payload-Digest: sha1:" + warc.payload_digest(payload).encode()
RECORDS = [
    record(b"WARC-Type: warcinfo", b"WARC-Record-ID: <info>", block=b"software: x\r\n"),
    response(b"latin", HTTP + b"\r\nabc", b"WARC-Target-URI: http://a/caf\xe9", b"WARC-Payload-Digest: sha256:00ff"),
    response(b"chunks", CHUNKED + BODY, DIGEST(b"Wiki pedia\r\nin "), b"WARC-Target-URI: http://a/long", b" er"),
    response(b"chunks-digest", CHUNKED + BODY, DIGEST(BODY)),
    response(b"unmarked", CHUNKED + b"already plain", DIGEST(b"already plain")),
    response(b"wrong", HTTP + b"\r\nabc", DIGEST(b"abd")),
    response(b"last", HTTP + b"\r\n")]
WANT = {
    "info": ("warcinfo", None, None, b"software: x\r\n", None),
    "latin": ("response", "http://a/café", "sha256:00ff", b"abc", None),
    "chunks": ("response", "http://a/long er", warc.payload_digest(b"Wiki pedia\r\nin "), b"Wiki pedia\r\nin ", None),
    "chunks-digest": ("response", None, warc.payload_digest(BODY), b"Wiki pedia\r\nin ", None),
    "unmarked": ("response", None, warc.payload_digest(b"already plain"), b"already plain", None),
    "wrong": ("response", None, warc.payload_digest(b"abd"), b"abc", "the payload doesn't have its digest"),
    "last": ("response", None, None, b"", None)}


@pytest.mark.parametrize("name, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)])
def test_records_of_other_writers(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(b"".join(map(pack, RECORDS)))
    got = warc.read_warc(spark, f"file://{tmp_path}").collect()
    assert {r.record_id: (r.record_type, r.target_uri, r.payload_digest, bytes(r.payload), r.problem) for r in got} == WANT
    assert {r.record_id: r.payload_bytes for r in got} == {name: len(x[3]) for name, x in WANT.items()}
    unread = warc.read_warc(spark, f"file://{tmp_path}", payloads=False).where("record_type = 'response'").collect()
    assert {r.record_id for r in unread} == WANT.keys() - {"info"} and {r.payload for r in unread} == {None}
    with pytest.raises(Exception, match="wrong: the payload doesn't have its digest"):
        warc.read_warc(spark, f"file://{tmp_path}", strict=True).collect()


@pytest.mark.parametrize("payloads", [True, False])
@pytest.mark.parametrize("name, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)])
def test_a_cut_archive_gives_its_whole_records(spark, tmp_path, name, pack, payloads):
    whole = b"".join(map(pack, RECORDS[:3]))
    (tmp_path / name).write_bytes(whole[:-30])
    (tmp_path / f"b{name}").write_bytes(pack(RECORDS[-1]))
    got = {r.record_id: r.problem for r in warc.read_warc(spark, f"file://{tmp_path}", payloads=payloads).collect()}
    cut = got.pop("chunks", None) or got.pop(None)
    assert "ends within" in cut and got == {"info": None, "latin": None, "last": None}


def test_what_is_no_record_is_reported(spark, tmp_path):
    broken = [record(b"WARC-Type: response", block=b"abc").replace(b"Content-Length: 3", b"Content-Length: three"),
              b"<html>\r\n\r\n", b"no line ends here", gzip.compress(b"<html>"), b"\x1f\x8b\x08broken"]
    for i, content in enumerate(broken):
        (tmp_path / f"{i}.warc").write_bytes(content)
    got = warc.read_warc(spark, f"file://{tmp_path}").collect()
    assert len(got) == len(broken) and all(r.problem.startswith("unreadable: ") and r.payload is None for r in got)
    (tmp_path / "empty.warc").write_bytes(b"")
    assert warc.read_warc(spark, f"file://{tmp_path}/empty.warc").count() == 0
