"""WARC archives as a Spark data source.

`spark.read.format("warc")` plans the archives' files into partitions, reads each record's
header first and steps over records that a pushed-down filter rules out.  Records are gzip
members that carry their own length (the "sl" extra field), so a skipped record is not
inflated beyond its header.  `df.write.format("warc")` writes such archives; a manifest
written last names the files of completed tasks, and readers of the folder go by it.

Archives of other writers are read tolerantly: any header encoding and spacing, chunked
bodies, and digests of other kinds, which are not checked.  What is wrong with a record stands
in its column `problem`.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from carerisk.llm.staging import new_folder
from carerisk.sources.tables import read_table

SCHEMA = ("record_type string, record_id string, target_uri string, payload_digest string, refers_to string, "
          "payload_bytes long, payload binary, problem string")

#: The header behind each column that filters may name.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
MANIFEST = "_manifest.json"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

#: The line before each chunk of a body: its size in hexadecimal digits, and extensions.
CHUNK = re.compile(rb"([0-9A-Fa-f]{1,8})[^\r\n]*\r\n")

#: A record whose header goes on beyond this size is unreadable.
HEADER_BYTES = 16 << 20

#: A task begins another archive at this size; files up to it are read together.
FILE_BYTES = 128 << 20


def payload_digest(payload: bytes) -> str:
    """Base-32 SHA-1, as archives name it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(content: bytes) -> bytes:
    """One gzip member with its compressed and plain length in an extra field."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(content) + packer.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff"
    size = len(head) + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, size & 0xFFFFFFFF, len(content) & 0xFFFFFFFF)
    return head + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def _record(record_type: str, record_id: str | None, uri: str | None, refers_to: str | None, payload: bytes) -> bytes:
    block = HTTP if record_type == "revisit" else HTTP + payload
    headers = [("WARC-Type", record_type), ("WARC-Record-ID", f"<{record_id}>" if record_id else None), ("WARC-Date", "1970-01-01T00:00:00Z"),
               ("WARC-Target-URI", "".join(f"%{ord(c):02X}" if c < " " else c for c in uri) if uri else None),
               ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("X-Payload-Length", str(len(payload))),
               ("WARC-Refers-To", f"<{refers_to}>" if refers_to else None), ("WARC-Profile", SAME_PAYLOAD if record_type == "revisit" else None),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers if v is not None).encode() + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceWriter):
    """Writes rows of record_type, record_id, target_uri, refers_to and payload."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        files: list[str] = []
        out = None
        for row in iterator:
            if out is None or out.tell() >= FILE_BYTES:
                if out is not None:
                    out.close()
                files.append(f"{uuid.uuid4().hex}.warc.gz")
                out = store.open_output_stream(f"{root}/{files[-1]}", compression=None)
            out.write(_member(_record(row.record_type, row.record_id, row.target_uri, row.refers_to, bytes(row.payload or b""))))
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{MANIFEST}") as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())


@dataclass
class Files(InputPartition):
    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool, strict: bool):
        self.path, self.payloads, self.strict = path, payloads, strict
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for x in filters:
            name = x.attribute[0] if isinstance(x, (EqualTo, In)) and len(x.attribute) == 1 else None
            if name not in HEADERS:
                yield x
                continue
            values = {x.value} if isinstance(x, EqualTo) else set(x.value)
            self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[Files]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(root)
        if found.type == fs.FileType.File:
            return [Files([root])]
        sizes = {x.path: x.size for x in store.get_file_info(fs.FileSelector(root)) if x.path.endswith((".warc.gz", ".warc"))}
        if store.get_file_info(f"{root}/{MANIFEST}").type == fs.FileType.File:
            with store.open_input_stream(f"{root}/{MANIFEST}") as x:
                names = {f"{root}/{name}" for name in json.loads(x.read())}
            sizes = {k: v for k, v in sizes.items() if k in names}
        groups, room = [], 0
        for name in sorted(sizes):
            if sizes[name] > room:
                groups.append(Files([]))
                room = FILE_BYTES // 8
            groups[-1].names.append(name)
            room -= sizes[name]
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for name in partition.names:
            with store.open_input_file(name) as source:
                for row in self._records(source):
                    rows.append(row)
                    size += len(row[-2] or b"")
                    if size > 8 << 20 or len(rows) == 5000:
                        yield _batch(rows)
                        rows, size = [], 0
        if rows:
            yield _batch(rows)

    def _records(self, source: pa.NativeFile) -> Iterator[tuple]:
        at, end = 0, source.size()
        while at < end:
            source.seek(at)
            part = _Part(source, at)
            row, size, payload, problem = dict.fromkeys(HEADERS), None, None, None
            try:
                fields = _fields(part.until(b"\r\n\r\n"))
                row = _named(fields)
                length = int(fields["content-length"])
                if self._wants(row) and self.payloads and row["record_type"] != "revisit":
                    payload, problem = _payload(fields, row["payload_digest"], part.take(length))
                size = int(fields["x-payload-length"]) if "x-payload-length" in fields else None if payload is None else len(payload)
                following = part.next_record(length if payload is None else 0)
            except (EOFError, KeyError, ValueError, zlib.error) as error:
                payload, problem = None, f"unreadable: {error}"
                following = at + part.size if part.size else end
            if problem and self.strict:
                raise ValueError(f"{row['record_id']}: {problem}")
            if self._wants(row):
                yield (*row.values(), size, payload, problem)
            at = following

    def _wants(self, row: dict[str, str | None]) -> bool:
        return all(row[c] in values for c, values in self.wanted.items())


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; lines that begin with a blank continue the one before."""
    if not head.startswith(b"WARC/"):
        raise ValueError("no record begins here")
    try:
        text = head.decode()
    except UnicodeDecodeError:
        text = head.decode("latin-1")
    lines = text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (x.partition(":") for x in lines) if colon}


def _named(fields: dict[str, str]) -> dict[str, str | None]:
    """The columns that come from headers: ids without brackets, SHA-1 digests without their prefix."""
    row = {c: fields.get(h) for c, h in HEADERS.items()}
    for c in ("record_id", "refers_to"):
        row[c] = row[c] and row[c].strip("<>")
    row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
    return row


def _payload(fields: dict[str, str], digest: str | None, block: bytes) -> tuple[bytes, str | None]:
    """A record's payload, without HTTP headers and chunk marks, and what is wrong with it.

    Some writers take the digest of a chunked body with its marks, so either one will do.
    """
    body = payload = block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, body = block.partition(b"\r\n\r\n")
        chunked = re.search(rb"(?im)^transfer-encoding:[^\r\n]*chunked", head)
        payload = _unchunked(body) if chunked else body
    checked = digest and re.fullmatch("[A-Z2-7]{32}", digest)
    return payload, "the payload doesn't have its digest" if checked and digest not in (payload_digest(payload), payload_digest(body)) else None


def _unchunked(body: bytes) -> bytes:
    """The body without its chunk marks, or as it is where they don't add up (some writers remove them)."""
    parts, at = [], 0
    while mark := CHUNK.match(body, at):
        size = int(mark[1], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[mark.end():mark.end() + size])
        at = mark.end() + size + 2
    return body


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (*[pa.string()] * 5, pa.int64(), pa.binary(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [x.split()[0] for x in SCHEMA.split(", ")])


class _Part:
    """One record, plain or as a gzip member, inflated only as far as it is asked for."""

    STEP = 1 << 10

    def __init__(self, source: pa.NativeFile, at: int):
        self.source, self.at, self.size, self.buffer = source, at, None, b""
        start = source.read(24)
        self.inflater = zlib.decompressobj(31) if start[:2] == b"\x1f\x8b" else None
        if self.inflater and len(start) == 24 and start[3] & 4 and start[12:14] == b"sl":
            self.size = struct.unpack("<I", start[16:20])[0]
        source.seek(at)

    def _more(self, step: int) -> None:
        data = b"" if self.inflater and self.inflater.eof else self.source.read(step)
        if not data:
            raise EOFError("the archive ends within the record")
        self.buffer += self.inflater.decompress(data) if self.inflater else data

    def until(self, mark: bytes) -> bytes:
        while mark not in self.buffer:
            if len(self.buffer) > HEADER_BYTES:
                raise ValueError("its header has no end")
            self._more(max(self.STEP, len(self.buffer)))
        head, _, self.buffer = self.buffer.partition(mark)
        return head

    def take(self, length: int) -> bytes:
        parts, have = [self.buffer], len(self.buffer)
        while have < length:
            self.buffer = b""
            self._more(1 << 16)
            parts.append(self.buffer)
            have += len(self.buffer)
        whole = b"".join(parts)
        self.buffer = whole[length:]
        return whole[:length]

    def next_record(self, rest: int) -> int:
        """Where the next record begins, with `rest` bytes of this one unread."""
        if self.size:
            return self.at + self.size
        if self.inflater is None:
            after = self.source.tell() - len(self.buffer) + rest
            if after > self.source.size():
                raise EOFError("the archive ends within the record")
            return after + 4
        while not self.inflater.eof:
            self.buffer = b""
            self._more(1 << 16)
        return self.source.tell() - len(self.inflater.unused_data)


class WarcDataSource(DataSource):
    """Options: path (a folder or one archive); payloads=false leaves payloads undecoded; strict=true fails on a bad record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() == "true",
                          self.options.get("strict", "false").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, payloads: bool = True, strict: bool = False) -> DataFrame:
    """Records of the archives in a folder; equality filters on headers are pushed down.

    Call this anew for each filter: Spark keeps the filters once pushed to a loaded source,
    also for later queries on the same DataFrame.  A record that can't be read gives a row with
    its `problem`, unless a filter rules it out; where its end is unknown too, the rest of its
    archive is left out.  With `strict` the job fails instead.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payloads", str(payloads).lower()).option("strict", str(strict).lower()).load(path)


def write_pages(pages: DataFrame, path: str) -> None:
    """Archive web pages with columns page_id, url and html (others are ignored).

    Of pages with equal html the one with the smallest id becomes a response, the others
    revisits of it without a payload.  A null html is an empty payload; a page without an
    id gets a record without one and is always a response; repeated rows repeat records.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.where("page_id IS NOT NULL").select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size"))
    first = keyed.groupBy("digest", "size").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).where("first_id <> last_id")
    # A page id with two texts can be a revisit for one of them only, so the text's digest joins too.
    again = keyed.join(first, ["digest", "size"]).where("page_id <> first_id").select("page_id", "digest", "first_id").distinct()
    marked = pages.withColumn("digest", F.sha1("html")).join(again, ["page_id", "digest"], "left")
    page = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    records = marked.select(F.when(F.col("first_id").isNull(), "response").otherwise("revisit").alias("record_type"), page("page_id").alias("record_id"),
                            F.col("url").alias("target_uri"), page("first_id").alias("refers_to"), F.col("html").cast("binary").alias("payload"))
    pages.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def page_records(archive: DataFrame) -> DataFrame:
    """One row per archived page: id, payload size and digest, record type, and the page it revisits."""
    number = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1)
    as_id = lambda c: F.nullif(number(c), F.lit("")).cast("long")
    return archive.select(as_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", as_id("refers_to").alias("refers_to"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the `pages` table and read the archives back, checking every payload's digest."""
    path = new_folder(spark, "warc")
    write_pages(read_table(spark, root, "pages"), path)
    responses = read_warc(spark, path, strict=True).where("record_type = 'response'")
    revisits = read_warc(spark, path, payloads=False, strict=True).where("record_type = 'revisit'")
    sized = responses.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    return page_records(sized.unionByName(revisits))
