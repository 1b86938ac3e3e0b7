"""WARC archives as a Spark data source, read and written by tasks.

    spark.dataSource.register(WarcSource)
    df.write.format("warc").save(folder)
    spark.read.format("warc").load(folder)

Each record is a gzip member of its own, whose header states its compressed length (the extra
field "sl" of the WARC format). A reader thus decompresses a record's first bytes, parses its
headers, and goes on to the next record without decompressing a payload that nobody asked for:
filters on header columns are applied there, and a schema without ``payload`` needs no payload.
Members without that field, from other tools, are read to their end.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from reelflow.llm.storage import open_store

# Columns and the record headers they come from.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "warc_date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD_BYTES, _SPLIT_BYTES, _BATCH_BYTES = 4096, 64 << 20, 8 << 20
_MANIFEST = "_archives-"


def _line(value: str) -> str:
    """A header value without control characters, which would end the header."""
    return quote(value, safe="".join(map(chr, range(32, 127))))


def record(row: dict) -> bytes:
    """One record. A revisit keeps the HTTP headers of its payload, with the length, but not the
    payload itself. Without a ``warc_date``, the record is dated now."""
    payload = row["payload"] or b""
    digest = row.get("payload_digest") or hashlib.sha256(payload).hexdigest()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    values = {**row, "payload_digest": f"sha256:{digest}", "warc_date": row.get("warc_date") or now,
              "record_id": f"<{row.get('record_id') or uuid.uuid4().urn}>",
              "refers_to": f"<{row['refers_to']}>" if row.get("refers_to") else None}
    lines = ["WARC/1.1", *(f"{header}: {_line(values[name])}" for name, header in HEADERS.items() if values.get(name))]
    lines += [f"WARC-Profile: {_REVISIT_PROFILE}"] * revisit
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def compress(data: bytes, level: int) -> bytes:
    """A gzip member with its skip lengths."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    extra = b"sl" + struct.pack("<HII", 8, len(body) + 32, len(data) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def parse_headers(data: bytes) -> tuple[dict[str, str], int]:
    """Record headers by lower-case name, and where the block starts."""
    end = data.index(b"\r\n\r\n") + 4
    lines = data[:end - 4].decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, end


class _Written(WriterCommitMessage):
    def __init__(self, files: list[dict]):
        self.files = files


class WarcWriter(DataSourceArrowWriter):
    """One archive per task. Each job writes a list of its archives when all tasks are done, which names
    the files of the attempts that counted. A folder holds the archives of all its lists."""

    def __init__(self, folder: str, level: int):
        self.folder, self.level = folder, level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, root = open_store(self.folder)
        store.create_dir(root, recursive=True)
        path, size, splits, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, [0], None
        for batch in iterator:
            out = out or store.open_output_stream(path, compression=None)
            for start in range(0, len(batch), 100):
                for row in batch.slice(start, 100).to_pylist():
                    if size - splits[-1] >= _SPLIT_BYTES:
                        splits.append(size)
                    member = compress(record(row), self.level)
                    out.write(member)
                    size += len(member)
        if out:
            out.close()
        return _Written([{"path": path, "splits": [*splits, size]}] if size else [])

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, root = open_store(self.folder)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{_MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())


class _Part(InputPartition):
    def __init__(self, path: str, start: int, end: int):
        self.path, self.start, self.end = path, start, end


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType):
        self.folder, self.columns = folder, schema.names
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take comparisons of header columns with given values; Spark applies the others."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) else None
            if name in HEADERS and isinstance(f, (EqualTo, In)):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        """A partition for each stretch of about 64 MB that starts at a record, or for each file
        in a folder of other archives."""
        from pyarrow import fs

        store, root = open_store(self.folder)
        found = store.get_file_info(fs.FileSelector(root))
        lists = [x.path for x in found if x.base_name.startswith(_MANIFEST)]
        files = [] if lists else [{"path": x.path, "splits": [0, x.size]} for x in found if x.path.endswith(".warc.gz")]
        for path in lists:
            with store.open_input_stream(path) as file:
                files += json.loads(file.read())
        return [_Part(f["path"], a, b) for f in files for a, b in zip(f["splits"], f["splits"][1:])] or [_Part("", 0, 0)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, kinds.get(c, pa.string())) for c in self.columns])
        rows, size = [], 0
        for row in self._records(partition):
            rows.append({c: row[c] for c in self.columns})
            size += 500 + len(row["payload"] or b"")
            if size > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, part: _Part) -> Iterator[dict]:
        if part.start == part.end:
            return
        with open_store(self.folder)[0].open_input_file(part.path) as file:
            at = part.start
            while at < part.end:
                head = file.read_at(_HEAD_BYTES, at)
                length = struct.unpack("<I", head[16:20])[0] if head[3] & 4 and head[12:14] == b"sl" else None
                unpack = zlib.decompressobj(31)
                data = unpack.decompress(head)
                read = at + len(head)
                while b"\r\n\r\n" not in data and not unpack.eof:
                    more = file.read_at(_HEAD_BYTES, read)
                    data, read = data + unpack.decompress(more), read + len(more)
                headers, start = parse_headers(data)
                row = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
                for name in ("record_id", "refers_to"):
                    row[name] = row[name] and row[name].strip("<>")
                row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
                keep = all(row[name] in values for name, values in self.wanted.items())
                need = keep and row["record_type"] != "revisit" and {"payload", "payload_bytes"} & {*self.columns}
                if length is None or need:
                    pieces = [data]
                    while not unpack.eof:
                        more = file.read_at(min(1 << 20, at + length - read) if length else 1 << 16, read)
                        if not more:
                            raise ValueError(f"{part.path} ends within a record")
                        pieces.append(unpack.decompress(more))
                        read += len(more)
                    data, length = b"".join(pieces), read - len(unpack.unused_data) - at
                at += length
                if keep:
                    yield {**row, **self._payload(row, data[start:start + int(headers["content-length"])])}

    def _payload(self, row: dict, block: bytes) -> dict:
        """The payload behind the HTTP headers; of a revisit, only its length is known. A payload that
        doesn't match its digest is an error."""
        http, _, payload = block.partition(b"\r\n\r\n")
        if row["record_type"] == "revisit" or not {"payload", "payload_bytes"} & {*self.columns}:
            lengths = [x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            return {"payload": None, "payload_bytes": int(lengths[0]) if lengths else None}
        if row["payload_digest"] and len(row["payload_digest"]) == 64 and (
                hashlib.sha256(payload).hexdigest() != row["payload_digest"]):
            raise ValueError(f"payload of {row['record_id']} doesn't match its digest")
        return {"payload": payload, "payload_bytes": len(payload)}


class WarcSource(DataSource):
    """Options: ``path``, the folder of the archives; ``level``, gzip level when writing (1)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options["path"], int(self.options.get("level", 1)))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write (record_type, payload) and any other columns of ``SCHEMA`` as new archives."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str, schema: str = SCHEMA) -> DataFrame:
    """Records with the columns of ``schema``. Lets Python data sources take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(schema).load(folder)
