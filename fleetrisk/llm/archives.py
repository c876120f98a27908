"""Converting legacy ARC crawl archives to WARC.

An ARC file starts with a version block, whose second line names the version
that its record headers follow. Version 1 headers have five fields, version 2
headers ten; the last is always the record's declared length. Each record
becomes a WARC record with the identifier, date, type and digests that ARC
lacks. Payloads seen before become ``revisit`` records without a body.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.store import saved, work_folder

#: Fields after the URL in a record's header line, by ARC version.
ARC_FIELDS = {
    1: ("ip", "date", "mime", "length"),
    2: ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
IDS = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the name space for URLs
SEGMENT = 8 << 20
CHUNK = 1 << 14
MANIFEST = "path string, offset long, size long"
RECORD = "archive long, record int, record_type string, url string, date string, record_id string, payload binary, payload_bytes long, payload_digest string, refers_to long"


@dataclass
class ArcRecord:
    url: str
    fields: dict[str, str]
    content: bytes

    @property
    def http_head(self) -> int:
        """Length of the HTTP status line and headers, 0 for other protocols."""
        if not self.content.startswith(b"HTTP/"):
            return 0
        ends = [at + len(gap) for gap in (b"\r\n\r\n", b"\n\n") if (at := self.content.find(gap)) >= 0]
        return min(ends, default=len(self.content))


def parse_arc(data: bytes) -> Iterator[ArcRecord]:
    """All records of an ARC file but its version block. Raises ValueError where a header or length is wrong."""
    version, at = 1, 0
    while at < len(data):
        if data[at:at + 1] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        if end < 0:
            raise ValueError("an ARC header has no end")
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        names = ARC_FIELDS[1 if line.startswith("filedesc:") else version]
        url, *values = line.rsplit(" ", len(names))
        fields = dict(zip(names, values))
        if len(values) != len(names) or not fields["length"].isdigit():
            raise ValueError(f"not an ARC version {version} header: {line[:200]}")
        at = end + 1 + int(fields["length"])
        if at > len(data):
            raise ValueError(f"an ARC record is shorter than declared: {line[:200]}")
        if url.startswith("filedesc:"):
            version = int(data[end + 1:end + 2])
        else:
            yield ArcRecord(url, fields, data[end + 1:at])


def warc_date(arc_date: str) -> str:
    """``20240131120000`` as ``2024-01-31T12:00:00Z``; digits that are missing count from the start of the period."""
    d = arc_date.ljust(14, "0") if len(arc_date) >= 8 else (arc_date + "00000101000000"[len(arc_date):])
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(arc: ArcRecord, archive: int, number: int, refers_to: int | None) -> bytes:
    """One WARC record, as a gzip member of its own."""
    head = arc.http_head
    payload, kind = arc.content[head:], "response" if head or arc.url.startswith("dns:") else "resource"
    block = arc.content if refers_to is None else arc.content[:head]
    lines = {
        "WARC-Type": kind if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(IDS, f'{archive}/{number}/{arc.url}')}>",
        "WARC-Date": warc_date(arc.fields["date"]),
        "WARC-Target-URI": arc.url,
        "WARC-IP-Address": arc.fields["ip"],
        "Content-Type": "application/http; msgtype=response" if head else arc.fields["mime"],
        "WARC-Payload-Digest": _sha1(payload),
        "WARC-Block-Digest": _sha1(block),
        "X-Payload-Length": str(len(payload)),
        "X-Source-Archive": f"{archive} {number}",
    }
    if refers_to is not None:
        lines["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        lines["X-Refers-To-Archive"] = str(refers_to)
    header = "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + header.encode() + block + b"\r\n\r\n") + packer.flush()


def read_warc(data: bytes) -> Iterator[tuple]:
    """Records of a run of gzip members, as rows of `RECORD`; a payload that differs from its digest raises ValueError."""
    at = 0
    while at < len(data):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not (chunk := data[at:at + CHUNK]):
                raise ValueError("a WARC record ends early")
            parts.append(member.decompress(chunk))
            at += len(chunk)
        at -= len(member.unused_data)
        header, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        block, revisit = rest[:int(fields["Content-Length"])], fields["WARC-Type"] == "revisit"
        payload = None if revisit else block[ArcRecord("", {}, block).http_head:]
        if payload is not None and _sha1(payload) != fields["WARC-Payload-Digest"]:
            raise ValueError(f"damaged payload: {fields['WARC-Target-URI'][:200]}")
        archive, number = map(int, fields["X-Source-Archive"].split())
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        refers_to = int(fields["X-Refers-To-Archive"]) if revisit else None
        yield (archive, number, fields["WARC-Type"], fields["WARC-Target-URI"], fields["WARC-Date"], fields["WARC-Record-ID"], payload, int(fields["X-Payload-Length"]), digest, refers_to)


def _payloads(archives: DataFrame) -> DataFrame:
    """Length and digest of every record's payload."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(a, n, len(r.content) - r.http_head, hashlib.sha1(memoryview(r.content)[r.http_head:]).digest())
                    for a, data in zip(*(c.to_pylist() for c in batch.columns)) for n, r in enumerate(parse_arc(data))]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["archive", "record", "size", "digest"])

    return archives.mapInArrow(digest, "archive long, record int, size long, digest binary")


def convert_archives(archives: DataFrame, folder: str | None = None, min_revisit_bytes: int = 1000) -> DataFrame:
    """Write every record of the ARC files as WARC; returns the manifest of the WARC files' segments.

    ``archives`` has the columns ``archive`` (a unique long) and ``content``
    (the file's bytes; null counts as empty); others are ignored. Of records
    with equal payloads of at least ``min_revisit_bytes``, the one in the
    archive with the largest number is written whole and the others refer to
    it. Payloads are compared by SHA-1 and length; only those two are shuffled.
    """
    folder = folder or work_folder(archives.sparkSession, "archives")
    files = archives.select("archive", F.coalesce("content", F.lit(b"")).alias("content"))
    payloads = saved(_payloads(files).where(F.col("size") >= min_revisit_bytes), f"{folder}/payloads")
    latest = payloads.groupBy("digest", "size").agg(F.max(F.struct("archive", "record")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    repeats = payloads.join(latest, ["digest", "size"]).where(F.struct("archive", "record") != F.col("kept"))
    revisits = repeats.groupBy("archive").agg(F.map_from_entries(F.collect_list(F.struct("record", "kept.archive"))).alias("revisits"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out_files, root = FileSystem.from_uri(folder)
        out_files.create_dir(root, recursive=True)
        path, rows, start = f"{root}/{uuid.uuid4().hex}.warc.gz", [], 0
        with out_files.open_output_stream(path, compression=None) as out:
            for archive, data, known in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
                known = dict(known or ())
                for number, record in enumerate(parse_arc(data)):
                    out.write(warc_record(record, archive, number, known.get(number)))
                    if out.tell() - start >= SEGMENT:
                        rows.append((path, start, out.tell() - start))
                        start = out.tell()
            if out.tell() > start:
                rows.append((path, start, out.tell() - start))
        columns = list(zip(*rows)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["path", "offset", "size"])

    return saved(files.join(revisits, "archive", "left").select("archive", "content", "revisits").mapInArrow(write, MANIFEST), f"{folder}/manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """All records of the WARC files that a manifest names, with the columns of `RECORD`; revisits have no payload."""
    names = [c.split()[0] for c in RECORD.split(", ")]
    kinds = (pa.int64(), pa.int32(), *[pa.string()] * 4, pa.binary(), pa.int64(), pa.string(), pa.int64())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with files.open_input_file(row["path"]) as file:
                records = list(read_warc(file.read_at(row["size"], row["offset"])))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*records), kinds)], names)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, RECORD)
