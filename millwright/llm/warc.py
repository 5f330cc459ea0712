"""Web archives inside ZIP packages: writing them, and reading records by range.

A package holds two stored (uncompressed) members: an archive of records, each
compressed on its own, and an index with the length of each record.  The reader parses
the ZIP and ZIP64 directories itself, so a record is one range of the package file and
nothing is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import struct
import uuid
import zipfile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import in_slices, record_batch, stored
from millwright.session import work_path

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.txt"
_READ_AT_ONCE = 8 << 20


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a package; plain paths are local to the shared folder."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


# -- writing ---------------------------------------------------------------------------

def record(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC record; a revisit keeps the HTTP header (with the payload's length) and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "") or "about:blank"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def write_packages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   revisit_from: int = 1000) -> DataFrame:
    """Write one record per row into packages in the shared work folder; returns their paths.

    Of rows with equal payloads of at least ``revisit_from`` bytes, the one with the
    largest id is a response and the others refer to it.  A NULL payload is empty.  A row
    with a NULL id never stands for others.  Rows that repeat the largest id are responses too.

    A task names its package afresh on every attempt, and only packages named in the
    returned table count, so a lost executor leaves nothing half-written in the result.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    long = F.octet_length("payload") >= revisit_from
    originals = stored(rows.where(long & F.col("page_id").isNotNull()).groupBy(F.sha1("payload").alias("digest"))
                       .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                       .where("copies > 1").drop("copies"), "originals")
    rows = rows.withColumn("digest", F.sha1("payload")).alias("r").join(
        originals.alias("o"), (F.col("r.digest") == F.col("o.digest")) & long, "left").select(
        "page_id", "url", "payload", "r.digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))
    folder = work_path(pages.sparkSession, "packages")

    def run(batches):
        out = None
        lengths: list[int] = []
        for part in in_slices(batches, 500):
            for row in part.to_pylist():
                if out is None:
                    path = f"{folder}-{uuid.uuid4().hex}.wacz"
                    files, local = locate(path)
                    out = files.open_output_stream(local)
                    package = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED)
                    archive = package.open(ARCHIVE, "w", force_zip64=True)
                data = gzip.compress(record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"]),
                                     4, mtime=0)
                archive.write(data)
                lengths.append(len(data))
        if out is not None:
            archive.close()
            package.writestr(INDEX, "\n".join(map(str, lengths)))
            package.close()
            out.close()
            yield pa.record_batch([pa.array([path]), pa.array([len(lengths)], pa.int64())], names=["path", "records"])

    return stored(rows.mapInArrow(run, "path string, records long"), "package-list")


# -- reading ---------------------------------------------------------------------------

def members(file) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file lie: name to (offset, length).

    Reads the end record, the ZIP64 end record where there is one, the central directory,
    and the local header of each member.  Compressed members are not listed.
    """
    size = file.size()
    tail_at = max(0, size - 66_000)
    file.seek(tail_at)
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, at = struct.unpack("<10xHII", tail[end:end + 20])
    if b"PK\x06\x07" == tail[max(0, end - 20):end][:4]:
        file.seek(struct.unpack("<8xQ", tail[end - 20:end - 4])[0])
        count, length, at = struct.unpack("<32xQQQ", file.read(56))
    file.seek(at)
    directory, found, position = file.read(length), {}, 0
    for _ in range(count):
        method, packed, plain, name_size, extra_size, comment_size, start = struct.unpack(
            "<4x2x2x2xH2x2x4xIIHHH2x2x4xI", directory[position:position + 46])
        name = directory[position + 46:position + 46 + name_size].decode()
        extra = directory[position + 46 + name_size:position + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: the fields that did not fit, in this order
                wide = list(struct.unpack(f"<{width // 8}Q", extra[4:4 + width // 8 * 8]))
                plain = wide.pop(0) if plain == 0xFFFFFFFF else plain
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                start = wide.pop(0) if start == 0xFFFFFFFF else start
            extra = extra[4 + width:]
        if method == zipfile.ZIP_STORED:
            file.seek(start)
            header = struct.unpack("<26xHH", file.read(30))
            found[name] = (start + 30 + sum(header), packed)
        position += 46 + name_size + extra_size + comment_size
    return found


def parse_record(data: bytes) -> tuple:
    """(id, type, refers_to, payload length, payload's SHA-1, payload) of a compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(v) if (v := fields.get(name, "")[10:-1]) else None
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "response" and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return page("WARC-Record-ID"), fields["WARC-Type"], page("WARC-Refers-To"), length, digest, payload


def read_packages(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of packages (column ``path``): ``page_id``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and, if asked for, ``payload`` (empty in revisits).

    Each response's payload is checked against its length and digest.  One step reads the
    directories and indexes, the next reads blocks of records, so a large package is
    shared among tasks.
    """
    tasks = max(packages.sparkSession.sparkContext.defaultParallelism, packages.count())
    blocks = pa.schema([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))])

    def index(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, local = locate(path)
                with files.open_input_file(local) as file:
                    found = members(file)
                    start = found[ARCHIVE][0]
                    file.seek(found[INDEX][0])
                    rows, block, size = [], [], 0
                    for length in map(int, file.read(found[INDEX][1]).split()):
                        block.append(length)
                        size += length
                        if size >= _READ_AT_ONCE:
                            rows.append((path, start, block))
                            start, block, size = start + size, [], 0
                    if block:
                        rows.append((path, start, block))
                yield record_batch(blocks, *zip(*rows))

    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    keep = len(names) - (not with_payload)
    schema = pa.schema(list(zip(names, kinds))[:keep])

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                files, local = locate(row["path"])
                with files.open_input_file(local) as file:
                    file.seek(row["start"])
                    data, at, rows = memoryview(file.read(sum(row["lengths"]))), 0, []
                for length in row["lengths"]:
                    rows.append(parse_record(data[at:at + length])[:keep])
                    at += length
                yield record_batch(schema, *zip(*rows))

    return (packages.select("path").repartition(tasks, "path")
            .mapInArrow(index, "path string, start long, lengths array<long>")
            .repartition(tasks, "path", "start")
            .mapInArrow(read, "page_id long, record_type string, refers_to long, payload_bytes long, "
                              "payload_digest string" + ", payload binary" * with_payload))
