"""WARC archives: write pages, rewrite whole-file gzip streams record by record, read by offset.

Many tools write an archive as one gzip stream, which can only be read from its
start. The normaliser inflates such a file once, writes every record as a gzip
member of its own, and keeps an index of offsets beside it, so that any record
can be read alone. On the way it turns repeated payloads into revisit records.

Files go through pyarrow's file systems, so a folder can be any URI they know.
Every attempt of a task writes files of its own, and only those that its result
names are ever read: a lost executor leaves files behind but no wrong records.

Defined results: null payloads are empty; a payload's response is its record with
the smallest id, and records that repeat that id are responses too; records
without an id refer to the response like others, and are responses where all
lack one.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.tables import stored

LEVEL = 3
#: The profile of revisit records whose payload has the same digest, as the WARC 1.1 standard names it.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
BREAK = b"\r\n"
GZIP = 31  # zlib's window setting for gzip framing


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(fields: dict[str, str], payload: bytes) -> bytes:
    lines = [f"{name}: {value}".replace("\r", " ").replace("\n", " ").encode() for name, value in fields.items()]
    head = BREAK.join([b"WARC/1.1", *lines, b"Content-Length: %d" % len(payload)])
    return head + BREAK * 2 + payload + BREAK * 2


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   payload: str = "html") -> DataFrame:
    """Write one whole-file gzip archive per task; (archive, number, page_id, digest, bytes) of every record."""

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _place(folder)
        system.create_dir(path, recursive=True)
        name, number, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        packer = zlib.compressobj(LEVEL, wbits=GZIP)
        for batch in batches:
            rows = []
            for key, address, text in zip(batch["page_id"], batch["url"], batch["payload"]):
                data = text.encode()
                digest = payload_digest(data)
                out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                out.write(packer.compress(record_bytes({
                    "WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{'' if key is None else key}>",
                    "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": address,
                    "WARC-Payload-Digest": f"sha1:{digest}"}, data)))
                rows.append((name, number, key, digest, len(data)))
                number += 1
            yield pd.DataFrame(rows, columns=["archive", "number", "page_id", "digest", "bytes"])
        if out:
            out.write(packer.flush())
            out.close()

    rows = pages.select(F.col(page_id).cast("string").alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    kind = pages.schema[page_id].dataType.simpleString()
    done = stored(rows.mapInPandas(written, "archive string, number long, page_id string, digest string, bytes long"),
                  "warc-records")
    return done.withColumn("page_id", F.col("page_id").cast(kind))


def read_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, payload) of each record in a gzip stream of one or many members, inflated once."""
    unpacker, held = zlib.decompressobj(GZIP), bytearray()

    def inflated() -> Iterator[bytes]:
        nonlocal unpacker
        for chunk in chunks:
            while chunk:
                yield unpacker.decompress(chunk)
                chunk = unpacker.unused_data
                if unpacker.eof:
                    unpacker = zlib.decompressobj(GZIP)

    source = inflated()
    while True:
        while (end := held.find(BREAK * 2)) < 0 or not held.strip():
            more = next(source, None)
            if more is None:
                if held.strip():
                    raise ValueError("the archive ends inside a record")
                return
            held += more
        head = bytes(held[:end]).strip().decode()
        if not head:  # blank lines between records
            del held[:end + 4]
            continue
        fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
        size = int(fields["Content-Length"])
        while len(held) < end + 4 + size:
            more = next(source, None)
            if more is None:
                raise ValueError("the archive ends inside a record")
            held += more
        yield fields, bytes(held[end + 4:end + 4 + size])
        del held[:end + 4 + size]


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite archives with one gzip member per record and a sidecar index; (archive) of the new files.

    Input rows are (archive, revisits), revisits being (number, refers_to) of the
    records to keep without their payload. The index is a file of JSON lines,
    [offset, length], named like its archive with `.idx` added.
    """

    def rewritten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (old_system, old), (system, new) = _place(source), _place(target)
        system.create_dir(new, recursive=True)
        for batch in batches:
            names = []
            for archive, revisits in zip(batch["archive"], batch["revisits"]):
                refers = {r["number"]: r["refers_to"] for r in revisits}
                name, offset, index = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with old_system.open_input_stream(f"{old}/{archive}", compression=None) as stream, \
                        system.open_output_stream(f"{new}/{name}", compression=None) as out:
                    for number, (fields, payload) in enumerate(read_records(iter(lambda: stream.read(CHUNK), b""))):
                        size = fields.pop("Content-Length")
                        if number in refers:
                            fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{refers[number]}>",
                                       "WARC-Profile": SAME_PAYLOAD, "X-Payload-Length": size}
                            payload = b""
                        packer = zlib.compressobj(LEVEL, wbits=GZIP)
                        member = packer.compress(record_bytes(fields, payload)) + packer.flush()
                        out.write(member)
                        index.append([offset, len(member)])
                        offset += len(member)
                with system.open_output_stream(f"{new}/{name}.idx", compression=None) as out:
                    out.write("".join(json.dumps(x) + "\n" for x in index).encode())
                names.append(name)
            yield pd.DataFrame({"archive": names})

    return stored(archives.mapInPandas(rewritten, "archive string"), "warc-archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of normalised archives, each read alone through the index."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _place(folder)
        for batch in batches:
            for archive in batch["archive"]:
                with system.open_input_stream(f"{path}/{archive}.idx", compression=None) as stream:
                    index = [json.loads(line) for line in stream.read().splitlines()]
                rows = []
                with system.open_input_file(f"{path}/{archive}") as file:
                    for offset, length in index:
                        (fields, payload), = read_records(iter([file.read_at(length, offset)]))
                        whole = fields["WARC-Type"] == "response"
                        rows.append((fields["WARC-Record-ID"][10:-1] or None,
                                     len(payload) if whole else int(fields["X-Payload-Length"]),
                                     payload_digest(payload) if whole else fields["WARC-Payload-Digest"][5:],
                                     fields["WARC-Type"], None if whole else fields["WARC-Refers-To"][10:-1]))
                yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return archives.mapInPandas(read, "page_id string, payload_bytes long, payload_digest string, record_type string, "
                                      "refers_to string")


def archive_pages(pages: DataFrame, folder: str, page_id: str = "page_id", least_bytes: int = 0, **columns) -> DataFrame:
    """Archive pages with repeated payloads stored once, and read every record back."""
    records = write_archives(pages, f"{folder}/streams", page_id, **columns)
    firsts = (records.where(F.col("bytes") >= least_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = (records.join(firsts, "digest").where(F.col("refers_to").isNotNull()
                                                     & ~F.col("page_id").eqNullSafe(F.col("refers_to")))
                .groupBy("archive").agg(F.collect_list(F.struct("number", F.col("refers_to").cast("string").alias("refers_to")))
                                        .alias("revisits")))
    archives = records.select("archive").distinct().join(revisits, "archive", "left")
    archives = stored(archives.withColumn("revisits", F.coalesce(
        "revisits", F.array().cast("array<struct<number:bigint,refers_to:string>>"))), "warc-revisits")
    tasks = max(archives.count(), 1)
    new = normalise_archives(archives.repartition(tasks), f"{folder}/streams", f"{folder}/records")
    kind = pages.schema[page_id].dataType.simpleString()
    back = read_archives(new.repartition(tasks), f"{folder}/records")
    return back.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})
