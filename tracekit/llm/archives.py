"""Web archives in ZIP packages: written in parallel, and read record by record without unpacking.

A package holds compressed WARC records one after another in a stored member,
``archive/data.warc.gz``, and their places in another, ``indexes/index.cdxj``. A reader takes
the end of the file, finds both members through the central directory (ZIP64 included), and then
reads only the ranges that hold the records wanted.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import accumulate, chain, pairwise

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekit.llm.rows import stage
from tracekit.session import make_dirs, work_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 1_000_000_000
RANGE_BYTES = 4_000_000


def opened(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def record(page: dict, date: str) -> bytes:
    """One compressed WARC record. A revisit has the headers of its response, but no payload."""
    payload = page["payload"]
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    pack = zlib.compressobj(4, wbits=31)
    return pack.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def write_package(path: str, records: Iterator[bytes]) -> int:
    """Write records until the package is full or none is left; returns how many."""
    system, name = opened(path)
    index: list[str] = []
    offset = 0
    with system.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(RECORDS, "w", force_zip64=True) as member:
            for data in records:
                member.write(data)
                index.append(json.dumps({"offset": offset, "length": len(data)}))
                offset += len(data)
                if offset >= ARCHIVE_BYTES:
                    break
        package.writestr(INDEX, "\n".join(index))
    return len(index)


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and size of every stored member, from the central directory at the end of the file."""

    def at(place: int, size: int) -> bytes:
        file.seek(place)
        return file.read(size)

    total = file.size()
    tail_at = max(0, total - 65_557)  # the closing record and its longest comment
    tail = at(tail_at, total - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (size, start):
        locator = at(tail_at + end - 20, 20)
        wide = at(struct.unpack_from("<Q", locator, 8)[0], 56)
        count, size, start = struct.unpack_from("<QQQ", wide, 32)
    directory = at(start, size)
    found, place = {}, 0
    for _ in range(count):
        method, packed, full, named, extra, comment = struct.unpack_from("<10xH8xIIHHH", directory, place)
        header = struct.unpack_from("<I", directory, place + 42)[0]
        name = directory[place + 46 : place + 46 + named].decode()
        fields = directory[place + 46 + named : place + 46 + named + extra]
        while len(fields) >= 4:
            kind, length = struct.unpack_from("<HH", fields)
            if kind == 1:  # ZIP64: holds only those of the three that do not fit above, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", fields, 4))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            fields = fields[4 + length :]
        if method == 0:
            local = struct.unpack("<HH", at(header + 26, 4))
            found[name] = (header + 30 + sum(local), packed)
        place += 46 + named + extra + comment
    return found


def ranges(path: str) -> Iterator[tuple[int, list[int]]]:
    """Places in the package of runs of records: where each run begins, and the lengths of its records."""
    system, name = opened(path)
    with system.open_input_file(name) as file:
        found = members(file)
        start, size = found[INDEX]
        file.seek(start)
        entries = [json.loads(line) for line in file.read(size).splitlines()]
    begin, lengths = 0, []
    for entry in entries:
        if lengths and sum(lengths) + entry["length"] > RANGE_BYTES:
            yield found[RECORDS][0] + begin, lengths
            lengths = []
        if not lengths:
            begin = entry["offset"]
        lengths.append(entry["length"])
    if lengths:
        yield found[RECORDS][0] + begin, lengths


def parse(data: bytes) -> dict:
    """A record's page, payload size and digest, type and response; checks the payload it holds."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if headers["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {headers['WARC-Record-ID']} does not hold the payload that it names")

    def page(name: str) -> int | None:
        number = headers.get(name, "None").strip("<>").rpartition(":")[2]
        return None if number == "None" else int(number)

    return {
        "page_id": page("WARC-Record-ID"),
        "url": headers.get("WARC-Target-URI"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": headers["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
    }


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, least: int = 100) -> DataFrame:
    """Write every page (``page_id``, ``url``, ``html``) as a record; returns ``path`` and ``records`` of the packages.

    Of pages with equal payloads of ``least`` bytes or more, the smallest id keeps the payload and the
    others refer to it. A null ``html`` is an empty payload; a null id neither keeps nor refers. Rows that
    repeat the smallest id are responses too. Each task writes files of its own under new names, so
    what a lost task leaves behind is never listed.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = pages.where((F.octet_length("payload") >= least) & F.col("page_id").isNotNull()).groupBy("digest")
    shared = shared.agg(F.min("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when(F.col("page_id") != F.col("response"), F.col("response"))
    pages = pages.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    make_dirs(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(row, date) for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist())
        for first in records:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            count = write_package(path, chain([first], records))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return stage(spark, pages.mapInArrow(write, "path string, records long"), "packages")


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages at ``path``: page, URL, payload size and digest, type, and response."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for begin, lengths in ranges(path):
                    yield pa.RecordBatch.from_pydict({"path": [path], "begin": [begin], "lengths": [lengths]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                system, name = opened(run["path"])
                with system.open_input_file(name) as file:
                    data = file.read_at(sum(run["lengths"]), run["begin"])
                ends = list(accumulate(run["lengths"], initial=0))
                rows = [parse(data[a:b]) for a, b in pairwise(ends)]
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD)

    runs = packages.select("path").mapInArrow(locate, "path string, begin long, lengths array<long>")
    return runs.repartition("path", "begin").mapInArrow(
        read,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )


RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared work folder and return what the archives hold."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    packages = write_archives(spark, pages, work_dir(spark, "archives"))
    return read_archives(packages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
