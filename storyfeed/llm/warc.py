"""Web pages as WARC archives that can be read record by record.

Archives often arrive as one gzip stream per file, in which no record can be
reached without inflating all before it.  :func:`normalize` inflates each
such stream once, writes every record again as a gzip member of its own, and
puts an index of their places beside the archive.  :func:`read` then fetches
any selection of records by offset.

Files are opened by tasks through Arrow, so folders may lie on any file
system that Arrow reaches and all executors share.  A task writes under a
name of its own and renames the finished file; one that runs again replaces
it with the same content.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyfeed.llm.storage import stored
from storyfeed.session import ship_package

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A list of revisits of at most this many rows is broadcast; a longer one is joined by shuffle.
BROADCAST_ROWS = 500_000
INDEX = "archive string, offset long, length long, record_id string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _open(path: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _write_file(path: str, chunks: Iterator[bytes]) -> None:
    files, target = _open(path)
    files.create_dir(target.rpartition("/")[0], recursive=True)
    draft = f"{target}.{uuid.uuid4().hex}"
    with files.open_output_stream(draft, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
    files.move(draft, target)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]|")))
    if revisit:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _next_record(stream) -> tuple[dict[str, str], bytes, bytes] | None:
    """Header fields, block and all bytes of the record that a stream of archive text comes to next."""
    first = stream.readline()
    if not first:
        return None
    if not first.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {first[:40]!r}")
    raw, fields = [first], {}
    while (line := stream.readline()).strip():
        raw.append(line)
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    block, end = stream.read(int(fields["content-length"])), stream.read(4)
    return fields, block, b"".join([*raw, line, block, end])


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages(page_id, url, html)``; returns the ``archive`` paths.

    Each partition becomes one archive of a single gzip stream.  Of equal
    payloads of ``min_bytes`` or more, the one with the smallest page id is
    stored and the others refer to it.  A null html counts as empty.  Rows
    without a page id are stored in full.  Rows may repeat a page id with
    other contents; each is judged by its own payload.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    sha1, n = F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("n")
    keys = rows.where("page_id is not null").select("page_id", sha1, n)
    keys = stored(keys.where(F.col("n") >= min_bytes), "payload-keys")
    first = keys.groupBy("sha1", "n").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("uses")).where("uses > 1")
    revisits = keys.join(first, ["sha1", "n"]).where("page_id <> refers_to").select("page_id", "sha1", "n", "refers_to").distinct()
    revisits = stored(revisits, "revisits")
    if revisits.count() <= BROADCAST_ROWS:
        revisits = F.broadcast(revisits)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"

        def compressed() -> Iterator[bytes]:
            deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
            for batch in batches:
                for page_id, url, body, to in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))):
                    number = None if pd.isna(page_id) else int(page_id)
                    yield deflate.compress(_record(number, url, bytes(body), None if to == "" else int(to), date))
            yield deflate.flush()

        _write_file(path, compressed())
        yield pd.DataFrame({"archive": [path]})

    # Page ids travel as text, because pandas would turn numbers beside nulls into floats.
    told = rows.select("*", sha1, n).join(revisits, ["page_id", "sha1", "n"], "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "payload", F.coalesce(F.col("refers_to").cast("string"), F.lit("")).alias("refers_to")
    )
    return stored(told.mapInPandas(write, "archive string"), "archives")


def normalize(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives with a member per record; returns the index ``(archive, offset, length, record_id)``.

    ``archives`` has the paths in its column ``archive``.  Each file is
    inflated once, as a stream; memory is bound by its largest record.  The
    index is also written beside each new archive, as ``.idx``, one line of
    offset, length and record id for each record.
    """
    ship_package(archives.sparkSession)

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["archive"]):
            target, index = f"{folder}/{path.rpartition('/')[2]}", []

            def members() -> Iterator[bytes]:
                files, source = _open(path)
                offset = 0
                with files.open_input_stream(source, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    while record := _next_record(stream):
                        deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = deflate.compress(record[2]) + deflate.flush()
                        index.append((target, offset, len(member), record[0]["warc-record-id"]))
                        offset += len(member)
                        yield member

            _write_file(target, members())
            _write_file(f"{target}.idx", (f"{o} {n} {r}\n".encode() for _, o, n, r in index))
            yield pd.DataFrame(index, columns=["archive", "offset", "length", "record_id"])

    count = max(1, archives.count())
    return stored(archives.repartition(count, "archive").mapInPandas(rewrite, INDEX), "index")


def read(index: DataFrame) -> DataFrame:
    """The records at the places that ``index(archive, offset, length)`` names, payloads included.

    A revisit has no payload of its own; its size and digest are those of the
    payload that it refers to.
    """
    ship_package(index.sparkSession)

    def number(reference: str | None) -> str | None:
        return reference.strip("<>").rpartition(":")[2] or None if reference else None

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, places in batch.groupby("archive"):
                files, source = _open(path)
                rows = []
                with files.open_input_file(source) as file:
                    for offset, length in zip(places["offset"], places["length"]):
                        file.seek(int(offset))
                        with gzip.GzipFile(fileobj=io.BytesIO(file.read(int(length)))) as stream:
                            fields, block, _ = _next_record(stream)
                        head, _, payload = block.partition(b"\r\n\r\n")
                        revisit = fields["warc-type"] == "revisit"
                        size = int(head.rpartition(b"Content-Length:")[2]) if revisit else len(payload)
                        digest = fields["warc-payload-digest"].partition(":")[2] if revisit else payload_digest(payload)
                        rows.append((
                            number(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                            number(fields.get("warc-refers-to")), size, digest, None if revisit else payload,
                        ))
                        if len(rows) == 1000:
                            yield pd.DataFrame(rows, columns=names)
                            rows = []
                yield pd.DataFrame(rows, columns=names)

    names = [part.split()[0] for part in RECORDS.split(", ")]
    as_text = RECORDS.replace("page_id long", "page_id string").replace("refers_to long", "refers_to string")
    found = index.select("archive", "offset", "length").mapInPandas(fetch, as_text)
    return found.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
