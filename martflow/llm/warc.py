"""Web archives: WARC files with one record per page, and a two-level index to find captures by address.

Each task writes one archive file whose records are compressed one by one, so any
record can be read alone. Captures are sorted by address with the host name
reversed (com,example)/path) and packed into compressed blocks. A sparse directory
holds the first key of each block. A look-up searches the directory by bisection,
reads the blocks it names, and then only the records wanted.
"""

from __future__ import annotations

import base64
import gzip
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.common import join_side, stored

BLOCK_LINES = 3_000
# Bytes of archive or index that one task reads.
TASK_BYTES = 8 << 20
MOST_TASKS = 10_000
FILE_TYPE = "file string, offset long, length long"
PRINTABLE = "".join(map(chr, range(33, 127)))


def capture_key(url: str | None) -> str:
    """The sort key of an address: reversed host, then path and query; scheme, port and fragment don't count."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # not an address, for example an unfinished [ in the host
        return quote(url or "", safe=PRINTABLE)
    return quote(f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""), safe=PRINTABLE)


def _record(page_id: int | None, url: str | None, payload: str, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload.encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe=PRINTABLE)}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def parse_record(data: bytes) -> dict:
    """page_id, url, record_type, payload_digest, payload_bytes, refers_to and payload (None for a revisit)."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda urn: None if urn in (None, "<urn:page:None>") else int(urn[len("<urn:page:"):-1])
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(http.rsplit(b": ", 1)[1]), "refers_to": number(fields.get("WARC-Refers-To")),
            "payload": None if revisit else payload}


def _archive(folder: str, date: str):
    """Writes the pages of a task to one file and returns where each record lies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        store, path = fs.FileSystem.from_uri(file)
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                entries = []
                for row in zip(*(c for c in batch.columns)):
                    page_id, url, *rest = (value.as_py() for value in row)
                    data = _record(page_id, url, *rest, date)
                    out.write(data)
                    entries.append((capture_key(url), file, offset, len(data)))
                    offset += len(data)
                if entries:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*entries))), ["key", "file", "offset", "length"])

    return run


def _pack(folder: str, block_lines: int):
    """Packs sorted captures into compressed blocks and returns the directory entry of each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, offset, lines = f"{folder}/{uuid.uuid4().hex}.cdx.gz", 0, []
        store, path = fs.FileSystem.from_uri(file)

        def flush(out, n: int) -> pa.RecordBatch:
            nonlocal offset
            data = zlib.compress("\n".join(lines[:n]).encode())
            entry = [lines[0].split(" ", 1)[0], file, offset, len(data)]
            out.write(data)
            offset += len(data)
            del lines[:n]
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in entry], ["key", "file", "offset", "length"])

        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                lines += [f"{k} {f} {o} {n}" for k, f, o, n in zip(*(c.to_pylist() for c in batch.columns))]
                while len(lines) >= block_lines:
                    yield flush(out, block_lines)
            if lines:
                yield flush(out, len(lines))

    return run


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z",
                  block_lines: int = BLOCK_LINES) -> None:
    """Archive ``pages`` (page_id, url, html) below ``folder``, a URI that all executors reach.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes only the one
    with the smallest page_id is stored in full; the others are revisit records
    that refer to it. A null html is an empty payload. Pages without id are stored
    in full. A file left by a lost task is not in the index, so nothing reads it.
    """
    payload = F.coalesce("html", F.lit(""))
    marked = pages.select("page_id", "url", payload.alias("html"), F.octet_length(payload).cast("long").alias("size"), F.sha1(payload.cast("binary")).alias("digest"))
    known = stored(marked.select("page_id", "size", "digest"), "payload-digests").where("page_id IS NOT NULL")
    firsts = (known.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").drop("last"))
    revisits = stored(known.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    rows = (marked.join(join_side(revisits), ["page_id", "digest"], "left")
            .select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).otherwise("").alias("html"), "size", "digest", "refers_to"))
    captures = stored(rows.mapInArrow(_archive(folder, date), f"key string, {FILE_TYPE}"), "captures")
    blocks = captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    blocks.mapInArrow(_pack(folder, block_lines), f"key string, {FILE_TYPE}").write.parquet(f"{folder}/directory")


def _locate(folder: str):
    """For each key, the index blocks that can hold it. The directory has one entry per block of captures."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(f"{folder}/directory")
        directory = pq.read_table(path, filesystem=store).sort_by("key")
        first_keys = directory["key"].to_pylist()
        for batch in batches:
            keys, places = [], []
            for key in batch.column(0).to_pylist():
                found = range(max(0, bisect_left(first_keys, key) - 1), bisect_right(first_keys, key))
                keys += [key] * len(found)
                places += found
            at = directory.take(pa.array(places, pa.int64())).combine_chunks()
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(at[c].combine_chunks() for c in ("file", "offset", "length"))],
                                             ["key", "file", "offset", "length"])

    return run


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, tuple, bytes]]:
    """Reads file ranges one after the other; each file is opened once in a row, each range once."""
    opened = place = data = source = None
    for batch in batches:
        for key, *at in zip(*(c.to_pylist() for c in batch.columns)):
            if at[0] != opened:
                store, path = fs.FileSystem.from_uri(at[0])
                opened, source = at[0], store.open_input_file(path)
            if at != place:
                place, data = at, source.read_at(at[2], at[1])
            yield key, place, data


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures of each key in its index blocks."""
    place = lines = keys = None
    for key, at, data in _ranges(batches):
        if at is not place:
            place, lines = at, zlib.decompress(data).decode().split("\n")
            keys = [line.split(" ", 1)[0] for line in lines]
        found = [line.split(" ") for line in lines[bisect_left(keys, key):bisect_right(keys, key)]]
        if found:
            _, files, offsets, lengths = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(found)), pa.array(files), pa.array(map(int, offsets)), pa.array(map(int, lengths))],
                ["key", "file", "offset", "length"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_digest": pa.string(),
             "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
    for _, _, data in _ranges(batches):
        record = parse_record(data)
        yield pa.RecordBatch.from_arrays([pa.array([record[name]], kind) for name, kind in kinds.items()], list(kinds))


def look_up(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """All captures of the addresses in column url: page_id, url, record_type, payload_digest, payload_bytes, refers_to, payload.

    A null url asks for the pages archived without one. Addresses that differ only
    in scheme, port or fragment are the same, and each capture comes once.
    """
    @F.pandas_udf("string")
    def key_of(column):
        return column.map(capture_key)

    keys = urls.select(key_of(F.coalesce("url", F.lit(""))).alias("key")).distinct()
    schema = f"key string, {FILE_TYPE}"

    def in_order(ranges: DataFrame) -> DataFrame:
        """Ranges sorted by place, about ``TASK_BYTES`` to read in each partition."""
        size = ranges.select("file", "offset", "length").distinct().agg(F.sum("length")).first()[0] or 0
        tasks = min(MOST_TASKS, 1 + size // TASK_BYTES)
        # Spark samples these columns to the driver, so long names are hashed.
        return (ranges.repartitionByRange(tasks, F.xxhash64("file"), "offset", F.xxhash64("key"))
                .sortWithinPartitions("file", "offset", "key"))

    blocks = stored(keys.mapInArrow(_locate(folder), schema), "index-blocks")
    captures = stored(in_order(blocks).mapInArrow(_search, schema), "found-captures")
    return in_order(captures).mapInArrow(_read, "page_id long, url string, record_type string, payload_digest string, "
                                                "payload_bytes long, refers_to long, payload binary")
