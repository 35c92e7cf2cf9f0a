"""Pages as WARC files: written in shards by many tasks, committed as a whole, and read back.

Pages are dealt to shards by ranges of their id that hold about equally many
bytes, and sorted within them, so the same pages always give the same files.
A shard's files are closed once they exceed a size.  Tasks write under temporary
names; only files of tasks whose results counted are renamed and listed in the
manifest, which is written last.  A folder without one is incomplete.

A payload that occurs again is stored once: later pages with the same digest get
``revisit`` records that refer to the page with the smallest id.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import string
import uuid
from typing import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.operators.attach import bounded_broadcast
from kalends.sources.store import work_dir

FILE_BYTES = 1 << 30  # compressed
SHARD_BYTES = 256 << 20  # of payload
FEWEST_SHARDS, RANGES = 48, 4096
REVISIT_BYTES = 100  # smaller payloads are always stored
MANIFEST = "manifest.jsonl"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILE_COLUMNS = "shard int, number int, written string, records long, bytes long, sha256 string"
RECORD_COLUMNS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def make_record(kind: str, fields: dict, block: bytes, date: str) -> bytes:
    """One gzip member with a WARC record; fields that are None are left out."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Date: {date}"]
    lines += [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines += [f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", compresslevel=5, mtime=0)


def page_record(page_id: int | None, url: str | None, payload: str | None, size: int, digest: str, first: int | None, date: str) -> bytes:
    """The record of a page: with its payload, or with the response's header alone if page ``first`` has the same one."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    again = first is not None
    fields = {
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Target-URI": None if url is None else quote(url, safe=string.punctuation),
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": PROFILE if again else None,
        "WARC-Refers-To": _record_id(first, digest) if again else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": first,
    }
    return make_record("revisit" if again else "response", fields, header if again else header + payload.encode(), date)


class ShardFiles:
    """Writes the records of one task's shards, and tells which files it made."""

    def __init__(self, folder: str, file_bytes: int, date: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.file_bytes, self.date = file_bytes, date
        self.shard, self.number, self.out, self.files = None, 0, None, []

    def add(self, shard: int, record: bytes) -> None:
        if self.out and (shard != self.shard or self.size >= self.file_bytes):
            self.close()
        if self.out is None:
            self.number = self.number + 1 if shard == self.shard else 0
            self.shard, self.size, self.records, self.hash = shard, 0, 0, hashlib.sha256()
            self.name = f"{shard:05d}-{self.number:05d}-{uuid.uuid4().hex}"
            self.out = self.store.open_output_stream(f"{self.folder}/{self.name}", compression=None)
            about = b"software: kalends\r\nformat: WARC File Format 1.1\r\n"
            self._put(make_record("warcinfo", {"WARC-Record-ID": _record_id(shard, str(self.number)), "Content-Type": "application/warc-fields"}, about, self.date))
        self._put(record)
        self.records += 1

    def _put(self, record: bytes) -> None:
        self.out.write(record)
        self.hash.update(record)
        self.size += len(record)

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.files.append((self.shard, self.number, self.name, self.records, self.size, self.hash.hexdigest()))
            self.out = None


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = "2024-01-01T00:00:00Z") -> None:
    """Writes every row of ``pages`` (page_id, url, html) as a record to WARC files in the new ``folder``.

    ``folder`` is a path or address that all executors reach.  Null html is an
    empty payload, and a null url or page_id is left out of the record.  Rows
    that repeat the smallest page_id of a payload are all stored in full.  All
    records carry ``date``.  An empty table gives a manifest without files.
    """
    spark = pages.sparkSession
    work_dir(spark)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    facts = rows.select("page_id", "digest", F.octet_length("payload").alias("size")).checkpoint()

    whole = facts.agg(F.min("page_id").alias("low"), F.max("page_id").alias("high"), F.sum("size").alias("size")).first()
    width = max(1, -(-((whole["high"] or 0) - (whole["low"] or 0) + 1) // RANGES))
    place = F.coalesce(F.floor((F.col("page_id") - (whole["low"] or 0)) / width), F.lit(0)).cast("int")
    sizes = dict(facts.groupBy(place.alias("range")).agg(F.sum(F.col("size") + 500)).collect())  # at most RANGES rows
    n_shards = min(RANGES, max(FEWEST_SHARDS, -(-(whole["size"] or 0) // SHARD_BYTES)))
    shards, before, total = [], 0, max(1, sum(sizes.values()))
    for at in sorted(sizes):
        shards.append((at, before * n_shards // total))
        before += sizes[at]
    shards = spark.createDataFrame(shards, "range int, shard int")

    again = facts.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    again = bounded_broadcast(again.filter("n > 1").drop("n"))
    first = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    dealt = (
        rows.withColumn("range", place).join(F.broadcast(shards), "range").join(again, "digest", "left")
        .select("shard", "page_id", "url", F.when(first.isNull(), F.col("payload")).alias("payload"), F.octet_length("payload").alias("size"), "digest", first.alias("first"))
        .repartitionById(n_shards, "shard").sortWithinPartitions("shard", "page_id", "digest", "url")
    )
    store, root = fs.FileSystem.from_uri(folder)
    drafts = f"{folder}/unfinished"
    store.create_dir(f"{root}/unfinished", recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = ShardFiles(drafts, file_bytes, date)
        for batch in batches:
            for row in batch.itertuples(index=False):
                files.add(row.shard, page_record(_whole(row.page_id), row.url, row.payload, row.size, row.digest, _whole(row.first), date))
        files.close()
        yield pd.DataFrame(files.files, columns=[c.split()[0] for c in FILE_COLUMNS.split(", ")])

    # The checkpoint keeps the names of the files that counted; a task that ran twice leaves others behind.
    made = dealt.mapInPandas(write, FILE_COLUMNS).checkpoint()
    lines = []
    for file in made.orderBy("shard", "number").toLocalIterator():
        name = f"pages-{file.shard:05d}-{file.number:05d}.warc.gz"
        store.move(f"{root}/unfinished/{file.written}", f"{root}/{name}")
        lines.append(json.dumps({"file": name, "records": file.records, "bytes": file.bytes, "sha256": file.sha256}) + "\n")
    with store.open_output_stream(f"{root}/unfinished/{MANIFEST}") as out:
        out.write("".join(lines).encode())
    store.move(f"{root}/unfinished/{MANIFEST}", f"{root}/{MANIFEST}")
    store.delete_dir(f"{root}/unfinished")


def _whole(value) -> int | None:
    return None if pd.isna(value) else int(value)


def parse_records(stream) -> Iterator[tuple[dict, bytes]]:
    """The header fields and the block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """One row for each page in the files that the manifest of ``folder`` lists.

    Size and digest are those of the full payload: taken from what is stored for
    a ``response`` and from the record's header for a ``revisit``.  A stored
    payload that doesn't have the digest its record states is an error.
    ``payload`` is null unless ``payloads`` is set, and always for revisits.
    """
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/{MANIFEST}") as file:
        names = [json.loads(line)["file"] for line in file.read().splitlines()]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch["file"]):
            found = []
            with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for fields, block in parse_records(stream):
                    if fields["WARC-Type"] != "warcinfo":
                        found.append(_page(fields, block, payloads))
                    if len(found) == 1000:
                        yield _frame(found)
                        found = []
            yield _frame(found)

    files = spark.createDataFrame([(name,) for name in names], "file string")
    return files.repartition(max(1, min(len(names), 10_000))).mapInPandas(parse, RECORD_COLUMNS)


def _page(fields: dict, block: bytes, payloads: bool) -> tuple:
    header, _, payload = block.partition(b"\r\n\r\n")
    kind, stated = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and hashlib.sha256(payload).hexdigest() != stated:
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    size = len(payload) if kind == "response" else int(header.rpartition(b"Content-Length: ")[2])
    number = lambda name: int(fields[name]) if name in fields else None
    kept = payload if payloads and kind == "response" else None
    return number("Page-ID"), fields.get("WARC-Target-URI"), kind, size, stated, number("Refers-To-Page-ID"), kept


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD_COLUMNS.split(", ")])
    return frame.astype({"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})
