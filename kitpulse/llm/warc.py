"""Web archives with revisit records, and one index in URL order over all of them.

Every task writes its pages as one WARC file and lists its captures; each list is
sorted by URL key and time and stored, which makes it a run. The runs are dealt out
by ranges of the key, and each task merges the pieces of runs in its range with a
loser tree, so the parts together hold the capture history of every URL in order.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitpulse.operators.joins import bounded_broadcast
from kitpulse.session import stored, work_dir

# Payloads from this size on are stored once and revisited.
REVISIT_BYTES = 100
CAPTURE = "page_id bigint, url_key string, captured_at timestamp, file string, offset bigint, length bigint"
RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
KEY = ["url_key", "captured_at", "file", "offset"]
# Index entries merged by one task, about.
MERGE_ROWS = 500_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class LoserTree:
    """Merges sorted sequences; each inner node keeps the loser of its match, the winner moves up."""

    def __init__(self, runs: Sequence[Sequence]):
        self.runs = runs
        self.at = [0] * len(runs)
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        """Whether run ``a`` has the smaller next item; ended runs come last, ties go by run number."""
        if self.at[b] >= len(self.runs[b]):
            return True
        if self.at[a] >= len(self.runs[a]):
            return False
        return (self.runs[a][self.at[a]], a) < (self.runs[b][self.at[b]], b)

    def _play(self, winner: int) -> None:
        """Plays ``winner`` up from its leaf; at an empty node it waits for its opponent."""
        node = (winner + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:
                self.losers[node] = winner
                return
            if self._before(other, winner):
                self.losers[node], winner = winner, other
            node //= 2
        self.winner = winner

    def __iter__(self) -> Iterator:
        while self.runs and self.at[self.winner] < len(self.runs[self.winner]):
            run = self.winner
            yield self.runs[run][self.at[run]]
            self.at[run] += 1
            self._play(run)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
    return filesystem, path.rstrip("/")


def warc_record(page_id: int | None, url: str | None, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which holds the response's headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        *([] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of RECORD from one WARC record; a response's digest and size are taken from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][len("<urn:page:") : -1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    revisit = fields["WARC-Type"] == "revisit"
    stated = int(http.decode().rsplit("Content-Length: ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and (len(payload), hashlib.sha256(payload).hexdigest()) != (stated, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": number("WARC-Record-ID"),
        "payload_bytes": stated,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` as WARC files below ``folder`` and returns their captures, one sorted run per task.

    ``pages`` has ``page_id``, ``url``, ``url_key``, ``captured_at``, ``payload`` (binary),
    ``digest`` and ``refers_to``. A task that is run again writes a new file; only files
    named in the captures belong to the archive.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _open(folder)
        filesystem.create_dir(base)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or filesystem.open_output_stream(f"{base}/{name}", compression=None)
            offsets, lengths = [], []
            for row in batch.to_pylist():
                date = f"{row['captured_at'].astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
                record = warc_record(row["page_id"], row["url"], date, row["payload"], row["digest"], row["refers_to"])
                member = gzip.compress(record, compresslevel=4, mtime=0)
                out.write(member)
                offsets.append(offset)
                lengths.append(len(member))
                offset += len(member)
            kept = [batch["page_id"], batch["url_key"], batch["captured_at"]]
            places = [pa.array([name] * batch.num_rows, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
            yield pa.RecordBatch.from_arrays([*kept, *places], names=["page_id", "url_key", "captured_at", "file", "offset", "length"])
        if out:
            out.close()

    return stored(pages.mapInArrow(write, CAPTURE).sortWithinPartitions(*KEY), "capture-runs")


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted table from the sorted runs that arrive one after another, or interleaved by block."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = list(zip(*[table[c].to_pylist() for c in KEY], range(table.num_rows), strict=True))
    starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
    runs = [keys[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    yield from table.take(pa.array([key[-1] for key in LoserTree(runs)], pa.int64())).to_batches()


def merge_index(runs: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and place, from runs that are each in that order.

    The order holds within and across partitions. The ranges include time and place,
    so the captures of one frequent URL spread over several tasks.
    """
    tasks = max(runs.sparkSession.sparkContext.defaultParallelism, -(-runs.count() // MERGE_ROWS))
    return runs.repartitionByRange(tasks, *KEY).mapInArrow(_merge_runs, CAPTURE)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, read file by file in order of place."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _open(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for entry in batch.to_pylist():
                if entry["file"] != name:
                    name, source = entry["file"], filesystem.open_input_file(f"{base}/{entry['file']}")
                source.seek(entry["offset"])
                rows.append(parse_record(gzip.decompress(source.read(entry["length"]))))
            yield pa.RecordBatch.from_pylist(rows, schema=batch_schema)

    batch_schema = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )
    # A task per file or so: the entries are small, but each stands for a page.
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, index.select("file").distinct().count())
    places = index.select("file", "offset", "length").repartition(tasks, "file").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, RECORD)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Adds ``refers_to`` to rows with ``page_id``, ``payload`` and ``digest``.

    Of equal payloads of at least REVISIT_BYTES the one with the smallest id is kept
    and the others refer to it; null ids never are the one kept.
    """
    large = pages.where(F.octet_length("payload") >= REVISIT_BYTES).select("digest", "page_id")
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    first = stored(first.where("n > 1 AND first IS NOT NULL").select("digest", "first"), "repeated-payloads")
    other = ~F.col("page_id").eqNullSafe(F.col("first"))
    return pages.join(bounded_broadcast(first), "digest", "left").withColumn("refers_to", F.when(other, F.col("first"))).drop("first")


def archive_pages(pages: DataFrame, captured_at: str) -> tuple[DataFrame, DataFrame]:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) to archives; returns the merged index and the records read back.

    ``captured_at`` is the crawl's time (UTC), used where ``pages`` has no ``captured_at``
    column or a null there. Null html is an empty payload, a null URL an empty target; repeated rows
    are records of their own. Other columns are ignored.
    """
    time = F.lit(f"{captured_at}Z").cast("timestamp")
    if "captured_at" in pages.columns:
        time = F.coalesce(F.col("captured_at").cast("timestamp"), time)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    host = F.lower(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    key = F.coalesce(F.concat(F.concat_ws(",", F.reverse(F.split(host, r"\."))), F.lit(")"), rest), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", key.alias("url_key"), time.alias("captured_at"),
        payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
    )
    folder = work_dir(pages.sparkSession, "archives")
    index = stored(merge_index(write_archives(with_revisits(rows), folder)), "capture-index")
    return index, read_archives(index, folder)
