"""Web archives: write pages as WARC records, read them back, order the captures."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby, islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.session import default_partitions

# Payloads at least this long are stored once; equal ones refer to it.
REVISIT_BYTES = 1000
# Payload bytes per archive file, before compression.
ARCHIVE_BYTES = 16 << 20
# Index entries that a task merges, about.
RANGE_ENTRIES = 250_000
# Packed bytes that are unpacked at once.
_PIECE = 1 << 14
_END = "\r\n\r\n"


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one WARC record per page to gzip files under the new folder `path`.

    Each record is a gzip member of its own, so a reader that knows where one
    starts can unpack it without the rest of the file.

    Of pages with equal payloads of at least REVISIT_BYTES, that with the largest
    page_id is a response; the others are revisits that refer to it and hold no
    payload.  A null payload is empty.  All records carry the time of the call.
    """
    rows = pages.select(
        F.col(f"`{page_id}`").cast("long").alias("page_id"), F.coalesce(F.col(f"`{url}`"), F.lit("")).alias("url"),
        F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    heads = stored(rows.select("page_id", "digest", F.octet_length("html").alias("bytes")), "warc")
    same = stored(
        heads.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest", "bytes")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("page_id").alias("first")).where("copies > 1").drop("copies"), "warc")
    # Page and digest settle what a record is, so rows that repeat both need only one entry.
    revisits = stored(heads.join(same, ["digest", "bytes"]).where("page_id < first").select("page_id", "digest", "first").distinct(), "warc")
    total = heads.agg(F.sum("bytes")).first()[0] or 0

    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("first").isNotNull()
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), urn(F.col("first"))
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.when(revisit, 0).otherwise(F.octet_length("html")) + len(head)).cast("string"),
        F.lit(_END + head), F.when(revisit, "").otherwise(F.col("html")), F.lit(_END),
    )
    files = max(1, total // ARCHIVE_BYTES + 1)
    packed = (rows.join(revisits, ["page_id", "digest"], "left").repartition(files, "page_id", "url", "digest")
              .select(record.cast("binary").alias("value")).mapInArrow(_pack, "value binary"))
    # The text writer passes bytes on as they are and adds the zero that `_pack` leaves out.
    packed.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("compression", "none").text(path)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, which is zero.

    That byte is the highest of the unpacked size.  Records for which it isn't
    zero, of 16 MB and more, are followed by an empty member, where it is.
    """
    empty = gzip.compress(b"", mtime=0)
    for batch in batches:
        members = (gzip.compress(x.as_py(), 6, mtime=0) for x in batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array([(m if m[-1] == 0 else m + empty)[:-1] for m in members], pa.binary())], names=["value"])


def members(packed: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and unpacked bytes of each member of a gzip file."""
    view, at = memoryview(packed), 0
    while at < len(view):
        start, parts, member = at, [], zlib.decompressobj(31)
        while not member.eof:
            if at >= len(view):
                raise ValueError(f"the gzip member at byte {start} is cut off")
            piece = view[at : at + _PIECE]
            parts.append(member.decompress(piece))
            at += len(piece)
        at -= len(member.unused_data)
        yield start, b"".join(parts)


def url_key(url: str) -> str:
    """The sort key of a URL: host labels reversed, then path and query, without case.

    Captures of one host lie together, as do those of its subdomains.
    """
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.strip().lower()
    key = ",".join(reversed(host.split("."))) + ")" + (parts.path or "/")
    return (key + ("?" + parts.query if parts.query else "")).lower()


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in unpacked bytes."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(x.split(": ", 1) for x in lines[1:])
        start, size = end + 4, int(fields["Content-Length"])
        yield fields, data[start : start + size]
        at = start + size + 4


_INDEX = "url_key string, captured string, page_id long, archive string, offset long, record_type string, refers_to long, payload_digest string, payload_bytes long"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One index entry per record under `path`, each archive a run sorted by URL key and time.

    `offset` is where the record's gzip member starts in the file.  Digest and
    length of a response are those of the payload that was read.  A revisit has
    the digest it names and no length.
    """
    number = re.compile(r"<urn:page:(-?\d*)>").fullmatch
    page = lambda x: int(m[1]) if x and (m := number(x)) and m[1] else None
    schema = pa.schema([(x.split()[0], pa.int64() if x.endswith("long") else pa.string()) for x in _INDEX.split(", ")])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, packed in zip(batch.column(0), batch.column(1)):
                entries = []
                for at, f, block in ((at, *r) for at, data in members(packed.as_py()) for r in records(data)):
                    whole = f["WARC-Type"] == "response"
                    body = block[block.index(b"\r\n\r\n") + 4 :]
                    entries.append((
                        url_key(f["WARC-Target-URI"]), f["WARC-Date"], page(f["WARC-Record-ID"]), name.as_py().rsplit("/", 1)[-1], at, f["WARC-Type"],
                        page(f.get("WARC-Refers-To")), hashlib.sha1(body).hexdigest() if whole else f["WARC-Payload-Digest"].removeprefix("sha1:"),
                        len(body) if whole else None,
                    ))
                entries.sort(key=_capture)
                if entries:
                    yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*entries), schema)], schema=schema)

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(index, _INDEX)


def _capture(entry: tuple) -> tuple:
    """URL key, time, page_id (null first), archive and offset: the order of captures."""
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[3], entry[4]


def merge_runs(runs: list[Iterable], key: Callable) -> Iterator:
    """Merge sorted runs with a loser tree: one comparison per level for each item.

    Inner nodes hold the run that lost there, node 0 the overall winner.
    """
    sources = [iter(r) for r in runs]
    k = len(sources)
    if not k:
        return
    heads = [next(s, None) for s in sources]
    keys = [(h is None, () if h is None else key(h), i) for i, h in enumerate(heads)]
    losers = [-1] * k

    def settle(run: int) -> None:
        node = (run + k) // 2
        while node:
            if losers[node] == -1:
                losers[node] = run  # waits for the winner of the other branch
                return
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node //= 2
        losers[0] = run

    for run in range(k):
        settle(run)
    while heads[losers[0]] is not None:
        run = losers[0]
        yield heads[run]
        heads[run] = next(sources[run], None)
        keys[run] = (heads[run] is None, () if heads[run] is None else key(heads[run]), run)
        settle(run)


def _entries(parts: list[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a run, made into Python values a few at a time."""
    for part in parts:
        for start in range(0, part.num_rows, 100):
            yield from zip(*(c.to_pylist() for c in part.slice(start, 100).columns))


def capture_histories(index: DataFrame, partitions: int | None = None) -> DataFrame:
    """Index entries in the order of URL key, time and page, across all archives.

    Ranges of that order are dealt to tasks, so a much-captured URL is split by
    time.  Each task gets a sorted run from every archive, holds them packed as
    they came, and merges them as streams.  Without `partitions` the ranges are
    sized by the number of entries, so a task's share doesn't grow with the index.
    """
    order = ["url_key", "captured", "page_id", "archive", "offset"]
    n = partitions or max(default_partitions(index.sparkSession), index.count() // RANGE_ENTRIES + 1)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[pa.RecordBatch]] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            start = 0
            for name, same in groupby(batch.column(3).to_pylist()):  # rows come archive by archive
                size = len(list(same))
                runs.setdefault(name, []).append(batch.slice(start, size))
                start += size
        merged = merge_runs([_entries(parts) for parts in runs.values()], _capture)
        while part := list(islice(merged, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*part), schema)], schema=schema)

    return index.repartitionByRange(n, *order).sortWithinPartitions("archive", *order).mapInArrow(merge, _INDEX)


def archive_pages(pages: DataFrame, path: str, **columns: str) -> DataFrame:
    """Write `pages` to archives under `path` and return their ordered capture index.

    Revisits get the payload length of the response they refer to.
    """
    spark = pages.sparkSession
    write_archives(pages, path, **columns)
    index = stored(read_archives(spark, path), "warc")
    responses = stored(
        index.where("record_type = 'response'").join(index.where("refers_to IS NOT NULL").select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi")
        .groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("payload_bytes").alias("length")), "warc")
    whole = index.join(responses, ["refers_to", "payload_digest"], "left").withColumn("payload_bytes", F.coalesce("payload_bytes", "length"))
    return capture_histories(stored(whole.select(*index.columns), "warc"))
