"""Write pages as WARC archives, read them back, and merge their capture indexes.

Spark's own text writer makes the archives: a record is one string, and the two
line breaks that end a record are the line separator.  So lost tasks are
repeated and committed as for any table, on any file system.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_marts.llm.common import group_bounds, materialize, read_table
from spark_marts.session import new_work_dir

#: Payloads from this size on are stored once; other captures refer to the first.
MIN_SHARED_BYTES = 100
#: Payload bytes of one archive, about.
ARCHIVE_BYTES = 64 << 20
#: Captures that one task merges, about.
MERGED_CAPTURES = 100_000
#: Time of a capture when the caller has none.
NO_TIME = "1970-01-01T00:00:00Z"
#: Order of a capture history.
HISTORY = ["url_key", "captured_at", "page_id"]

ENTRY = ("url_key string, captured_at string, page_id long, record_type string, payload_bytes long, "
         "payload_digest string, refers_to long, archive string, record_offset long, run long, place int")


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def warc_record(captured_at: Column) -> Column:
    """One record of a row (page_id, url, payload, digest, refers_to), without the two last line breaks."""
    revisit = F.col("refers_to").isNotNull()
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _header("Content-Length", F.octet_length("payload").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", urn("page_id")), _header("WARC-Date", captured_at),
        _header("WARC-Target-URI", url), _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(
            _header("WARC-Refers-To", urn("refers_to")),
            _header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))))
        .otherwise(""),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None) -> None:
    """Write a record per row (page_id, url, html) as gzipped archives in the new folder ``path``.

    Of records with equal payloads of MIN_SHARED_BYTES or more, that with the
    smallest page_id holds the payload and the others revisit it.  Shorter ones
    and rows without page_id hold their own.  Rows that repeat the smallest
    page_id hold the payload too.  A null html is an empty payload, a null url
    an empty one; other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).alias("payload")
                        ).withColumn("digest", F.sha2("payload", 256))
    digests = materialize(rows.select("page_id", "digest", F.octet_length("payload").alias("bytes")), "digests")
    firsts = (digests.where(F.col("bytes") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"))
    revisits = materialize(digests.join(firsts, "digest").where("page_id <> refers_to")
                           .select("page_id", "digest", "refers_to").distinct(), "revisits")
    archives = 1 + (digests.agg(F.sum("bytes")).first()[0] or 0) // ARCHIVE_BYTES
    (rows.repartition(max(archives, pages.sparkSession.sparkContext.defaultParallelism), "page_id", "digest")
     .join(revisits, ["page_id", "digest"], "left")
     .select(warc_record(F.lit(NO_TIME) if captured_at is None else captured_at))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def url_key(url: str) -> str:
    """Sort key of a URL: the host's labels from last to first, then the rest, without scheme."""
    host, slash, rest = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest


def archive_records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record of an uncompressed archive."""
    while True:
        offset, line = stream.tell(), stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record at byte {offset}")
        headers = {}
        while line := stream.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record at byte {offset} has another length than it says")
        yield offset, headers, block


def _page(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _captures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted run of index entries of each archive, with payloads checked against their digests."""
    for batch in batches:
        for name, content, run in zip(batch["path"], batch["content"], batch["run"]):
            entries = []
            for offset, headers, block in archive_records(gzip.open(io.BytesIO(content.as_py()))):
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                if headers["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged payload in {name} at byte {offset}")
                entries.append((url_key(headers["WARC-Target-URI"]), headers["WARC-Date"],
                                _page(headers["WARC-Record-ID"]), headers["WARC-Type"],
                                int(http.rpartition(b"Content-Length: ")[2]), digest,
                                _page(headers.get("WARC-Refers-To")), name.as_py(), offset))
            entries.sort(key=history_key)
            if entries:
                columns = [*zip(*entries), [run.as_py()] * len(entries), range(len(entries))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, _entry_types())], names=_entry_names())


def _entry_names() -> list[str]:
    return [field.split()[0] for field in ENTRY.split(", ")]


def _entry_types() -> list[pa.DataType]:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}
    return [kinds[field.split()[1]] for field in ENTRY.split(", ")]


def history_key(entry: Sequence) -> tuple:
    """Order by URL key, time and page, with null pages first."""
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def merge_runs(runs: Sequence[Sequence]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree; yields (run, position) in the common order.

    Each inner node keeps the run that lost there, so after the winner moves on
    only its path to the root is played again.  Ties go to the earlier run.
    """
    at, losers = [0] * len(runs), [-1] * len(runs)

    def key(run: int) -> tuple:
        over = at[run] >= len(runs[run])
        return over, () if over else runs[run][at[run]], run

    def play(run: int) -> int:
        node = (run + len(runs)) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if key(losers[node]) < key(run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(len(runs)):
        winner = play(run)
    while runs and at[winner] < len(runs[winner]):
        yield winner, at[winner]
        at[winner] += 1
        winner = play(winner)


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    keys = [history_key(entry) for entry in zip(*(table[c].to_pylist() for c in HISTORY))]
    bounds = list(group_bounds(table["run"].to_numpy()))
    order = [bounds[run][0] + i for run, i in merge_runs([keys[lo:hi] for lo, hi in bounds])]
    yield from table.take(pa.array(order)).combine_chunks().to_batches(max_chunksize=10_000)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Index of all captures in the archives of a folder, ordered by URL key, time and page.

    Each archive gives one sorted run.  Sampled splitters deal the runs to
    ranges, and each task merges the pieces of its range.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
             .select("path", "content", F.xxhash64("path").alias("run")))
    runs = materialize(files.mapInArrow(_captures, ENTRY), "capture_runs")
    ranges = 1 + runs.count() // MERGED_CAPTURES
    return (runs.repartitionByRange(ranges, *HISTORY).sortWithinPartitions("run", "place")
            .mapInArrow(_merged, ENTRY).drop("run", "place"))


def pages_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return the capture index read back from the archives."""
    path = f"{new_work_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, data_dir, "pages"), path)
    return capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at",
        "archive", "record_offset")
