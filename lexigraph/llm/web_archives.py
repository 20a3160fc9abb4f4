"""Web captures in WARC files: writing, reading back, and one ordered index of them.

A page's content is stored once: later captures with the same content are
``revisit`` records that refer to it.  The index puts all captures in the order
of their URL keys and times, so each URL's history lies together.  Every task
sorts its captures into runs, the runs are dealt to ranges of the index, and a
loser tree merges the runs of a range.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lexigraph.runtime import saved

# Shorter contents are always stored in full.
MIN_REVISIT_BYTES = 100
# Aimed-at size of an archive file; a task that reads archives holds one at a time.
ARCHIVE_BYTES = 32 << 20
# Captures that are sorted or merged at once.
RUN_ROWS = 1 << 17
RANGE_ROWS = 1 << 19

_RECORD_NAME = "urn:capture"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host parts from the top down, then path and query, as in ``com,example)/a?b=1``.

    Scheme, user, ``www.``, default ports, the fragment and letter case don't
    count.  A null URL has an empty key.
    """
    pattern = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)(?!\d))?([^/?#]*)([^#]*)"
    low = F.lower(F.trim(url))
    host, port, path = (F.regexp_extract(low, pattern, k) for k in (1, 2, 3))
    rest = F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path))
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), port, F.lit(")"), rest), F.lit(""))


def write_archives(
    pages: DataFrame, folder: str, captured_at: Column | None = None, min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
) -> None:
    """Write one record per row into uncompressed WARC files below ``folder``.

    Of rows with equal contents of at least ``min_revisit_bytes`` bytes, those
    with the smallest id are ``response`` records and the others revisit it; a
    row without an id is a response only if none of them has one.  A null
    content counts as empty.  ``captured_at`` is the present time if not given.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    source = pages.select(
        F.col(id_col).alias("id"), F.regexp_replace(F.col(url_col), r"[\x00-\x20\x7f]", "%20").alias("url"),
        F.date_format(F.coalesce(captured_at, F.current_timestamp()) if captured_at is not None else F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("date"),
        payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"), F.octet_length(payload).alias("n"))
    copies = source.where(F.col("n") >= min_revisit_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    # Read from files, the table has a known size, by which Spark decides on a broadcast.
    copies = saved(copies.where("copies > 1").select("digest", "first"), "copies")

    def name(row_id: Column) -> Column:
        return F.concat(F.lit(f"<{_RECORD_NAME}"), F.coalesce(F.concat(F.lit(":"), F.url_encode(row_id.cast("string"))), F.lit("")), F.lit(">"))

    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "n", F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name(F.col("id"))),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Date", F.col("date")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, name(F.col("first")))),
        ("WARC-Profile", F.when(revisit, _REVISIT_PROFILE)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{k}: "), v) for k, v in fields))
    size = source.agg(F.avg("n")).first()[0] or 0
    (source.join(copies, "digest", "left").select(F.concat(lines, F.lit("\r\n\r\n"), block))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES // (size + 1000)))).text(folder))


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields in lower case, block) of every whole record.

    After a record without a usable length, or cut off at the end, reading goes
    on at the next record's first line.
    """
    at = archive.find(b"WARC/1.")
    while at >= 0:
        stop = archive.find(b"\r\n\r\n", at)
        pairs = (line.partition(b":") for line in archive[at:stop].split(b"\r\n")[1:])
        header = {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}
        length = header.get("content-length", "")
        end = stop + 4 + int(length) if stop >= 0 and length.isdecimal() else -1
        if end < 0 or archive[end:end + 4] != b"\r\n\r\n":
            following = archive.find(b"\r\n\r\nWARC/1.", at)
            at = following + 4 if following >= 0 else -1
            continue
        yield at, header, archive[stop + 4:end]
        at = archive.find(b"WARC/1.", end)


def _capture(header: dict[str, str], block: bytes) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    revisit = header.get("warc-type") == "revisit"
    if revisit:
        sizes = [line.partition(b":")[2].strip() for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        n_bytes, digest = int(sizes[0]) if sizes and sizes[0].isdigit() else None, header.get("warc-payload-digest", "").rpartition(":")[2]
    else:
        n_bytes, digest = len(payload), hashlib.sha256(payload).hexdigest()
    name, refers = (header.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to"))
    return name, header.get("warc-type"), refers, header.get("warc-target-uri"), header.get("warc-date"), n_bytes, digest, None if revisit else payload


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Responses and revisits in all WARC files below ``folder``, plain or gzip-compressed.

    Columns: archive, offset (in the uncompressed file), record_id, record_type,
    refers_to, url, captured_at, payload_bytes, payload_digest and payload.  The
    digest of a response is computed from its payload; a revisit has no payload
    and states the size and digest of the one it refers to.  Damaged records
    give no row and harm no other.
    """
    fields = [("archive", pa.string()), ("offset", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
              ("date", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                content = content.as_py()
                if content[:2] == b"\x1f\x8b":
                    content = gzip.decompress(content)
                rows, held = [], 0
                for offset, header, block in records(content):
                    if header.get("warc-type") not in ("response", "revisit"):
                        continue
                    capture = _capture(header, block)
                    rows.append((path, offset, *(capture if with_payload else (*capture[:-1], None))))
                    held += len(block) if with_payload else 200
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "content")
    found = files.mapInArrow(run, "archive string, offset long, record_id string, record_type string, refers_to string, url string, date string, "
                                  "payload_bytes long, payload_digest string, payload binary")
    return found.withColumn("date", F.try_to_timestamp("date")).withColumnRenamed("date", "captured_at")


def record_key(name: Column) -> Column:
    """The id of the row that a record name given by ``write_archives`` stands for, as text."""
    return F.when(name.startswith(f"{_RECORD_NAME}:"), F.url_decode(F.substring(name, len(_RECORD_NAME) + 2, 1 << 30)))


def merge_runs(runs: list[list]) -> Iterator[tuple[int, int]]:
    """(run, index) of all items of sorted runs in common order, ties by run.

    A loser tree: each inner node keeps the run that lost there, so that an
    item costs one comparison for each level.
    """
    k = len(runs)
    at = [0] * k

    def before(a: int, b: int) -> bool:
        if a < 0 or b < 0:
            return b < 0 <= a
        return (runs[a][at[a]], a) < (runs[b][at[b]], b)

    def play(node: int) -> int:
        if node >= k:
            return node - k if runs[node - k] else -1
        a, b = play(2 * node), play(2 * node + 1)
        winner, lost[node] = (a, b) if before(a, b) else (b, a)
        return winner

    lost = [-1] * k
    best = (play(1) if k > 1 else 0 if k and runs[0] else -1)
    while best >= 0:
        yield best, at[best]
        run = best
        at[run] += 1
        if at[run] == len(runs[run]):
            best = -1
        node = (run + k) // 2
        while node:
            if before(lost[node], best):
                best, lost[node] = lost[node], best
            node //= 2


def _in_blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def capture_index(captures: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """All captures with ``url_key``, and their place in the index: ``index_part``, then ``index_row``.

    The order is by URL key, time (missing ones first), archive and offset.
    Parts hold about ``range_rows`` captures each; a URL with many captures
    goes on in the next part.  Takes the columns of ``read_archives``, of which
    ``payload`` is left out; further columns stay.
    """
    keys = ["url_key", "captured_at", "archive", "offset"]
    table = captures.drop("payload", "url_key", "index_part", "index_row").withColumn("url_key", url_key(F.col("url")))

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _in_blocks(batches, RUN_ROWS):
            order = pc.sort_indices(block, sort_keys=[(k, "ascending") for k in keys], null_placement="at_start")
            yield from block.take(order).combine_chunks().to_batches()

    runs = saved(table.mapInArrow(sort_runs, table.schema), "capture-runs")
    parts = max(1, -(-runs.count() // range_rows))
    ranged = runs.repartitionByRange(parts, *keys).withColumn("index_part", F.spark_partition_id())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _in_blocks(batches, 1 << 62):
            columns = [block.column(k).to_pylist() for k in keys]
            items = [(u, t is not None, t, a, o) for u, t, a, o in zip(*columns)]
            # Runs arrive piece by piece; wherever the order breaks, another one begins.
            starts = [0, *(i for i in range(1, len(items)) if items[i] < items[i - 1]), len(items)]
            pieces = [items[a:b] for a, b in zip(starts, starts[1:])]
            order = pa.array([starts[run] + i for run, i in merge_runs(pieces)], pa.int64())
            merged = block.take(order).append_column("index_row", pa.array(range(len(items)), pa.int64()))
            yield from merged.combine_chunks().to_batches(max_chunksize=10_000)

    return ranged.mapInArrow(merge, StructType([*ranged.schema.fields, StructField("index_row", LongType())]))
