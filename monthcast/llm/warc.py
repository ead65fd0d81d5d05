"""WARC archives and their capture history.

``write_archives`` stores captures as WARC records. Captures with the same
payload are stored once: the one with the smallest id as a response, the others
as revisits that refer to it. Each archive is a run of captures sorted by url
key, time and id. ``read_archives`` parses the files again and indexes every
record, and ``capture_history`` merges the index: key ranges of all runs meet in
one task each, where a loser tree takes the smallest of all runs' next captures
until none is left. Ranges are cut by the whole sort key, so a url that holds
most of the captures spreads over many of them.

The archives are written by Spark's text sink, whose line separator is the blank
line that ends a WARC record, so they can go to any store that Spark reaches.

Defined results for unusual rows: a null payload is empty; a null url gives a
record without target and an empty key; payloads below a least size are never
revisits; captures with equal ids and payloads are all responses; an empty table
gives an empty archive and history.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.url_rules import host_of
from monthcast.llm.words import text_of

END = b"\r\n\r\n"
RECORD_ID = "urn:capture:"
#: What a revisit record means here, as the format names it.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = (
    "url_key string, captured_at string, id long, url string, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, archive string, offset long, length long"
)


def url_key(url: Column) -> Column:
    """The url with its host's labels reversed, so that pages of a site sort together."""
    host = F.array_join(F.reverse(F.split(host_of(url), r"\.")), ",")
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(F.contains(url, F.lit("://")), F.concat(host, F.lit(")"), rest)).otherwise(F.coalesce(url, F.lit("")))


def _headers(*fields: tuple[str, Column]) -> Column:
    """Header lines; those with a null value are left out."""
    lines = (F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields)
    return F.concat(*(F.coalesce(line, F.lit("")) for line in lines))


def write_archives(
    captures: DataFrame, path: str, least_revisit: int = 100, records_per_archive: int = 5_000
) -> None:
    """Store (id long, url string, captured_at string, payload string) below ``path``."""
    payload = text_of("payload")
    known = captures.select(
        "id", "url", "captured_at", payload.alias("payload"),
        F.sha2(payload.cast("binary"), 256).alias("digest"), F.octet_length(payload).alias("size"),
    )
    large = known.where(F.col("size") >= least_revisit)
    # One row for each payload that occurs again; counts combine before the shuffle.
    shared = large.groupBy(F.col("digest").alias("shared")).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    records = known.join(
        shared.where("n > 1"), (F.col("digest") == F.col("shared")) & (F.col("size") >= least_revisit), "left"
    )
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"), F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    identity = lambda number: F.concat(F.lit(f"<{RECORD_ID}"), number.cast("string"), F.lit(">"))
    target = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = _headers(
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", identity(F.col("id"))),
        ("WARC-Date", F.col("captured_at")),
        ("WARC-Target-URI", target),
        ("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        ("WARC-Refers-To", F.when(revisit, identity(F.col("first")))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block)),
    )
    keyed = records.select(
        url_key(target).alias("key"), "captured_at", "id",
        F.concat(F.lit("WARC/1.1\r\n"), header, F.lit("\r\n"), block).alias("record"),
    )
    runs = keyed.sortWithinPartitions("key", "captured_at", "id").select("record")
    writer = runs.write.option("lineSep", END.decode()).option("compression", "gzip")
    writer.option("maxRecordsPerFile", records_per_archive).text(path)


def parsed_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """Headers, block, offset and length of each record of an uncompressed archive."""
    at = 0
    while at < len(archive):
        split = archive.index(END, at)
        lines = archive[at:split].decode("utf-8").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start = split + len(END)
        stop = start + int(headers["Content-Length"])
        if not lines[0].startswith("WARC/") or archive[stop : stop + len(END)] != END:
            raise ValueError(f"no WARC record at offset {at}")
        yield headers, archive[start:stop], at, stop - at
        at = stop + len(END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One index row for each record, in the order of its archive.

    Payload sizes and digests of responses come from the stored payload itself,
    those of revisits from their headers.
    """
    number = lambda value: int(value.strip("<>").removeprefix(RECORD_ID)) if value else None

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for headers, block, offset, length in parsed_records(gzip.decompress(content.as_buffer())):
                    http, _, payload = block.partition(END)
                    if headers["WARC-Type"] == "response":
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    else:
                        size = int(http.rsplit(b"Content-Length: ", 1)[1])
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    rows.append((
                        headers["WARC-Date"], number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"),
                        headers["WARC-Type"], number(headers.get("WARC-Refers-To")), digest, size, name, offset, length,
                    ))
                columns = zip(*rows) if rows else [[]] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    fields = [f.split() for f in INDEX_SCHEMA.split(", ")[1:]]
    names = [name for name, _ in fields]
    types = [pa.int64() if kind == "long" else pa.string() for _, kind in fields]
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    found = files.mapInArrow(index, INDEX_SCHEMA.split(", ", 1)[1])
    return found.select(url_key(F.col("url")).alias("url_key"), *names)


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: one comparison a level for each row."""
    count = len(runs)
    nexts = [iter(run) for run in runs]
    heads = [next(run, None) for run in nexts]
    before = lambda a, b: heads[b] is None or heads[a] is not None and (heads[a], a) <= (heads[b], b)
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    winner = winners[1] if count else 0
    while count and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(nexts[winner], None)
        node = (winner + count) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_history(index: DataFrame, ranges: int | None = None) -> DataFrame:
    """The index in global order of url key, time and id: by partition, and inside each."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        runs: list[list[tuple]] = []
        last = None
        # What one archive holds of this range arrives in order; a step back starts the next run.
        for at, key in enumerate(zip(*(table[c].to_pylist() for c in ("url_key", "captured_at", "id")))):
            if last is None or key < last:
                runs.append([])
            runs[-1].append((key, at))
            last = key
        yield from table.take(pa.array([at for _, at in merged(runs)], pa.int64())).to_batches(10_000)

    count = ranges or int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartitionByRange(count, "url_key", "captured_at", "id").mapInArrow(merge, INDEX_SCHEMA)
