"""WARC archives of web pages, and a normaliser for archives compressed as one stream.

Crawls often arrive as one gzip stream per file, which can only be read from its
start. The normaliser inflates such a file once, writes each record as a gzip
member of its own, and puts an index of the members' places beside the file, so
that single records can be read later.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm.files import new_file, one_task_each, open_file
from hitparade.session import materialize, run_folder

END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a string column in upper-case base32: 20 bits become 4 digits, eight times."""
    digest = F.sha1(payload.cast("binary"))
    digits = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), each file as a single gzip stream.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id holds the payload and the others refer to it. A null html is an
    empty payload; a null url leaves the target out.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html"))).withColumn("size", F.octet_length("html"))
    firsts = rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")
    )
    # Stored, so that a payload that many pages have can be split over tasks in the join.
    firsts = materialize(firsts.where("n > 1").select("digest", "original"), "page_originals")
    rows = rows.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END)
    )
    body = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    target = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("unknown")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
    )
    rows.select(F.concat(header, F.lit(END), body)).write.option("lineSep", END).option("compression", "gzip").text(folder)


def read_record(source: io.BufferedIOBase) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record's fields, its header as written, and its block; None at the end."""
    lines = []
    while line := source.readline():
        if line.strip():
            lines.append(line)
        elif lines:
            break
    if not lines:
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.decode().partition(":") for x in lines[1:])}
    length = int(fields["content-length"])
    block = source.read(length)
    if len(block) != length:
        raise ValueError("a record ends before its stated length")
    return fields, b"".join(lines), block


def normalise(source: str, target: str) -> int:
    """Rewrite an archive with one gzip member per record and an index beside it; returns the number of records.

    The index ``<target>.idx`` has a line per record: offset, length and record id,
    separated by tabs. One record is held in memory at a time.
    """
    count, at = 0, 0
    with open_file(source) as raw, new_file(target) as out, new_file(f"{target}.idx") as index:
        stream = io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)
        while record := read_record(stream):
            fields, header, block = record
            member = gzip.compress(header + b"\r\n" + block + END.encode(), 6, mtime=0)
            out.write(member)
            index.write(f"{at}\t{len(member)}\t{fields['warc-record-id']}\n".encode())
            count, at = count + 1, at + len(member)
    return count


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Normalise each archive listed in ``files`` (``path``) into ``folder``; returns ``path`` and ``records``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                target = f"{folder}/{source.rpartition('/')[2].partition('.')[0]}.warc.gz"
                yield pa.record_batch({"path": [target], "records": pa.array([normalise(source, target)], pa.int64())})

    return materialize(one_task_each(files).mapInArrow(run, "path string, records long"), "archive_list")


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").rpartition(":")[2].rstrip(">")
    return int(number) if number.lstrip("-").isdigit() else None


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of normalised archives (``path``) through the index beside each.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``url``. Digest and size describe the full payload: a
    response's are taken from the payload itself, a revisit's from its fields.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with open_file(path, seekable=True) as archive, open_file(f"{path}.idx") as index:
                rows = []
                for line in io.BufferedReader(index):
                    offset, length = map(int, line.split(b"\t")[:2])
                    archive.seek(offset)
                    fields, _, block = read_record(io.BytesIO(zlib.decompress(archive.read(length), 31)))
                    http, _, payload = block.partition(END.encode())
                    size, digest = len(payload), b32encode(hashlib.sha1(payload).digest()).decode()
                    if fields["warc-type"] == "revisit":
                        size = int(http.lower().rpartition(b"content-length:")[2])
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    rows.append(
                        {
                            "page_id": _page(fields["warc-record-id"]),
                            "payload_bytes": size,
                            "payload_digest": digest,
                            "record_type": fields["warc-type"],
                            "refers_to": _page(fields.get("warc-refers-to")),
                            "url": fields.get("warc-target-uri"),
                        }
                    )
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return one_task_each(archives.select("path")).mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    )


_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
    ]
)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive pages under the session's shared folder, normalise the archives and read them back."""
    spark = pages.sparkSession
    streams, folder = run_folder(spark, "page_streams"), run_folder(spark, "page_archives")
    write_archives(pages, streams)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(streams).select("path")
    return read_archives(normalise_archives(files, folder))
