"""Write pages as WARC archives, make them seekable, and read them back.

Spark's text writer gives archives that are one gzip stream each, which can only be read
from the start. ``normalise`` inflates each stream once, rewrites every record as a gzip
member of its own, and puts an index of offsets beside the archive. ``read_records``
then opens any record by its offset, so one archive can be read by many tasks.

A page whose payload was archived before is a revisit: a record without payload that
refers to the first page with it.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.session import checkpointed, work_dir
from gridlake.sources.tables import read_table

#: Shorter payloads are stored each time; a revisit record would save nothing.
MIN_REVISIT_BYTES = 100
#: Revisits looked up from a broadcast table; more are joined by a shuffle.
BROADCAST_REVISITS = 50_000
_CHUNK = 1 << 20
_BREAK = b"\r\n\r\n"
_ID = "urn:page:"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string"


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, payload ``digest`` and ``refers_to``, the smallest page id with the same payload, of all later copies."""
    keyed = pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select("page_id", F.sha2("html", 256).alias("digest"))
    first = keyed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    return keyed.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> None:
    """One WARC record per page, in archives of one gzip stream each. ``folder`` must be new.

    ``pages`` has ``page_id``, ``url`` and ``html``. A null payload is an empty one, a null url
    an empty one; line breaks in a url are percent-encoded. Extra columns are ignored.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    later = checkpointed(revisits(pages))
    later = F.broadcast(later) if later.count() <= BROADCAST_REVISITS else later
    pages = pages.withColumn("digest", F.sha2("html", 256)).join(later, ["page_id", "digest"], "left")
    again = F.col("refers_to").isNotNull()
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit("\r\n\r\n"), F.when(again, "").otherwise(F.col("html")),
    )
    refers = F.when(again, F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <" + _ID),
        F.col("refers_to").cast("string"), F.lit(">\r\n"),
    )).otherwise("")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <" + _ID), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), url, F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\n"), refers, F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length("http").cast("string"), F.lit("\r\n\r\n"), F.col("http"),
    )
    pages.withColumn("http", http).select(record.alias("value")).write.option("compression", "gzip").option(
        "lineSep", _BREAK.decode()
    ).text(folder)


def store_uri(path: str) -> str:
    """The address under which Arrow opens what Spark calls ``path``: Hadoop's names for S3 are plain ``s3`` there."""
    if "://" not in path:
        return "file://" + path.removeprefix("file:")
    scheme, rest = path.split("://", 1)
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(store_uri(path))


class _Inflated:
    """Reads a gzip stream, of one member or more, in bounded memory."""

    def __init__(self, source):
        self.source, self.gunzip, self.held = source, zlib.decompressobj(31), b""

    def more(self) -> bool:
        while True:
            data = self.gunzip.unconsumed_tail or self.gunzip.unused_data or self.source.read(_CHUNK)
            if self.gunzip.eof:
                self.gunzip = zlib.decompressobj(31)
            if not data:
                return False
            if found := self.gunzip.decompress(data, _CHUNK):
                self.held += found
                return True

    def until(self, mark: bytes) -> bytes:
        """What comes up to ``mark``, and the mark; nothing at the end of the stream."""
        at = self.held.find(mark)
        while at < 0 and self.more():
            at = self.held.find(mark)
        if at < 0:
            if self.held.strip():
                raise ValueError("archive ends within a record's header")
            return b""
        found, self.held = self.held[: at + len(mark)], self.held[at + len(mark) :]
        return found

    def parts(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.held and not self.more():
                raise ValueError("archive ends within a record")
            part, self.held = self.held[:size], self.held[size:]
            size -= len(part)
            yield part


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def _rewrite(source, sink, archive: str) -> Iterator[dict]:
    """Copy records into members of their own; yield the index entry of each."""
    stream, offset = _Inflated(source), 0
    while header := stream.until(_BREAK):
        fields, packer = _fields(header), zlib.compressobj(6, zlib.DEFLATED, 31)
        length = sink.write(packer.compress(header))
        for part in stream.parts(int(fields["content-length"])):
            length += sink.write(packer.compress(part))
        stream.until(_BREAK)
        length += sink.write(packer.compress(_BREAK) + packer.flush())
        yield {"archive": archive, "offset": offset, "length": length,
               "record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type", "")}
        offset += length


def normalise(spark: SparkSession, source: str, target: str) -> int:
    """Rewrite every archive in ``source`` with one member per record; returns the number of records.

    ``target`` gets ``archives/`` and ``index/`` with a file each per archive. Files are
    written under another name and moved into place when whole, so a repeated task does no harm.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                (store, inside), (there, root) = _open(path), _open(target)
                name = os.path.basename(inside).split(".")[0]
                archive, index, own = f"archives/{name}.warc.gz", f"index/{name}.jsonl", f"{root}/partial-{uuid.uuid4().hex}"
                for folder in ("archives", "index"):
                    there.create_dir(f"{root}/{folder}", recursive=True)
                records = 0
                with (
                    store.open_input_stream(inside, compression=None) as read,
                    there.open_output_stream(own, compression=None) as sink,
                    there.open_output_stream(own + "-index", compression=None) as notes,
                ):
                    for entry in _rewrite(read, sink, archive):
                        notes.write((json.dumps(entry) + "\n").encode())
                        records += 1
                there.move(own, f"{root}/{archive}")
                there.move(own + "-index", f"{root}/{index}")
                yield pd.DataFrame({"records": [records]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    spread = files.repartition(max(1, files.count()))
    return spread.mapInPandas(each, "records long").agg(F.sum("records")).first()[0] or 0


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the normalised archives in ``folder``, each read at its own offset.

    Gives ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for revisits),
    and ``payload_bytes`` and ``payload_digest`` of the full payload.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        opened, source = None, None
        for batch in batches:
            found, held = [], 0
            for archive, offset, length in zip(batch["archive"], batch["offset"], batch["length"]):
                if archive != opened:
                    opened, source = archive, store.open_input_file(f"{root}/{archive}")
                source.seek(offset)
                record = zlib.decompress(source.read(length), 31)
                header, _, rest = record.partition(_BREAK)
                fields = _fields(header)
                http, _, payload = rest[: int(fields["content-length"])].partition(_BREAK)
                again = fields["warc-type"] == "revisit"
                found.append((
                    fields["warc-record-id"][1:-1].removeprefix(_ID), fields.get("warc-target-uri", ""), fields["warc-type"],
                    fields["warc-refers-to"][1:-1].removeprefix(_ID) if again else None, None if again else payload,
                    int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:"),
                ))
                held += len(payload)
                if held > 8 * _CHUNK:
                    yield pd.DataFrame(found, columns=columns)
                    found, held = [], 0
            yield pd.DataFrame(found, columns=columns)

    columns = ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
    index = spark.read.schema(INDEX_SCHEMA).json(f"{folder}/index")
    spread = index.repartition("archive", F.floor(F.col("offset") / (16 * _CHUNK))).sortWithinPartitions("archive", "offset")
    read = spread.select("archive", "offset", "length").mapInPandas(
        each, "page_id string, url string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string"
    )
    ids = {c: F.when(F.col(c) != "", F.col(c).cast("long")) for c in ("page_id", "refers_to")}
    return read.withColumns(ids)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and report each record as read back."""
    streams, folder = work_dir(spark, "warc-streams") + "/all", work_dir(spark, "warc")
    write_archives(read_table(spark, root, "pages"), streams)
    normalise(spark, streams, folder)
    whole = F.col("payload").isNotNull()
    return read_records(spark, folder).select(
        "page_id",
        F.when(whole, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(whole, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
