"""WARC archives of web pages, written with an index and read back by byte range.

Every record is a gzip member of its own, so it can be read without the rest of its
file.  Writing yields an index row per record: file, offset, length, URL and digest.
Reading starts from index rows: those of a file are sorted by offset, neighbouring
ranges are read in one go, and only the selected records are unpacked.
"""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.session import prepare

READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
                "file string, offset bigint, length bigint")


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A ``response`` record, or a ``revisit`` without the payload if it refers to another page."""
    digest, revisit = payload_digest(payload), refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page_id, digest),
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url)
    if revisit:
        fields |= {"WARC-Refers-To": _record_id(refers_to, digest), "WARC-Profile": REVISIT}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes | None]:
    """Header fields of a record, and the payload of a response."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``(page_id, url, html, refers_to)``: equal payloads refer to the one with the smallest id."""
    pages = pages.withColumn("key", F.sha1(F.col("html")))
    first = pages.where(F.octet_length("html") >= min_bytes).groupBy("key").agg(F.min("page_id").alias("first"))
    return pages.join(first, "key", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write one archive per task into ``folder``, which all executors share, and return the index.

    The index is kept as a table in ``folder``.  A task that is run again writes a new
    file, and the index names only files of tasks that ended well.  Payloads under
    ``min_bytes`` are never revisits.  A null page is an empty payload; a null URL is
    left out of the record.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, offset, out = f"{uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                payload = html.encode()
                member = gzip.compress(warc_record(page_id, url, payload, refers_to, date), 1)
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(member)
                rows.append({"page_id": page_id, "url": url, "record_type": "response" if refers_to is None else "revisit",
                             "refers_to": refers_to, "payload_digest": payload_digest(payload), "file": name,
                             "offset": offset, "length": len(member)})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(rows, INDEX_ARROW)
        if out:
            out.close()

    pages = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(html_col, F.lit("")).alias("html"))
    mark_revisits(pages, min_bytes).mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


INDEX_ARROW = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                         for name, kind in (field.split() for field in INDEX_SCHEMA.split(", "))])


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the index rows name: ``page_id, record_type, refers_to, payload_digest, payload``.

    Type and digest come from the archive, and the digest of a response from its payload.
    """
    def read(chunk: pa.Table) -> pa.Table:
        store, path = FileSystem.from_uri(folder)
        rows, found, begin = chunk.sort_by("offset").to_pylist(), [], 0
        with store.open_input_file(f"{path}/{rows[0]['file']}") as archive:
            while begin < len(rows):
                end = begin + 1
                while end < len(rows) and rows[end]["offset"] <= rows[end - 1]["offset"] + rows[end - 1]["length"] + GAP_BYTES:
                    end += 1
                base = rows[begin]["offset"]
                data = archive.read_at(rows[end - 1]["offset"] + rows[end - 1]["length"] - base, base)
                for row in rows[begin:end]:
                    at = row["offset"] - base
                    fields, payload = parse_record(gzip.decompress(data[at:at + row["length"]]))
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if payload is None else payload_digest(payload)
                    found.append((row["page_id"], fields["WARC-Type"], row["refers_to"], digest, payload))
                begin = end
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary())
        return pa.table([pa.array([row[k] for row in found], kind) for k, kind in enumerate(kinds)],
                        ["page_id", "record_type", "refers_to", "payload_digest", "payload"])

    prepare(index.sparkSession)
    chunks = index.select("page_id", "refers_to", "file", "offset", "length",
                          F.floor(F.col("offset") / READ_BYTES).alias("chunk"))
    return chunks.groupBy("file", "chunk").applyInArrow(
        read, "page_id bigint, record_type string, refers_to bigint, payload_digest string, payload binary")


def payload_sizes(records: DataFrame) -> DataFrame:
    """Each record with ``payload_bytes`` instead of the payload; a revisit has the size of what it refers to."""
    records = records.withColumn("own_bytes", F.octet_length("payload").cast("bigint")).drop("payload").checkpoint()
    full = (records.where("record_type = 'response'")
            .select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("own_bytes").alias("full_bytes")).distinct())
    return records.join(full, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("own_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
