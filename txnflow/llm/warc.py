"""WARC archives: written with an index, read back by byte range.

The index holds file, offset, length, URL and payload digest of every record.
Whoever needs some records selects index rows; their byte ranges are then sorted,
neighbours are joined, and each joined range is read once.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.storage import full_uri, open_store, shared_path, stored

# Payloads from this size on are archived once; other pages with the same one refer to it.
REVISIT_BYTES = 1000
# A task starts a new archive at this size, and no read is longer unless a record is.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 8 << 20
# Ranges this close are read together: skipping over the gap costs more than reading it.
GAP_BYTES = 64 << 10

_INDEX = "path string, offset long, length long, page_id long, url string, payload_digest string"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    value = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(value) if value else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, revisit: bool,
                  refers_to: int | None, date: str) -> bytes:
    """One gzipped response or revisit record; a revisit has no payload of its own."""
    block = _HTTP if revisit else _HTTP + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        # Line breaks in a URL would end the header.
        "WARC-Target-URI": quote(url or "about:blank", safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        **({"WARC-Profile": _IDENTICAL, "WARC-Refers-To": _urn(refers_to)} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def decode_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one gzipped record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _write(batches: Iterable[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Archives the rows of a task in files of its own; a repeated task leaves files that no index names."""
    store, root = open_store(folder)
    out, path, at = None, "", 0
    try:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if out is None or at >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, path, at = store.open_output_stream(f"{root}/{name}", compression=None), f"{folder}/{name}", 0
                data = encode_record(r["page_id"], r["url"], r["payload"], r["payload_digest"], r["revisit"], r["refers_to"], date)
                out.write(data)
                rows.append((path, at, len(data), r["page_id"], r["url"], r["payload_digest"]))
                at += len(data)
            yield _batch(rows, _INDEX)
    finally:
        if out:
            out.close()


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)],
                                      names=[n for n, _ in fields])


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) below ``folder`` and return the index.

    The payload is the html in UTF-8, empty for null. Of pages with the same
    payload of at least ``REVISIT_BYTES``, the one with the largest page_id keeps
    it as a response and the others become revisits of that page. Rows that repeat
    this page_id are responses too; so are all pages without an id where none of
    them has one. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = full_uri(spark, folder)
    open_store(folder)[0].create_dir(open_store(folder)[1])
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")) \
        .withColumn("payload_digest", F.sha1("payload"))
    keepers = pages.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("payload_digest") \
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("keeper")) & F.col("keeper").isNotNull(), F.lit(False))
    rows = pages.join(keepers, "payload_digest", "left").withColumn("revisit", revisit) \
        .withColumn("refers_to", F.when(F.col("revisit"), F.col("keeper"))) \
        .withColumn("payload", F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload"))).drop("keeper")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    # The index is stored at once: it alone says which archives count.
    return stored(rows.mapInArrow(lambda b: _write(b, folder, date), _INDEX), "warc-index")


def _ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Index rows in file order, cut where the file changes, a wide gap comes or a read gets long."""
    held: list[dict] = []
    for r in rows:
        if held and (r["path"] != held[-1]["path"] or r["offset"] - held[-1]["offset"] - held[-1]["length"] > GAP_BYTES
                     or r["offset"] + r["length"] - held[0]["offset"] > READ_BYTES):
            yield held
            held = []
        held.append(r)
    if held:
        yield held


def _read(batches: Iterable[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    path, file = "", None
    for batch in batches:
        for group in _ranges(batch.to_pylist()):
            if group[0]["path"] != path:
                if file:
                    file.close()
                path = group[0]["path"]
                store, name = open_store(path)
                file = store.open_input_file(name)
            start = group[0]["offset"]
            data = memoryview(file.read_at(group[-1]["offset"] + group[-1]["length"] - start, start))
            rows = []
            for r in group:
                fields, payload = decode_record(data[r["offset"] - start:r["offset"] - start + r["length"]])
                kept = fields["WARC-Type"] == "response"
                digest = hashlib.sha1(payload).hexdigest() if kept else \
                    base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                if digest != r["payload_digest"]:
                    raise ValueError(f"{path} at {r['offset']}: the payload does not match its digest")
                rows.append((_page(fields["WARC-Record-ID"]), r["url"], fields["WARC-Type"],
                             _page(fields.get("WARC-Refers-To")), digest,
                             len(payload) if kept else None, payload if kept and with_payload else None))
            yield _batch(rows, _RECORD)
    if file:
        file.close()


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that rows of an index point to, each payload checked against its digest.

    Returns page_id, url, record_type (response or revisit), refers_to,
    payload_digest, payload_bytes and payload. The last two are null for revisits;
    without ``with_payload`` the payload is checked but always null.
    """
    return (
        index.select("path", "offset", "length", "url", "payload_digest")
        .repartition("path", F.floor(F.col("offset") / READ_BYTES)).sortWithinPartitions("path", "offset")
        .mapInArrow(lambda b: _read(b, with_payload), _RECORD)
    )


def archive_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read all records back, and say for each page how it is kept."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    index = write_archives(pages, shared_path(spark, "warc"))
    records = stored(read_records(index, with_payload=False).drop("payload"), "records")
    sizes = records.where("record_type = 'response'").groupBy("payload_digest") \
        .agg(F.first("payload_bytes").alias("kept_bytes"))
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes").join(sizes, "payload_digest", "left") \
        .withColumnRenamed("kept_bytes", "payload_bytes")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return records.where("record_type = 'response'").select(columns).union(revisits.select(columns))
