"""Write captured web pages as WARC archives, read archives, and put the records of a capture together.

A capture is a request, the response to it and metadata about both. Each is a record of its own,
and a capture's records name each other in the field WARC-Concurrent-To. Where several captures
have one payload, only one response holds it; the others are revisit records that refer to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.rows import ROW, number_rows
from scrubline.llm.scratch import Scratch

#: Every record begins with this, so archives are read in pieces that end before it.
RECORD_START = "WARC/1."
_END = "\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_COLUMNS = ("archive string, type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
                  "fields map<string,string>, http string, payload binary, complete boolean")
_RECORD = pa.schema([*((name, pa.string()) for name in ("archive", "type", "record_id", "concurrent_to", "refers_to", "target_uri")),
                     ("fields", pa.map_(pa.string(), pa.string())), ("http", pa.string()), ("payload", pa.binary()), ("complete", pa.bool_())])


def payload_digest(data: Column) -> Column:
    """SHA-1 in upper-case base 32: every five hexadecimal digits are four of its digits."""
    sha1 = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(sha1, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, row: Column) -> Column:
    h = F.md5(F.concat(F.lit(f"{kind} "), row.cast("string")))
    parts = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("3"), F.substring(h, 14, 3)),
             F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(fields: dict[str, Column | str | None], block: Column) -> Column:
    """A record as text, without the two line ends after it. Fields that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit(RECORD_START + "1"), *lines,
                                F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))), F.lit(_END), block)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0, captured_at: datetime | None = None) -> None:
    """Write a request, a response or revisit, and a metadata record for every page, one
    gzip-compressed archive a task.

    Of pages with equal payloads of at least ``least_bytes``, that with the largest key holds the
    payload. Null html is an empty payload. The key stands in the metadata record, if there is one.
    Line breaks in a URL are escaped; without a URL, records have none. Repeated rows are captures
    of their own.
    """
    scratch = Scratch(pages.sparkSession, "warc")
    given = number_rows(pages.select(F.col(key).cast("long").alias("key"), F.regexp_replace(url, "[\r\n]", "%0A").alias("url"),
                                     F.coalesce(html, F.lit("")).alias("html")), "key", "html")
    found = given.withColumns({"digest": payload_digest(F.col("html")), "bytes": F.octet_length("html")})
    # Revisits are found among digests, so that pages need not meet by payload, however common one is.
    large = found.where(F.col("bytes") >= least_bytes).select("digest", "key", ROW)
    holders = (large.groupBy("digest").agg(F.max(F.struct("key", ROW)).alias("holder"), F.count("*").alias("pages"))
                    .where("pages > 1").select("digest", F.col(f"holder.{ROW}").alias("holder")))
    revisits = scratch.save(large.join(holders, "digest").where(F.col(ROW) != F.col("holder")).select(F.col(ROW).alias("of"), "holder"))
    rows = found.join(revisits, F.col(ROW) == F.col("of"), "left")

    again, own = F.col("holder").isNotNull(), _record_id("response", F.col(ROW))
    common = {"WARC-Date": (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ"), "WARC-Target-URI": F.col("url")}
    host, place = F.regexp_extract("url", "^[^:]*://([^/?#]*)", 1), F.regexp_replace("url", "^[^:]*://[^/?#]*/?|#.*", "")
    request = _record({"WARC-Type": "request", "WARC-Record-ID": _record_id("request", F.col(ROW)), "WARC-Concurrent-To": own, **common,
                       "Content-Type": "application/http; msgtype=request"},
                      F.concat(F.lit("GET /"), F.coalesce(place, F.lit("")), F.lit(" HTTP/1.1\r\nHost: "), F.coalesce(host, F.lit("")), F.lit(_END)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(_END))
    response = _record({"WARC-Type": F.when(again, "revisit").otherwise("response"), "WARC-Record-ID": own, **common,
                        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"), "WARC-Profile": F.when(again, _REVISIT),
                        "WARC-Refers-To": F.when(again, _record_id("response", F.col("holder"))),
                        "Content-Type": "application/http; msgtype=response"},
                       F.when(again, http).otherwise(F.concat(http, "html")))
    metadata = _record({"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", F.col(ROW)), "WARC-Concurrent-To": own, **common,
                        "Content-Type": "application/warc-fields"},
                       F.coalesce(F.concat(F.lit("page-id: "), F.col("key").cast("string"), F.lit("\r\n")), F.lit("")))
    rows.select(F.concat_ws(_END, request, response, metadata)).write.option("lineSep", _END).option("compression", "gzip").text(path)


def _parse(archive: str, data: bytes) -> tuple[dict, int]:
    """A record's columns, and how many bytes it needs in all. ``data`` begins after ``RECORD_START``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields: dict[str, str] = {}
    name = None
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields.setdefault(name, value.strip())
    size = fields.get("content-length", "")
    size = int(size) if size.isascii() and size.isdigit() else 0
    block, http = rest[:size], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        http = http.decode("utf-8", "replace")
    return {"archive": archive, "type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
            "concurrent_to": fields.get("warc-concurrent-to"), "refers_to": fields.get("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"), "fields": list(fields.items()), "http": http, "payload": block,
            "complete": len(rest) >= size}, len(head) + 4 + size


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the pieces of whole archives. A payload may hold the text at which archives are
    cut, so pieces are joined until a record has the length that it states."""
    done: list[dict] = []
    archive, parts, held, need = None, [], 0, 0

    def close() -> None:
        if parts:
            done.append(_parse(archive, b"".join(parts))[0])
            parts.clear()

    for batch in batches:
        for name, piece in zip(batch.column("archive").to_pylist(), batch.column("piece").to_pylist()):
            if name != archive or held >= need:
                close()
            if name != archive:
                # What comes before an archive's first record is no record.
                archive, held, need = name, 0, 0
                continue
            if parts:
                parts += [RECORD_START.encode(), piece]
                held += len(RECORD_START) + len(piece)
            else:
                parts.append(piece)
                held, need = len(piece), _parse(archive, piece)[1]
        if done:
            yield pa.RecordBatch.from_pylist(done, _RECORD)
            done = []
    close()
    if done:
        yield pa.RecordBatch.from_pylist(done, _RECORD)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of gzip-compressed archives, whole or in one stream a record.

    ``fields`` has all named fields with their names in lower case; the first counts where one
    repeats. The head of an HTTP message is in ``http``, and ``payload`` has the rest of the block.
    A record cut off by the archive's end has what is left of it, and ``complete`` is false.
    """
    pieces = spark.read.option("lineSep", RECORD_START).text(path)
    return pieces.select(F.col("_metadata.file_path").alias("archive"), F.col("value").cast("binary").alias("piece")).mapInArrow(_records, RECORD_COLUMNS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: response, request, metadata.

    A capture's records all name one of them as concurrent, which itself names none. By this they
    are joined: responses, and revisits in their place, with their request and metadata record.
    Each struct holds all columns of a record. A response without the others has nulls there. Of
    several requests or metadata records of one capture, that with the smallest record id counts.
    Records concurrent to no response have no row; several responses of one capture have a row each.
    """
    columns, capture = F.struct(*records.columns), F.coalesce("concurrent_to", "record_id")
    others = records.where(F.col("type").isin("request", "metadata")).groupBy(capture.alias("of")).agg(*[
        F.min_by(F.when(F.col("type") == kind, columns), F.when(F.col("type") == kind, F.col("record_id"))).alias(kind) for kind in ("request", "metadata")])
    responses = records.where(F.col("type").isin("response", "revisit")).select(capture.alias("capture"), columns.alias("response"))
    return responses.join(others, F.col("capture") == F.col("of"), "left").select("response", "request", "metadata")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written as archives and read back: what each capture's record is and refers to."""
    scratch = Scratch(spark, "archived-pages")
    archives = f"{scratch.folder}/archives"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    text = F.col("payload").cast("string")
    records = scratch.save(read_archives(spark, archives).select(
        "type", "record_id", "concurrent_to", "refers_to", F.octet_length("payload").cast("long").alias("bytes"), payload_digest(F.col("payload")).alias("digest"),
        F.when(F.col("type") == "metadata", F.regexp_extract(text, "page-id: (-?[0-9]+)", 1).try_cast("long")).alias("page_id")))
    found = scratch.save(assemble_captures(records).select("metadata.page_id", *[F.col(f"response.{c}") for c in ("type", "record_id", "refers_to", "bytes", "digest")]))
    responses, revisits = found.where("type = 'response'"), found.where("type = 'revisit'")
    held = responses.select(F.col("record_id").alias("holder"), F.col("page_id").alias("held_by"), F.col("bytes").alias("held_bytes"), F.col("digest").alias("held_digest"))
    return responses.select("page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
                            F.lit(None).cast("long").alias("refers_to")).unionAll(
        revisits.join(held, F.col("refers_to") == F.col("holder"), "left").select("page_id", "held_bytes", "held_digest", "type", "held_by"))
