"""A content-addressed archive of web pages.

An archive is a folder with two tables. ``payloads`` holds the bytes of each distinct page body once, under its SHA-256
digest. ``records`` holds, for every page, the exact header block of its WARC/1.1 record and that digest. Reading joins
them: it gives every original record back, byte for byte, and checks the bytes against their digests. ``export_records``
writes the records as WARC files, and ``read_warc`` reads WARC files of any origin, compressed ones too.

Of pages with equal bodies, the one with the smallest id gets a response record and the others revisit records that
refer to it. Defined cases: a null body is empty; repeated rows are revisits of their first; a null page id comes last;
line breaks in a url are written as %0D and %0A.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.session import cut_lineage, shared_dir

END = "\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hexadecimal: Column) -> Column:
    """RFC 4648 base32 of a hexadecimal SHA-1 digest, five bytes at a time."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _urn(*parts: Column) -> Column:
    digest = F.md5(F.concat_ws("/", *parts))
    cuts = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(name + ": "), value.cast("string"), F.lit(END)), F.lit(""))


def write_archive(pages: DataFrame, path: str) -> None:
    """Store the pages (page_id, url, html) as an archive in the new folder ``path``."""
    body = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    # The row number tells repeated rows apart; it is stored before it is used twice.
    rows = cut_lineage(pages.select("page_id", "url", body.alias("b")).select(
        "page_id", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"), F.sha2("b", 256).alias("digest"),
        base32(F.sha1("b")).alias("sha1"), F.octet_length("b").alias("n"), F.monotonically_increasing_id().alias("row")))
    order = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "row")
    first = rows.groupBy("digest").agg(F.min(order).alias("first"))
    joined = rows.join(first, "digest")
    new, now = F.col("row") == F.col("first.row"), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    http = F.concat(F.lit(HTTP), F.col("n").cast("string"), F.lit(END + END))
    warc = F.concat(
        F.lit("WARC/1.1" + END), _field("WARC-Type", F.when(new, "response").otherwise("revisit")),
        _field("WARC-Record-ID", _urn(F.col("page_id"), F.col("row"))), _field("WARC-Date", now), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _field("WARC-Refers-To", F.when(~new, _urn(F.col("first.page_id"), F.col("first.row")))),
        _field("WARC-Profile", F.when(~new, F.lit(PROFILE))), _field("Page-ID", F.col("page_id")),
        _field("Refers-To-Page-ID", F.when(~new, F.col("first.page_id"))),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", F.octet_length(http) + F.when(new, F.col("n")).otherwise(0)), F.lit(END))
    joined.select("digest", F.concat(warc, http).alias("header")).write.parquet(f"{path}/records")
    (pages.select(body.alias("payload")).select(F.sha2("payload", 256).alias("digest"), "payload").dropDuplicates(["digest"])
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: header (exact text), payload (all bytes, for revisits too); damaged payloads raise an error."""
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
    return spark.read.parquet(f"{path}/records").join(payloads.select("digest", intact.alias("payload")), "digest").select("header", "payload")


def header_field(name: str) -> Column:
    """A field of the record header, or null."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def export_records(records: DataFrame, path: str) -> None:
    """Write the records as uncompressed WARC files; revisit records have no payload."""
    block = F.when(header_field("WARC-Type") == "response", F.decode("payload", "utf-8")).otherwise("")
    records.select(F.concat("header", block)).write.option("lineSep", END + END).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files: header (exact text, that of HTTP included), payload and whether the record is complete.

    Revisit records get the payload of the response that they refer to, if the files hold it. Files are cut where a new
    record begins, so large uncompressed ones are read in parts; a record whose own content holds such a place is incomplete.
    """
    start, blank = "WARC/1.", END + END
    cut = spark.read.option("lineSep", blank + start).text(path).filter("value <> ''")
    value = F.when(F.startswith("value", F.lit(start)), F.substr("value", F.lit(len(start) + 1))).otherwise(F.col("value"))
    # Texts may hold any bytes, so they are only searched for line breaks and cut by bytes.
    rows = cut.select(value.alias("value")).withColumn("warc", F.substring_index("value", blank, 1))
    rows = rows.select(F.concat(F.lit(start), "warc", F.lit(blank)).alias("header"),
                       F.substr(F.col("value").cast("binary"), F.octet_length("warc") + len(blank) + 1).alias("rest"))
    size = F.coalesce(header_field("Content-Length").cast("int"), F.lit(0))
    rows = rows.select("header", (F.octet_length("rest") >= size).alias("complete"), F.substr("rest", F.lit(1), size).alias("block"))
    http = F.when(F.startswith(header_field("Content-Type"), F.lit("application/http")), F.concat(F.substring_index(F.col("block").cast("string"), blank, 1), F.lit(blank)))
    rows = rows.withColumn("http", F.coalesce(http, F.lit(""))).select(
        header_field("WARC-Type").alias("type"), header_field("WARC-Record-ID").alias("id"), header_field("WARC-Refers-To").alias("refers_to"),
        F.concat("header", "http").alias("header"), F.substr("block", F.octet_length("http") + 1).alias("payload"), "complete")
    revisit = F.col("type") == "revisit"
    first = rows.filter(~revisit).select(F.col("id").alias("refers_to"), F.col("payload").alias("_payload"))
    found = rows.filter(revisit).join(first, "refers_to", "left").select("header", F.coalesce("_payload", "payload").alias("payload"), "complete")
    return rows.filter(~F.coalesce(revisit, F.lit(False))).select("header", "payload", "complete").unionByName(found)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every row of ``pages``, then reads the records back and describes them."""
    path = f"{shared_dir(spark)}/web-archive/{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archive(spark, path).select(
        header_field("Page-ID").cast("long").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32(F.sha1("payload")).alias("payload_digest"), header_field("WARC-Type").alias("record_type"),
        header_field("Refers-To-Page-ID").cast("long").alias("refers_to"))
