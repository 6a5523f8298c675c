"""Content-addressed web archive: each distinct payload is stored once.

An archive is a folder with two Parquet tables.  ``payloads`` holds the bytes of
each distinct payload under its SHA-256 digest, ``records`` the exact WARC
header of every record with the digest of its payload.  Joining them gives the
original records back, and the digest of every payload is checked on the way.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.session import fresh_path

CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: forty bits, ten hex digits, are eight characters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: "str | Column") -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page_id) if isinstance(page_id, str) else page_id, F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured: datetime | None = None) -> None:
    """Archive ``pages`` (page_id, url, html) into a new folder.

    Of pages with equal payloads the one with the smallest page_id is a response
    and the others revisit it.  A null page has an empty payload, a null url an
    empty target.  Repeated rows of a response are responses too.  All records are
    dated ``captured``, a time with its zone; without it, the time of this call.
    """
    date = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.parquet(f"{path}/payloads")

    described = rows.select(
        "page_id", "url", "digest", F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1")
    )
    firsts = described.groupBy("digest").agg(F.min("page_id").alias("response_id"))
    revisit = F.col("page_id") != F.col("response_id")
    header = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), _record_id("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id("response_id"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
    )
    described.join(firsts, "digest").select("digest", header.alias("header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``header, payload`` of every archived record; revisits come with the payload they refer to.

    Fails if a stored payload does not have the digest that it is filed under.
    """
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    broken = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    checked = payloads.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(broken).alias("payload"))
    return spark.read.schema("digest string, header string").parquet(f"{path}/records").join(checked, "digest").drop("digest")


def header_field(name: str) -> Column:
    """Value of a field of ``header``, null if it is not there."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(F.contains("header", F.lit(f"{CRLF}{name}: ")), value)


def export_warc(records: DataFrame, path: str) -> None:
    """Write records as plain gzip-compressed WARC files; revisits leave their payload out."""
    body = F.when(header_field("WARC-Type") == "revisit", "").otherwise(F.col("payload").cast("string"))
    text = F.concat("header", F.lit(CRLF * 2), body)
    text_rows = records.select(text.alias("value"))
    text_rows.write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list what its records say and hold."""
    path = fresh_path(spark, "web_archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    number = lambda field: F.regexp_extract(header_field(field), r"<urn:page:(-?\d+)>", 1).cast("long")
    return read_archive(spark, path).select(
        number("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
    )
