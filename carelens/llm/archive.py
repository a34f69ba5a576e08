"""Content-addressed web archive: each payload stored once, exact record headers apart, joined when read.

``headers`` holds one row per record with its WARC header block and the SHA-256 of its payload; ``payloads``
holds every distinct payload under that digest. Reading checks each stored payload against its digest and
joins it to its headers, which gives back the original records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import shared_root
from carelens.sources.tables import read_table

# Payloads shorter than this are always stored as full records, never as references to another.
REVISIT_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(date: str) -> Column:
    """The header block of a record; CR and LF inside a url become spaces, a null url has no field."""
    revisit = F.col("record_type") == "revisit"
    fields = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), F.translate("url", "\r\n", "  ")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("holder").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"), F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size")).cast("string")))
    return F.concat(fields, F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Of records with equal payloads of at least ``REVISIT_BYTES`` the one with the largest id is the response
    and the others revisit it. A null html is an empty payload. Repeated rows give repeated records; records
    without an id never serve as the response of others that have one. ``date`` is the capture date in the
    headers. Other columns are not archived.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    facts = records.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"), F.length("payload").alias("size"))
    holders = (facts.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("holder")))
    response = (F.col("size") < REVISIT_BYTES) | F.col("page_id").eqNullSafe(F.col("holder")) | F.col("holder").isNull()
    typed = facts.join(holders, "digest", "left").withColumn("record_type", F.when(response, "response").otherwise("revisit"))
    typed.select("digest", _header(date).alias("header")).write.parquet(f"{path}/headers")
    records.groupBy("digest").agg(F.max("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records: ``header`` text, ``payload`` bytes and the fields parsed from the header.

    Reading fails when a payload does not match its digest or is missing, rather than return other bytes.
    """
    store = spark.read.parquet(f"{path}/payloads").withColumn("sound", F.sha2("payload", 256) == F.col("digest")).select(
        "digest", F.when(F.col("sound"), F.col("payload")).alias("payload"), F.when(F.col("sound"), F.length("payload").cast("long")).alias("payload_bytes"),
        F.when(F.col("sound"), F.sha1("payload")).alias("payload_digest"))
    headers = spark.read.parquet(f"{path}/headers")

    def field(pattern: str) -> Column:
        return F.regexp_extract("header", rf"\r\n{pattern}", 1)

    broken = F.raise_error(F.concat(F.lit("payload missing or damaged: "), "digest"))
    return headers.join(store, "digest", "left").select(
        field(r"WARC-Record-ID: <urn:page:(-?\d*)>").try_cast("long").alias("page_id"),
        F.coalesce("payload_bytes", broken.cast("long")).alias("payload_bytes"), "payload_digest",
        field(r"WARC-Type: (\w+)").alias("record_type"),
        field(r"WARC-Refers-To: <urn:page:(-?\d+)>").try_cast("long").alias("refers_to"), "header",
        F.coalesce("payload", broken.cast("binary")).alias("payload"))


def export_warc(records: DataFrame, path: str) -> None:
    """Write records read from an archive as gzipped WARC files, one per partition.

    A record is its header block, its payload (none for revisits) and two line ends.
    """
    body = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    (records.select(F.concat("header", body).alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("compression", "gzip").text(path))


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive every page, read the archive back and report each record's payload and type."""
    path = f"{shared_root(spark)}/archive/{uuid.uuid4().hex}"
    write_archive(read_table(spark, source, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
