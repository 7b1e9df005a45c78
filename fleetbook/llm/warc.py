"""A content-addressed WARC archive.

``payloads/`` stores the bytes of each different payload once, under their
SHA-256; ``records/`` keeps the exact header text of every record. Reading
joins the two by digest, verifies the stored bytes against it and gives back
the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Records with equal payloads of at least this many bytes refer to the first one.
REVISIT_BYTES = 100
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "


def _header(name: str, value: Column) -> Column:
    """One header line, or NULL (left out) for a NULL value; line breaks in
    a value are percent-encoded."""
    value = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), value)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``folder``.

    The payload is ``html`` in UTF-8, empty for NULL. Of the rows with equal
    payloads of at least ``REVISIT_BYTES`` bytes the one with the smallest
    page_id becomes a response, the others revisit it; shorter payloads are
    all responses. Repeated rows of one page_id are equal records. A NULL url
    has no target header, a NULL page_id no record id; such a record refers to
    the first one that has an id. Other columns are ignored. ``date`` is the
    capture time written to every header.
    """
    spark = pages.sparkSession
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    named = pages.select("page_id", "url", body.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    (named.groupBy("digest").agg(F.min("page_id").alias("first_page"),
                                 F.any_value("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))
    first = spark.read.parquet(f"{folder}/payloads").select("digest", "first_page")
    revisit = ((F.col("bytes") >= REVISIT_BYTES) & F.col("first_page").isNotNull()
               & ~F.col("page_id").eqNullSafe(F.col("first_page")))
    http = F.concat(F.lit(_HTTP), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    lines = [F.lit("WARC/1.1"),
             _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
             _header("WARC-Record-ID", _record_id(F.col("page_id"))),
             _header("WARC-Target-URI", F.col("url")),
             _header("WARC-Date", F.lit(date)),
             _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
             _header("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_page")))),
             F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                                   "identical-payload-digest")),
             _header("Content-Type", F.lit("application/http; msgtype=response")),
             _header("Content-Length", length.cast("string"))]
    (named.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes"))
     .join(first, "digest")
     .select("digest", F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http).alias("head"))
     .write.option("compression", "zstd").parquet(f"{folder}/records"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive, one row each.

    ``page_id``, ``record_type`` and ``refers_to`` are parsed from the header
    text. ``payload`` is the full payload, also of revisits; ``payload_bytes``
    and ``payload_digest`` are computed from the stored bytes, and
    ``verified`` says whether they match the digest in the header. ``record``
    is the record exactly as a WARC file holds it. Payload bytes are only
    shuffled when ``payload`` or ``record`` is used.
    """
    stored = spark.read.parquet(f"{folder}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"))
    records = spark.read.parquet(f"{folder}/records").join(stored, "digest")

    def field(pattern: str) -> Column:
        # Only lines of the WARC header, which ends at the first empty line.
        found = F.regexp_extract(F.substring_index("head", "\r\n\r\n", 1), rf"\r\n{pattern}", 1)
        return F.nullif(found, F.lit(""))

    kind = field(r"WARC-Type: (\w+)")
    return records.select(
        field(r"WARC-Record-ID: <urn:page:(-?\d+)>").cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", kind.alias("record_type"),
        field(r"WARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        (field(r"WARC-Payload-Digest: sha256:(\w+)") == F.col("payload_digest")).alias("verified"),
        "head", "payload",
        F.concat(F.encode("head", "UTF-8"),
                 F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload")),
                 F.lit(b"\r\n\r\n")).alias("record"))
