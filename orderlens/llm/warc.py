"""A content-addressed web archive.

Payload bytes are stored once under their SHA-256. The exact header blocks of
the WARC records lie in a table of their own and name the payload by digest;
joining the two gives back the original records. Equal payloads that are long
enough are written as one response and revisits that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 1000
CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    """A header line; none where the value is null. Line breaks are escaped."""
    clean = F.regexp_replace(F.regexp_replace(value.cast("string"), "\r", "%0D"), "\n", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(CRLF)), F.lit(""))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url: str = "url", html: str = "html",
                  date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive one record per row of ``pages`` in the new folder ``path``.

    The payload is the HTML in UTF-8; null is empty. Of records with equal
    payloads of ``min_revisit_bytes`` or more, the one with the largest id is
    the response and the others revisit it; shorter ones are all responses.
    Rows that repeat an id are records of their own, of the same type. Other
    columns are not archived.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("page"), F.col(url).alias("url"), payload.alias("payload"))
    keyed = rows.withColumn("address", F.sha2("payload", 256))

    (keyed.select("address", "payload").dropDuplicates(["address"])
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))

    records = keyed.select("page", "url", "address", F.sha1("payload").alias("sha1"),
                           F.octet_length("payload").cast("long").alias("bytes"))
    responses = (records.where(F.col("bytes") >= min_revisit_bytes)
                 .groupBy("address").agg(F.max("page").alias("response")))
    records = records.join(responses, "address", "left")
    revisit = F.col("page") < F.col("response")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
                    _line("Content-Length", F.col("bytes")), F.lit(CRLF))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Refers-To", F.when(revisit, _record_id(F.col("response")))),
        _line("WARC-Profile", F.when(revisit, PROFILE)),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit(CRLF), http)
    (records.select("page", "address", header.alias("header"))
     .write.option("compression", "zstd").parquet(f"{path}/headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, with their full payloads.

    Columns: ``page`` (the id), ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` (SHA-1, computed from the bytes), ``payload_bytes``,
    ``payload``, and ``record``: the exact bytes of the WARC record. A payload
    that no longer matches its address stops the read.
    """
    headers = spark.read.parquet(f"{path}/headers")
    page_type = headers.schema["page"].dataType
    intact = F.sha2("payload", 256) == F.col("address")
    payloads = (spark.read.parquet(f"{path}/payloads")
                .select("address", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
                        F.when(intact, F.sha1("payload")).otherwise(
                            F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))))
                        .alias("payload_digest")))

    def field(name: str) -> Column:
        value = F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)", 1)
        return F.when(value != "", value)

    kind = field("WARC-Type")
    block = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(payloads, "address").select(
        "page", field("WARC-Target-URI").alias("url"), kind.alias("record_type"),
        F.regexp_extract(field("WARC-Refers-To"), "<urn:page:(.*)>", 1).cast(page_type).alias("refers_to"),
        "payload_digest", "payload_bytes", "payload",
        F.concat(F.encode("header", "UTF-8"), block, F.lit(f"{CRLF}{CRLF}".encode())).alias("record"))


def export_warc(records: DataFrame, path: str) -> None:
    """Write the records of ``read_archive`` as gzipped ``.warc`` files, one per
    partition, in the new folder ``path``."""
    (records.select(F.decode(F.expr("substring(record, 1, octet_length(record) - 4)"), "UTF-8"))
     .write.option("lineSep", CRLF + CRLF).option("compression", "gzip").text(path))
