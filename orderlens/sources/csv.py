"""CSV exports: loading them into typed tables and writing them.

Loading binds columns by header name, never by position: a file whose header
differs from that of the export's other files stops the load. It casts each
declared column from text with ANSI casts, so a malformed timestamp or a
non-numeric amount is an error rather than a NULL. Only an empty field is
NULL; text such as ``NA`` (Namibia's country code) is kept unless listed in
``null_values``. Money text with float noise (30.299999999999997) is rounded
to the cent by the cast to ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Only an unquoted empty field is NULL; a quoted empty field ("") is an
# empty string. Spark reads both as the empty string and then turns that
# into NULL, so quoted empty fields are read as a marker text that no export
# contains and mapped back to "" afterwards.
_EMPTY_MARK = "\u0000"
_READ_OPTIONS = {"header": "true", "escape": '"', "mode": "FAILFAST",
                 # Check every file's header, not only the first one's.
                 "enforceSchema": "false",
                 "emptyValue": _EMPTY_MARK,
                 "inferSchema": "false", "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


class MissingColumnsError(ValueError):
    pass


def read_csv_export(spark: SparkSession, path: str, schema: StructType,
                    null_values: tuple[str, ...] = (), line_breaks: bool = True) -> DataFrame:
    """Read a CSV export with a header into ``schema``'s columns and types.

    Pass ``line_breaks=False`` when no field holds a line break: large files
    are then read in parallel splits instead of one task each.
    """
    raw = spark.read.options(**_READ_OPTIONS, multiLine=line_breaks).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise MissingColumnsError(f"{path}: missing column(s) {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        text = F.col(f"`{f.name}`")
        text = F.when(text == F.lit(_EMPTY_MARK), F.lit("")).otherwise(text)
        if null_values:
            text = F.when(text.isin(*null_values), F.lit(None)).otherwise(text)
        cols.append(text.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as one CSV export folder, each file with a header.

    Every text is quoted, with doubled quotes, so commas, line breaks and outer
    spaces survive; NULL is an unquoted empty field, which keeps it apart from
    the empty text ``""``. Dates are ISO text and timestamps keep their
    microseconds. A file holding only the header is added, so that an export
    without rows has one too.

    Spark's CSV writer can only quote all fields, NULL included, or as few as
    possible; the lines are therefore built here and written as text.
    """
    def field(f: StructField) -> Column:
        text = F.col(f"`{f.name}`").cast("string")
        return F.coalesce(_quoted(text) if isinstance(f.dataType, StringType) else text, F.lit(""))

    header = ",".join(df.columns)
    line = F.concat_ws(",", *[field(f) for f in df.schema.fields])
    # The lower 33 bits of the id count the rows of a task, and a task writes one file.
    starts_file = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = df.select(F.when(starts_file, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    lines.write.mode("errorifexists").option("maxRecordsPerFile", 0).text(path)
    df.sparkSession.range(1, numPartitions=1).select(F.lit(header).alias("value")).write.mode("append").text(path)


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
