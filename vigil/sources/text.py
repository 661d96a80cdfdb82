"""Headed delimited text: the format in which clinical extracts arrive.

Reads find their columns by header name, give them declared types and use
FAILFAST, so a malformed timestamp or number raises instead of becoming null.
Writes put a header row first and leave nulls as empty fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vigil.sources.records import block_bytes, largest_file, text_records

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Private-use character that stands for a quoted empty field while reading.
EMPTY_TEXT = "\uE000"
CHART_COLUMNS = (
    "subject_id BIGINT, hadm_id BIGINT, stay_id BIGINT, charttime TIMESTAMP_NTZ, itemid BIGINT, "
    "value STRING, valuenum DOUBLE"
)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    optional: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read the columns of ``schema`` from headed text, found by name in whatever order the file has.

    Other columns of the file are ignored.  A column that the file lacks is an
    error, or with ``optional`` left out of the result.  Any unparsable field fails
    the job.  An empty field is null, and a quoted empty field (``""``) is empty text.

    Quoted fields may hold line breaks.  Files larger than a scan's blocks are then cut into
    records by many tasks (see ``vigil.sources.records``); others are read by one task each.
    ``multiline=False`` saves that work for text without breaks.
    """
    options = {
        "sep": sep,
        "escape": '"',
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "nullValue": "",
        "emptyValue": EMPTY_TEXT,
    }
    reader = spark.read.options(**options, header=True, multiLine=multiline, enforceSchema=False)
    declared = {f.name: f for f in (StructType.fromDDL(schema) if isinstance(schema, str) else schema)}
    header = reader.csv(path).columns
    missing = [name for name in declared if name not in header]
    if missing and not optional:
        raise ValueError(f"{path} lacks the column(s) {missing}; it has {header}")
    in_file_order = StructType([declared.get(name, StructField(name, StringType())) for name in header])
    if multiline and largest_file(spark, path) > block_bytes(spark):
        parsed = F.from_csv("record", in_file_order.toDDL(), options)
        rows = text_records(spark, path).select(parsed.alias("row")).select("row.*")
    else:
        rows = reader.schema(in_file_order).csv(path)
    rows = rows.select(*[name for name in declared if name in header])
    texts = [f.name for f in rows.schema.fields if isinstance(f.dataType, StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})


def read_chart_extract(spark: SparkSession, path: str) -> DataFrame:
    """Chart rows of a hospital's text extract, with the columns that the jobs use and the text as entered."""
    return read_delimited(spark, path, CHART_COLUMNS)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write headed text, nulls as empty fields, timestamps with microseconds.

    Text is written exactly: Spark's writer trims leading and trailing
    spaces by default, which would turn a code "M544 " into "M544" or a
    race " WHITE" into "WHITE".
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("timestampNTZFormat", WRITE_TIMESTAMP_FORMAT)
        .csv(path)
    )
