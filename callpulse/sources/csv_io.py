"""CSV sources and sinks that round-trip text exactly.

Writing: each record is formatted by native expressions. A field is quoted when it
holds a comma, a quote, a line end or a leading or trailing space (or is empty),
and inner quotes are doubled; NULL is an unquoted empty field and the empty
string a quoted empty field. Every output file starts with one header line of
lower-case column names. Spark's own CSV writer cannot be used for this: it does
not quote leading or trailing spaces, so the records are formatted here and
written as text, one file per partition.

Reading: multi-line aware, no trimming, an unquoted empty field is NULL and a
quoted empty field the empty string; a value that does not parse fails the read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NEEDS_QUOTES = r'[,"\r\n]|^\s|\s$'
# The reader maps an unquoted empty field to this value, which is then read as
# NULL; a quoted empty field stays the empty string.
_NULL_MARK = "\u0000"


def csv_field(col: Column, dtype: T.DataType) -> Column:
    """One CSV field: NULL empty, quoted when needed, inner quotes doubled."""
    if isinstance(dtype, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        text = col.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(text.isNull(), F.lit(""))
        .when(text.rlike(_NEEDS_QUOTES) | (text == ""), quoted)
        .otherwise(text)
    )


def csv_lines(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One ``line`` string per row: the row as a CSV record without its line end."""
    cols = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = [csv_field(F.col(c), types[c]) for c in cols]
    return df.select(F.concat_ws(",", *fields).alias("line"))


def _with_header(header: str):
    def prepend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        line_type = first.schema.field("line").type if first is not None else pa.string()
        schema = pa.schema([pa.field("line", line_type, nullable=True)])
        yield pa.RecordBatch.from_arrays([pa.array([header], type=line_type)], schema=schema)
        if first is not None:
            yield pa.RecordBatch.from_arrays([first.column(0)], schema=schema)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0)], schema=schema)
    return prepend


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None,
              mode: str = "errorifexists") -> None:
    """Write ``df`` (or the chosen ``columns``) as a CSV folder with headers.

    Columns whose names start with ``_`` are internal and are not written.
    """
    cols = [c for c in (columns or df.columns) if not c.startswith("_")]
    header = ",".join(c.lower() for c in cols)
    lines = csv_lines(df, cols)
    with_header = lines.mapInArrow(_with_header(header), "line string")
    with_header.write.mode(mode).option("lineSep", "\n").text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             fail_fast: bool = True) -> DataFrame:
    """Typed CSV scan: one header line, ``"`` quoting, multi-line fields."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
        .csv(path)
    )


def infer_csv(spark: SparkSession, path: str, money_columns: list[str] | None = None) -> DataFrame:
    """CSV scan with column types inferred from the files; money columns are then
    cast to ``decimal(10,2)`` since inference would make them doubles."""
    df = (
        spark.read.option("header", True).option("multiLine", True)
        .option("escape", '"').option("inferSchema", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    for c in money_columns or []:
        df = df.withColumn(c, F.col(c).cast("decimal(10,2)"))
    return df
