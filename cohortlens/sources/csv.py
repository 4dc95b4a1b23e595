"""Header CSV import and export that keeps text exact.

Export writes a header row, NULL as an empty field, no row index column, and does
not trim leading or trailing spaces (Spark's CSV writer trims by default).

Import binds columns by header name, turns the common missing-value tokens into
NULL and keeps every other field's characters exactly.  A field of a numeric column
that isn't a number of its type is rejected: it becomes NULL, and the load goes on.
Columns without a declared type take one from all their values.

``import_course_tables`` turns the seven CSV files in which the course data is
published into the Parquet tables that every job reads, and reports what was rejected.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import write_parquet
from cohortlens.sources.tables import TABLE_TYPES, table_path

# File name of each course table as published.
COURSE_FILES = {
    "courses": "courses.csv", "assessments": "assessments.csv", "vle": "vle.csv",
    "student_info": "studentInfo.csv", "student_registration": "studentRegistration.csv",
    "student_assessment": "studentAssessment.csv", "student_vle": "studentVLE.csv",
}

# Field values read as missing, the standard pandas missing-value token list.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Text that a column of decimals reads as a number.
_NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+|Infinity)([eE][+-]?[0-9]+)?\s*$"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Tables of codes, numbers and days only: no field of theirs holds a line break.
TABLES_WITHOUT_TEXT = {"courses", "assessments", "vle", "student_registration", "student_assessment", "student_vle"}

# A file whose fields may hold line breaks is read by one task, so files stay moderate.
ROWS_PER_FILE = 200_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files into the new folder ``path``.

    Every value is written as plain text; NULL becomes an empty field.  Each task
    writes its own part file, so the export is as parallel as ``df`` itself.
    """
    (df.write.mode("errorifexists")
       .options(**_CSV_OPTIONS)
       .option("nullValue", "")
       .option("maxRecordsPerFile", ROWS_PER_FILE)
       .csv(path))


def null_tokens(col: str, tokens: list[str] = MISSING_TOKENS):
    """NULL when the text equals one of ``tokens`` exactly, the text unchanged otherwise."""
    return F.when(F.col(col).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(col))


def as_number(text: Column, kind: str) -> Column:
    """``text`` as a number of type ``kind``, NULL if it isn't one; a whole number may be written as a decimal ("3.0")."""
    if kind == "double":
        return F.when(text.rlike(_NUMBER), text.try_cast("double"))
    # Other text is sorted out first: for each value that isn't a decimal, the cast would raise an error inside and catch it.
    exact = F.when(text.rlike(r"^[\x00-\x20]*[+-]?[\p{Nd}.]+([eE][+-]?\p{Nd}+)?[\x00-\x20]*$"), text.try_cast("decimal(38,10)"))
    return F.coalesce(text.try_cast(kind), F.when(exact % 1 == 0, exact.try_cast(kind)))


def value_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """The narrowest type that holds every value of each text column: whole numbers, decimals, else text."""
    if not columns:
        return {}
    whole = [F.col(c).isNull() | (F.col(c).rlike("^[+-]?[0-9]+$") & F.col(c).try_cast("bigint").isNotNull())
             for c in columns]
    decimal = [F.col(c).rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$") for c in columns]
    fits = df.agg(*[F.bool_and(w).alias(f"w{i}") for i, w in enumerate(whole)],
                  *[F.bool_and(d).alias(f"d{i}") for i, d in enumerate(decimal)]).first()
    return {c: "bigint" if fits[f"w{i}"] else "double" if fits[f"d{i}"] else "string" for i, c in enumerate(columns)}


def _fields(spark: SparkSession, path: str, line_breaks: bool) -> DataFrame:
    """All fields of header CSV files as text, so that nothing is inferred or bound by position."""
    return (spark.read.options(**_CSV_OPTIONS)
            .option("inferSchema", "false")
            .option("multiLine", line_breaks)
            .option("nullValue", None)
            .option("emptyValue", "")
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_csv(spark: SparkSession, path: str, types: list[tuple[str, str]],
             tokens: list[str] = MISSING_TOKENS, line_breaks: bool = True) -> DataFrame:
    """Read header CSV files and bind ``types`` to columns by header name.

    Missing-value tokens become NULL, then declared non-text columns are converted.
    Undeclared columns follow the declared ones, typed by their values.  Without
    ``line_breaks`` inside fields, a large file is split over several tasks.
    """
    raw = _fields(spark, path, line_breaks)
    present = set(raw.columns)
    missing = [col for col, _ in types if col not in present]
    if missing:
        raise ValueError(f"CSV header lacks declared columns: {missing}")
    declared = {col for col, _ in types}
    numbers = [t for t in tokens if re.match(_NUMBER, t)]  # other tokens become NULL as they aren't numbers
    out = [(null_tokens(col, tokens) if kind == "string" else as_number(null_tokens(col, numbers), kind)).alias(col) for col, kind in types]
    extra = [col for col in raw.columns if col not in declared]
    found = value_types(raw.select(*[null_tokens(col, tokens).alias(col) for col in extra]), extra)
    return raw.select(*out, *[null_tokens(col, tokens).cast(found[col]).alias(col) for col in extra])


def rejected_fields(spark: SparkSession, path: str, types: list[tuple[str, str]], line_breaks: bool = True) -> DataFrame:
    """``column_name`` and ``raw_text`` of each field in a numeric column that is neither missing nor a number of its type."""
    raw = _fields(spark, path, line_breaks)
    rejected = {col: as_number(F.col(col), kind).isNull() & null_tokens(col).isNotNull() for col, kind in types if kind != "string"}
    found = [F.when(is_rejected, F.struct(F.lit(col).alias("column_name"), F.col(col).alias("raw_text"))) for col, is_rejected in rejected.items()]
    return raw.where(reduce(or_, rejected.values())).select(F.explode(F.array_compact(F.array(*found))).alias("f")).select("f.*")


def import_course_tables(spark: SparkSession, csv_folder: str, folder: str) -> DataFrame:
    """Write the course tables in ``csv_folder`` as typed Parquet tables into the new ``folder`` and report on each column.

    The report has a row per file and column: ``row_count``, ``missing`` (empty fields and missing-value
    tokens) and ``rejected``.  The rejected fields themselves are in ``folder``'s table ``rejected_values``.
    """
    counts, rejected = [], [spark.createDataFrame([], "file_name string, column_name string, raw_text string")]
    for name, file in COURSE_FILES.items():
        path, line_breaks = f"{csv_folder.rstrip('/')}/{file}", name not in TABLES_WITHOUT_TEXT
        table = write_parquet(read_csv(spark, path, TABLE_TYPES[name], line_breaks=line_breaks), table_path(folder, name))
        row_count, *nulls = table.agg(F.count(F.lit(1)), *[F.count_if(F.col(col).isNull()) for col in table.columns]).first()
        counts += [(file, col, row_count, n) for col, n in zip(table.columns, nulls)]
        # A rejected field has become NULL, so the files are read again only for columns with NULLs.
        doubtful = [(col, kind) for (col, kind), n in zip(TABLE_TYPES[name], nulls) if n and kind != "string"]
        if doubtful:
            rejected.append(rejected_fields(spark, path, doubtful, line_breaks).select(F.lit(file).alias("file_name"), "*"))
    stored = write_parquet(reduce(DataFrame.union, rejected), table_path(folder, "rejected_values"))
    found = stored.groupBy("file_name", "column_name").agg(F.count(F.lit(1)).alias("rejected"))
    bad = F.coalesce("rejected", F.lit(0)).cast("bigint")
    columns = spark.createDataFrame(counts, "file_name string, column_name string, row_count bigint, nulls bigint")
    return columns.join(found, ["file_name", "column_name"], "left").select(
        "file_name", "column_name", "row_count", (F.col("nulls") - bad).alias("missing"), bad.alias("rejected"))
