"""Typed readers for the seven course tables.

Each table has declared column types.  Columns are bound by name, never by
position: a declared column is cast to its declared type, a column the file has
but the declaration lacks is kept as it is, and text is never trimmed or
re-cased.  ``load_catalog`` reads a set of tables and reports (instead of failing
on) any table whose files are missing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of the seven course tables, in file order.
TABLE_TYPES: dict[str, list[tuple[str, str]]] = {
    "courses": [
        ("code_module", "string"), ("code_presentation", "string"),
        ("module_presentation_length", "int"),
    ],
    "assessments": [
        ("code_module", "string"), ("code_presentation", "string"),
        ("id_assessment", "bigint"), ("assessment_type", "string"),
        ("date", "int"), ("weight", "double"),
    ],
    "vle": [
        ("id_site", "bigint"), ("code_module", "string"), ("code_presentation", "string"),
        ("activity_type", "string"), ("week_from", "int"), ("week_to", "int"),
    ],
    "student_info": [
        ("code_module", "string"), ("code_presentation", "string"), ("id_student", "bigint"),
        ("gender", "string"), ("region", "string"), ("highest_education", "string"),
        ("imd_band", "string"), ("age_band", "string"), ("num_of_prev_attempts", "int"),
        ("studied_credits", "int"), ("disability", "string"), ("final_result", "string"),
    ],
    "student_registration": [
        ("code_module", "string"), ("code_presentation", "string"), ("id_student", "bigint"),
        ("date_registration", "int"), ("date_unregistration", "int"),
    ],
    "student_assessment": [
        ("id_assessment", "bigint"), ("id_student", "bigint"), ("date_submitted", "int"),
        ("is_banked", "int"), ("score", "double"),
    ],
    "student_vle": [
        ("code_module", "string"), ("code_presentation", "string"), ("id_student", "bigint"),
        ("id_site", "bigint"), ("date", "int"), ("sum_click", "int"),
    ],
}

COURSE_TABLES = list(TABLE_TYPES)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def file_state(spark: SparkSession, folder: str, name: str) -> tuple[int, int, int]:
    """Modification time, bytes and number of files of table ``name``: they change when its files do."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    content = files.getContentSummary(path)
    return files.getFileStatus(path).getModificationTime(), content.getLength(), content.getFileCount()


def spark_schema(name: str) -> str:
    """The declared schema of a course table as a DDL string (``col type, ...``)."""
    return ", ".join(f"{col} {kind}" for col, kind in TABLE_TYPES[name])


def bind_declared_types(df: DataFrame, declared: list[tuple[str, str]]) -> DataFrame:
    """Cast declared columns to their types by name; keep undeclared columns unchanged.

    Declared columns come first in declared order, extra columns follow in file order.
    A declared column the input lacks is an error, since no job can run without it.
    """
    present = set(df.columns)
    missing = [col for col, _ in declared if col not in present]
    if missing:
        raise ValueError(f"missing declared columns: {missing}")
    names = {col for col, _ in declared}
    typed = [F.col(col).cast(kind).alias(col) for col, kind in declared]
    extra = [F.col(col) for col in df.columns if col not in names]
    return df.select(*typed, *extra)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one course table from ``folder`` with its declared types bound by name."""
    df = spark.read.parquet(table_path(folder, name))
    if name in TABLE_TYPES:
        df = bind_declared_types(df, TABLE_TYPES[name])
    return df


def read_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """Read several tables; every one of them is required."""
    return {name: read_table(spark, folder, name) for name in names}


def _is_missing_path(err: AnalysisException) -> bool:
    condition = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    return "PATH_NOT_FOUND" in condition or "Path does not exist" in str(err)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files at ``path``, no rows if it doesn't exist yet; any other read error still raises."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
        return spark.createDataFrame([], schema)


def load_catalog(spark: SparkSession, folder: str,
                 names: list[str] | None = None) -> tuple[dict[str, DataFrame], list[str]]:
    """Read the named tables, skipping (and returning the names of) those whose files are missing.

    A missing table is reported, never fatal; any other read error still raises.
    """
    tables: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names or COURSE_TABLES:
        try:
            tables[name] = read_table(spark, folder, name)
        except AnalysisException as err:
            if not _is_missing_path(err):
                raise
            missing.append(name)
    return tables, missing


def register_views(tables: dict[str, DataFrame]) -> None:
    """Keep loaded tables for later SQL jobs as temporary views named like the tables."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def catalog_report(spark: SparkSession, folder: str, names: list[str] | None = None,
                   keep_views: bool = True) -> DataFrame:
    """One row per requested table: whether it loaded, its row count and its column count.

    Loaded tables stay available to later jobs as temporary views under their names.
    The row counts of all loaded tables come from one union plan, so the whole report is
    a single job of per-file counts (Parquet answers them from footers where it can).
    """
    names = names or COURSE_TABLES
    tables, _ = load_catalog(spark, folder, names)
    if keep_views:
        register_views(tables)
    parts = []
    for name in names:
        if name in tables:
            df = tables[name]
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("loaded"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.lit(len(df.columns)).cast("int").alias("column_count")))
        else:
            parts.append(spark.range(1).select(
                F.lit(name).alias("table_name"), F.lit(False).alias("loaded"),
                F.lit(None).cast("bigint").alias("row_count"),
                F.lit(None).cast("int").alias("column_count")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
