"""Employees from an id stream, looked up in the department dimension.

Every id not divisible by ten is an employee with derived names and
department number ``value % 10``. Department ids are text (the dimension
is a CSV file read with its header, every column a string); an id matches
when it reads as a decimal integer equal to the employee's department. A
repeated department id gives one output row per department row; ids that
are not integers match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators.joins import enrich
from streamtables.operators.windows import windowed
from streamtables.session import run_folder
from streamtables.sources.files import read_files
from streamtables.sources.tables import read_table, stream_table
from streamtables.streaming.sinks import drain, write_stream

EMPLOYEE_COLUMNS = ["value", "emitted_at", "firstName", "lastName", "departmentId"]
OUTPUT_COLUMNS = EMPLOYEE_COLUMNS + ["id", "name"]


def employees(ids: DataFrame) -> DataFrame:
    """Ids not divisible by ten, with first and last name and department."""
    return (ids.where(F.col("value") % 10 != 0)
            .select("value", "emitted_at",
                    F.concat(F.lit("firstName"), F.col("value").cast("string")).alias("firstName"),
                    F.concat(F.lit("lastName"), F.col("value").cast("string")).alias("lastName"),
                    (F.col("value") % 10).cast("long").alias("departmentId")))


def department_key(dim: DataFrame) -> DataFrame:
    """The dimension with ``__dept``: its id read as a decimal integer, or null."""
    return dim.withColumn("__dept", F.when(F.col("id").rlike(r"^[+-]?[0-9]+$"),
                                           F.col("id").try_cast("long")))


def lookup(ids: DataFrame, dim: DataFrame, how: str = "inner") -> DataFrame:
    """Employees joined to their departments (``how`` as in ``enrich``)."""
    emp = employees(ids)
    keyed = department_key(dim)
    joined = enrich(emp, keyed, emp["departmentId"] == keyed["__dept"], how,
                    keys=("departmentId", "__dept"))
    if how in ("left_semi", "left_anti"):
        return joined.select(*EMPLOYEE_COLUMNS)
    return joined.select(*OUTPUT_COLUMNS)


def read_department_csv(spark: SparkSession, path: str) -> DataFrame:
    """The department CSV: header line names the columns, every column is
    text, an empty field is null and nothing is trimmed."""
    return read_files(spark, path, "csv", header=True, ignoreLeadingWhiteSpace="false",
                      ignoreTrailingWhiteSpace="false").select("id", "name")


def run_lookup(spark: SparkSession, ids_stream: DataFrame, dim: DataFrame, table: str,
               checkpoint: str, how: str = "inner") -> None:
    """Enrich the id stream batch by batch (append mode) into a Parquet table."""
    drain(write_stream(lookup(ids_stream, dim, how), "parquet", mode="append", checkpoint=checkpoint,
                       path=table, trigger="available_now"))


def lookup_stream_job(spark: SparkSession, data_dir: str, dim: DataFrame, how: str) -> DataFrame:
    """Stream the stored ids against ``dim`` (append mode) and read back the table."""
    work = run_folder(spark, f"department_lookup_{how}")
    run_lookup(spark, stream_table(spark, data_dir, "employee_ids"), dim, f"{work}/table",
               f"{work}/checkpoint", how)
    cols = EMPLOYEE_COLUMNS if how == "left_semi" else OUTPUT_COLUMNS
    return spark.read.parquet(f"{work}/table").select(*cols)


def _dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments").select("id", "name")


def _ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_ids")


def department_lookup_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-static left outer lookup: unknown departments give null fields at once."""
    return lookup_stream_job(spark, data_dir, _dim(spark, data_dir), "left_outer")


def department_lookup_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with at least one department, each once."""
    return lookup_stream_job(spark, data_dir, _dim(spark, data_dir), "left_semi")


def department_lookup_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch right outer join: departments no employee matches are kept."""
    return lookup(_ids(spark, data_dir), _dim(spark, data_dir), "right_outer")


def department_lookup_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch full outer join of employees and departments."""
    return lookup(_ids(spark, data_dir), _dim(spark, data_dir), "full_outer")


def headcount(ids: DataFrame, dim: DataFrame, size: str = "1 hour") -> DataFrame:
    """Matched employees per department row and tumbling hour of emission."""
    matched = lookup(ids, dim, "inner")
    out = windowed(matched, "emitted_at", size, ["id", "name"], {"employees": F.count(F.lit(1))})
    return out.select("window_start", "window_end", "id", "name", "employees")


def department_headcount_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched employees per department row and hour of emission."""
    return headcount(_ids(spark, data_dir), _dim(spark, data_dir))


# Reference SQL (DuckDB) over views named employee_ids and departments.
_EMP = """(SELECT value, emitted_at, 'firstName' || value AS firstName, 'lastName' || value AS lastName,
          value % 10 AS departmentId FROM employee_ids WHERE value % 10 <> 0)"""
_DEPT = """(SELECT id, name, CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN try_cast(id AS BIGINT) END AS k
           FROM departments)"""

DEPARTMENT_LOOKUP_SQL = f"""
SELECT e.value, e.emitted_at, e.firstName, e.lastName, e.departmentId, d.id, d.name
FROM {_EMP} e JOIN {_DEPT} d ON e.departmentId = d.k
"""
DEPARTMENT_LOOKUP_LEFT_SQL = DEPARTMENT_LOOKUP_SQL.replace(" JOIN ", " LEFT JOIN ")
DEPARTMENT_LOOKUP_RIGHT_SQL = DEPARTMENT_LOOKUP_SQL.replace(" JOIN ", " RIGHT JOIN ")
DEPARTMENT_LOOKUP_FULL_SQL = DEPARTMENT_LOOKUP_SQL.replace(" JOIN ", " FULL JOIN ")
DEPARTMENT_LOOKUP_SEMI_SQL = f"""
SELECT e.value, e.emitted_at, e.firstName, e.lastName, e.departmentId
FROM {_EMP} e WHERE EXISTS (SELECT 1 FROM {_DEPT} d WHERE d.k = e.departmentId)
"""
DEPARTMENT_HEADCOUNT_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, e.emitted_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 1 HOUR, e.emitted_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 HOUR AS window_end,
       d.id, d.name, count(*) AS employees
FROM {_EMP} e JOIN {_DEPT} d ON e.departmentId = d.k GROUP BY ALL
"""
