"""Workforce jobs over the employees and departments tables of a folder.

Analyses other than the raw counts run on trimmed text (see
:func:`tessera.operators.workforce.clean_strings`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tessera.operators import workforce as ops
from tessera.plans import inputs
from tessera.session import materialize, new_work_path, run_concurrently
from tessera.sources.files import read_delimited, write_delimited

# Rows of each analysis that the whole job prints.
PRINTED_ROWS = 20

EMPLOYEES_SCHEMA = StructType(
    [
        StructField("emp_id", LongType()),
        StructField("name", StringType()),
        StructField("gender", StringType()),
        StructField("salary", IntegerType()),
        StructField("dept_id", LongType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
    ]
)
DEPARTMENTS_SCHEMA = StructType([StructField("dept_id", LongType()), StructField("dept_name", StringType())])
GENDER_COUNT_SCHEMA = StructType(
    [
        StructField("dept_id", LongType()),
        StructField("dept_name", StringType()),
        StructField("female_count", LongType()),
    ]
)


def _emp(spark: SparkSession, root: str) -> DataFrame:
    return ops.clean_strings(inputs.employees(spark, root))


def _dept(spark: SparkSession, root: str) -> DataFrame:
    return ops.clean_strings(inputs.departments(spark, root))


def clean_strings(spark: SparkSession, root: str) -> DataFrame:
    return _emp(spark, root)


def avg_salary_by_dept(spark: SparkSession, root: str) -> DataFrame:
    return ops.avg_salary_by_dept(inputs.employees(spark, root))


def headcount_by_dept(spark: SparkSession, root: str) -> DataFrame:
    return ops.headcount_by_dept(inputs.employees(spark, root))


def employees_with_dept(spark: SparkSession, root: str) -> DataFrame:
    return ops.employees_with_dept(_emp(spark, root), _dept(spark, root))


def high_earners(spark: SparkSession, root: str, above: int = 60000) -> DataFrame:
    return ops.high_earners(_emp(spark, root), above)


def top_salary_dept(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    return ops.top_salary_dept(inputs.employees(spark, root), k)


def empty_departments(spark: SparkSession, root: str) -> DataFrame:
    return ops.empty_departments(_dept(spark, root), inputs.employees(spark, root))


def total_headcount(spark: SparkSession, root: str) -> DataFrame:
    return ops.total_headcount(inputs.employees(spark, root))


def employees_in_city(spark: SparkSession, root: str, city: str = "Paris") -> DataFrame:
    return ops.employees_in_city(_emp(spark, root), city)


def payroll_by_city(spark: SparkSession, root: str) -> DataFrame:
    return ops.payroll_by_city(_emp(spark, root))


def salary_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.salary_percentiles(_emp(spark, root))


def store_gender_count(result: DataFrame, path: str) -> DataFrame:
    """Store the per-department gender count as headerless comma text and
    return it read back."""
    write_delimited(result, path)
    return read_delimited(result.sparkSession, path, GENDER_COUNT_SCHEMA, quote='"', multiline=True)


def gender_count_by_dept(spark: SparkSession, root: str, gender: str = "Female", output: str | None = None) -> DataFrame:
    """Employees of ``gender`` per department, stored as comma text and read back."""
    result = ops.gender_count_by_dept(_emp(spark, root), _dept(spark, root), gender)
    return store_gender_count(result, output or new_work_path(spark, "gender_count_by_dept"))


def workforce_analyses(emp: DataFrame, dept: DataFrame) -> dict[str, DataFrame]:
    """The ten analyses over already-trimmed employees and departments."""
    return {
        "avg_salary_by_dept": ops.avg_salary_by_dept(emp),
        "headcount_by_dept": ops.headcount_by_dept(emp),
        "employees_with_dept": ops.employees_with_dept(emp, dept),
        "high_earners": ops.high_earners(emp),
        "top_salary_dept": ops.top_salary_dept(emp),
        "empty_departments": ops.empty_departments(dept, emp),
        "total_headcount": ops.total_headcount(emp),
        "employees_in_city": ops.employees_in_city(emp),
        "payroll_by_city": ops.payroll_by_city(emp),
        "gender_count_by_dept": ops.gender_count_by_dept(emp, dept),
    }


def workforce_report(spark: SparkSession, employees_path: str, departments_path: str, output: str) -> DataFrame:
    """The whole workforce job over headerless comma files.

    Loads both files with their declared types, trims every text column, runs the ten analyses, prints the beginning of
    nine of them and stores the female headcount per department at ``output``, failing if it exists.
    Returns the stored result read back.
    """
    # The files are parsed and trimmed once for all analyses.
    emp, dept = (
        materialize(ops.clean_strings(read_delimited(spark, path, schema)), new_work_path(spark, name))
        for path, schema, name in (
            (employees_path, EMPLOYEES_SCHEMA, "employees"),
            (departments_path, DEPARTMENTS_SCHEMA, "departments"),
        )
    )
    analyses = workforce_analyses(emp, dept)
    stored = analyses.pop("gender_count_by_dept")
    actions = {name: lambda df=df: df.limit(PRINTED_ROWS).collect() for name, df in analyses.items()}
    results = run_concurrently({"gender_count_by_dept": lambda: store_gender_count(stored, output), **actions})
    for name, df in analyses.items():
        print(f"-- {name}", "\t".join(df.columns), *("\t".join(map(str, row)) for row in results[name]), sep="\n")
    return results["gender_count_by_dept"]
