"""Workforce analyses over employees and departments.

Inputs: ``emp(emp_id, name, gender, salary, dept_id, city, country)`` and
``dept(dept_id, dept_name)``. Except for the plain counts, the analyses take
the output of :func:`clean_strings`, which strips padding from every text
column. Employee counts count non-NULL ``emp_id`` values, so a row without an
id is not an employee.

Each ``*_SQL`` constant states the same result in DuckDB SQL over tables named
``employees`` and ``departments``; ``TRIM_SQL`` is the DuckDB form of the
control-character trim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.text import trim_controls
from tessera.operators.joins import dimension_join

EMPLOYEE_COLUMNS = ["emp_id", "name", "gender", "salary", "dept_id", "city", "country"]


def clean_strings(df: DataFrame) -> DataFrame:
    """Every string column stripped of leading and trailing U+0000..U+0020."""
    return df.select(
        *[
            trim_controls(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


CLEAN_STRINGS_SQL = f"""
SELECT emp_id, {_trim_sql('name')} AS name, {_trim_sql('gender')} AS gender, salary, dept_id,
       {_trim_sql('city')} AS city, {_trim_sql('country')} AS country
FROM employees
"""
_CLEAN_EMP = f"({CLEAN_STRINGS_SQL})"
_CLEAN_DEPT = f"(SELECT dept_id, {_trim_sql('dept_name')} AS dept_name FROM departments)"


def avg_salary_by_dept(emp: DataFrame) -> DataFrame:
    """Mean non-NULL salary per department id (NULL id is a group)."""
    return emp.groupBy("dept_id").agg(F.avg("salary").alias("avg_salary"))


AVG_SALARY_BY_DEPT_SQL = """
SELECT dept_id, avg(salary)::DOUBLE AS avg_salary FROM employees GROUP BY dept_id
"""


def headcount_by_dept(emp: DataFrame) -> DataFrame:
    """Employee rows per department id."""
    return emp.groupBy("dept_id").agg(F.count("emp_id").alias("emp_count"))


HEADCOUNT_BY_DEPT_SQL = """
SELECT dept_id, count(emp_id) AS emp_count FROM employees GROUP BY dept_id
"""


def employees_with_dept(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Employees with their department's name; unknown departments drop out."""
    joined = dimension_join(
        emp.select("emp_id", "name", "salary", "dept_id"),
        dept.select("dept_id", "dept_name"),
        "dept_id",
    )
    return joined.select("emp_id", "name", "dept_name", "salary")


EMPLOYEES_WITH_DEPT_SQL = f"""
SELECT e.emp_id, e.name, d.dept_name, e.salary
FROM {_CLEAN_EMP} e JOIN {_CLEAN_DEPT} d ON e.dept_id = d.dept_id
"""


def high_earners(emp: DataFrame, above: int = 60000) -> DataFrame:
    """Employees paid strictly more than ``above``."""
    return emp.where(F.col("salary") > F.lit(above)).select("emp_id", "name", "salary", "dept_id")


HIGH_EARNERS_SQL = f"""
SELECT emp_id, name, salary, dept_id FROM {_CLEAN_EMP} WHERE salary > 60000
"""


def top_salary_dept(emp: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` departments holding the highest single salaries.

    Ties go to the smaller department id; NULL salaries and the NULL
    department rank last.
    """
    return (
        emp.groupBy("dept_id")
        .agg(F.max("salary").alias("max_salary"))
        .orderBy(F.col("max_salary").desc_nulls_last(), F.col("dept_id").asc_nulls_last())
        .limit(k)
    )


TOP_SALARY_DEPT_SQL = """
SELECT dept_id, max(salary) AS max_salary FROM employees GROUP BY dept_id
ORDER BY max_salary DESC NULLS LAST, dept_id ASC NULLS LAST LIMIT 1
"""


def empty_departments(dept: DataFrame, emp: DataFrame) -> DataFrame:
    """Departments that no employee row belongs to."""
    staffed = emp.select("dept_id").where(F.col("dept_id").isNotNull()).distinct()
    return dept.select("dept_id", "dept_name").join(staffed, "dept_id", "left_anti")


EMPTY_DEPARTMENTS_SQL = f"""
SELECT d.dept_id, d.dept_name FROM {_CLEAN_DEPT} d
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.dept_id = d.dept_id)
"""


def total_headcount(emp: DataFrame) -> DataFrame:
    """One row: the number of employee rows; 0 on empty input."""
    return emp.agg(F.count("emp_id").alias("total"))


TOTAL_HEADCOUNT_SQL = "SELECT count(emp_id) AS total FROM employees"


def employees_in_city(emp: DataFrame, city: str = "Paris") -> DataFrame:
    """Employees whose city equals ``city`` exactly."""
    return emp.where(F.col("city") == F.lit(city)).select("emp_id", "name", "city", "salary")


EMPLOYEES_IN_CITY_SQL = f"""
SELECT emp_id, name, city, salary FROM {_CLEAN_EMP} WHERE city = 'Paris'
"""


def payroll_by_city(emp: DataFrame) -> DataFrame:
    """Total salary per city, whatever the country."""
    return emp.groupBy("city").agg(F.sum("salary").cast("bigint").alias("total_salary"))


PAYROLL_BY_CITY_SQL = f"""
SELECT city, CAST(sum(salary) AS BIGINT) AS total_salary FROM {_CLEAN_EMP} GROUP BY city
"""


SKETCH_SIZE = 2000


def salary_percentiles(emp: DataFrame, shares: dict[str, float] | None = None) -> DataFrame:
    """Low, median and high salary per department and city, per department, per city and overall.

    ``shares`` names the result columns and the share of salaries that lie at or below each. Every value is a salary of the
    group. Groups of up to ``SKETCH_SIZE`` salaries are exact; in others the rank is off by less than a
    half percent. Each task turns its salaries into one sketch of fixed size per department and city, and
    the higher levels merge these sketches, so no task ever sorts a group.
    """
    shares = shares or {"p10": 0.1, "median": 0.5, "p90": 0.9}
    known = emp.where("salary IS NOT NULL")
    groups = known.groupBy("dept_id", "city").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(F.col("salary").cast("bigint"), SKETCH_SIZE).alias("sketch")
    )
    level = (
        F.when((F.grouping("dept_id") == 0) & (F.grouping("city") == 0), "dept_city")
        .when(F.grouping("dept_id") == 0, "dept")
        .when(F.grouping("city") == 0, "city")
        .otherwise("all")
    )
    merged = groups.cube("dept_id", "city").agg(
        level.alias("level"), F.sum("n").alias("nb_salaries"), F.kll_merge_agg_bigint("sketch").alias("sketch")
    )
    # Without any salary there is no overall row either.
    return merged.where("nb_salaries > 0").select(
        "level",
        "dept_id",
        "city",
        "nb_salaries",
        *(F.kll_sketch_get_quantile_bigint("sketch", F.lit(p).cast("double")).cast("int").alias(name) for name, p in shares.items()),
    )


def gender_count_by_dept(emp: DataFrame, dept: DataFrame, gender: str = "Female") -> DataFrame:
    """Employees of one gender per department, with the department's name.

    Counted per department before the join, so each department costs one row
    in the join; departments without such employees are absent.
    """
    counts = (
        emp.where(F.col("gender") == F.lit(gender))
        .groupBy("dept_id")
        .agg(F.count("emp_id").alias("female_count"))
        .where(F.col("female_count") > 0)
    )
    return dept.select("dept_id", "dept_name").join(counts, "dept_id").select(
        "dept_id", "dept_name", "female_count"
    )


GENDER_COUNT_BY_DEPT_SQL = f"""
SELECT d.dept_id, d.dept_name, c.female_count
FROM {_CLEAN_DEPT} d
JOIN (SELECT dept_id, count(emp_id) AS female_count FROM {_CLEAN_EMP}
      WHERE gender = 'Female' GROUP BY dept_id HAVING count(emp_id) > 0) c
ON d.dept_id = c.dept_id
"""
