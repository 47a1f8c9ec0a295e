"""Workforce analyses on small hand-built employee and department rows with
padding, a salary on the threshold, NULL keys and repeated rows."""

from __future__ import annotations

import os

import pytest
from helpers import rows

from tessera.operators import workforce as ops
from tessera.plans import workforce as jobs
from tessera.sources.files import read_delimited

# Made-up employees: padded text, mixed gender spellings, NULLs and a repeat.
EMPLOYEES = [
    (1, " Ana ", "Female", 50000, 101, "Paris", "France"),
    (2, "Ben", "Male", 60000, 101, "Lyon\r", "France"),
    (3, "Cleo", " Female", 70000, 102, "\tParis", " France"),
    (4, "Dan", "Male ", 80000, 102, "Lille", "Belgium"),
    (5, "Eve", "female", None, 103, "Lille", "France"),
    (6, "Fay", "F", 61000, None, "Paris ", "France"),
    (7, "Gus", "Male", 40000, 999, "Nice", "France"),
    (7, "Gus", "Male", 40000, 999, "Nice", "France"),
    (None, "Nobody", "Female", 10000, 101, None, None),
]
DEPARTMENTS = [(101, "Sales "), (102, "\tR&D"), (103, "Sales"), (104, "Legal"), (105, "Empty")]


@pytest.fixture(scope="module")
def emp(spark):
    raw = spark.createDataFrame(EMPLOYEES, jobs.EMPLOYEES_SCHEMA)
    return ops.clean_strings(raw)


@pytest.fixture(scope="module")
def dept(spark):
    return ops.clean_strings(spark.createDataFrame(DEPARTMENTS, jobs.DEPARTMENTS_SCHEMA))


def test_clean_strings_trims_every_text_column(emp):
    got = {r["emp_id"]: (r["name"], r["gender"], r["city"], r["country"]) for r in emp.collect() if r["emp_id"] in (1, 2, 3, 6)}
    assert got == {
        1: ("Ana", "Female", "Paris", "France"),
        2: ("Ben", "Male", "Lyon", "France"),
        3: ("Cleo", "Female", "Paris", "France"),
        6: ("Fay", "F", "Paris", "France"),
    }


def test_avg_salary_and_headcount_by_dept(emp):
    assert dict(rows(ops.avg_salary_by_dept(emp))) == {101: 40000.0, 102: 75000.0, 103: None, None: 61000.0, 999: 40000.0}
    # The row without an id is not an employee; the repeated row counts twice.
    assert dict(rows(ops.headcount_by_dept(emp))) == {101: 2, 102: 2, 103: 1, None: 1, 999: 2}
    assert ops.total_headcount(emp).first()["total"] == 8


def test_employees_with_dept_drop_unknown_departments(emp, dept):
    got = rows(ops.employees_with_dept(emp, dept), "emp_id", "dept_name")
    assert got == sorted([(1, "Sales"), (2, "Sales"), (3, "R&D"), (4, "R&D"), (5, "Sales"), (None, "Sales")], key=repr)


def test_high_earners_exclude_the_threshold(emp):
    assert rows(ops.high_earners(emp), "emp_id") == [(3,), (4,), (6,)]


def test_top_salary_dept(emp):
    assert rows(ops.top_salary_dept(emp)) == [(102, 80000)]


def test_top_salary_dept_breaks_ties_by_department(spark):
    df = spark.createDataFrame([(1, 5, 103), (2, 5, 101), (3, 4, 102)], "emp_id bigint, salary int, dept_id bigint")
    assert rows(ops.top_salary_dept(df, 2)) == [(101, 5), (103, 5)]


def test_empty_departments_is_an_anti_join(emp, dept):
    assert rows(ops.empty_departments(dept, emp)) == [(104, "Legal"), (105, "Empty")]


def test_employees_in_city_and_payroll(emp):
    assert rows(ops.employees_in_city(emp), "emp_id") == [(1,), (3,), (6,)]
    assert dict(rows(ops.payroll_by_city(emp))) == {"Paris": 181000, "Lyon": 60000, "Lille": 80000, "Nice": 80000, None: 10000}


def test_gender_count_by_dept_counts_exact_gender_after_trim(emp, dept):
    # 'female' and 'F' are other values; the NULL-id row is not counted.
    assert rows(ops.gender_count_by_dept(emp, dept)) == [(101, "Sales", 1), (102, "R&D", 1)]


def test_workforce_report_from_files(spark, scratch, capsys):
    emp_path, dept_path = os.path.join(scratch, "emp.txt"), os.path.join(scratch, "dept.txt")
    with open(emp_path, "w", encoding="utf-8") as fh:
        for r in EMPLOYEES:
            fh.write(",".join("" if v is None else str(v).replace("\r", "") for v in r) + "\n")
    with open(dept_path, "w", encoding="utf-8") as fh:
        fh.write("".join(f"{d},{n}\n" for d, n in DEPARTMENTS))
    got = rows(jobs.workforce_report(spark, emp_path, dept_path, os.path.join(scratch, "out")))
    assert got == [(101, "Sales", 1), (102, "R&D", 1)]
    printed = capsys.readouterr().out.split("-- ")[1:]
    others = {
        "avg_salary_by_dept", "headcount_by_dept", "employees_with_dept", "high_earners", "top_salary_dept",
        "empty_departments", "total_headcount", "employees_in_city", "payroll_by_city",
    }
    assert {p.split("\n")[0] for p in printed} == others
    total = next(p for p in printed if p.startswith("total_headcount"))
    assert total.split()[-1] == str(sum(r[0] is not None for r in EMPLOYEES))
    with pytest.raises(Exception):
        jobs.workforce_report(spark, emp_path, dept_path, os.path.join(scratch, "out"))


def test_read_delimited_is_positional_and_lenient(spark, scratch):
    path = os.path.join(scratch, "rows.txt")
    # Made-up rows: padded number, word in a number column, 1.5, overflow, short, long,
    # blank line and a stray quote.
    lines = [
        "1,Ann,Female, 5000,101,Paris,France",
        "2,Bob,Male,lots,101,Lyon,France",
        "3,Cid,Male,1.5,102,Lyon,France",
        "4,Dee,Female,99999999999,102,Lyon,France",
        "",
        "5,a",
        "6,b,Male, 5,101,Lyon,France,x,y",
        '7,"Quote,Male,1,101,Nice,France',
        "8,  padded  ,Male,1,101,Nice,France",
    ]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = {r["emp_id"]: tuple(r) for r in read_delimited(spark, path, jobs.EMPLOYEES_SCHEMA).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7, 8}
    assert got[1][3] == 5000
    assert got[2][3] is None and got[3][3] is None and got[4][3] is None
    assert got[5] == (5, "a", None, None, None, None, None)
    assert got[6] == (6, "b", "Male", 5, 101, "Lyon", "France")
    assert got[7][1] == '"Quote'
    assert got[8][1] == "  padded  "
