"""Employee changelog jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import changelog as cl
from keelson.runtime import read_table, scratch_path, table_path
from keelson.streaming import employees as es

RECORDS_SQL = 'SELECT DISTINCT ON ("partition", "offset") * FROM employee_changes'


def _changes(spark, tables_dir):
    return read_table(spark, tables_dir, "employee_changes")


def current_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current employees with deletes applied, kept by a streaming latest-per-key job."""
    return es.current_employees_stream(spark, table_path(tables_dir, "employee_changes"))


def current_employees_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.current_rows(_changes(spark, tables_dir))


CURRENT_EMPLOYEES_SQL = f"""
WITH l AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY "offset" DESC, "partition" DESC) AS rn FROM ({RECORDS_SQL}))
  WHERE rn = 1)
SELECT emp_id, value.name AS name, value.department AS department, value.salary AS salary, value.age AS age, "offset"
FROM l WHERE value IS NOT NULL
"""


def employee_signed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table's change stream: old state retracted, new state added, per record."""
    return cl.signed_changes(_changes(spark, tables_dir))


EMPLOYEE_SIGNED_CHANGES_SQL = f"""
WITH p AS (SELECT emp_id, "offset", value,
                  lag(value) OVER (PARTITION BY emp_id ORDER BY "offset", "partition") AS prev FROM ({RECORDS_SQL}))
SELECT emp_id, "offset", CAST(-1 AS INTEGER) AS sign, prev.name AS name, prev.department AS department,
       prev.salary AS salary, prev.age AS age FROM p WHERE prev IS NOT NULL
UNION ALL
SELECT emp_id, "offset", CAST(1 AS INTEGER), value.name, value.department, value.salary, value.age FROM p WHERE value IS NOT NULL
"""


def filter_employees_by_id(spark: SparkSession, tables_dir: str, contains: str = "0001") -> DataFrame:
    """Current employees whose id contains a substring."""
    return cl.filter_current(cl.current_rows(_changes(spark, tables_dir)), contains)


FILTER_EMPLOYEES_BY_ID_SQL = f"SELECT * FROM ({CURRENT_EMPLOYEES_SQL}) WHERE contains(emp_id, '0001')"


def department_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department stats over every change record, kept by a streaming aggregate."""
    return es.department_stats_stream(spark, table_path(tables_dir, "employee_changes"))


DEPARTMENT_STATS_STREAM_SQL = f"""
SELECT value.department AS department, count(*) AS employee_count, CAST(sum(value.salary) AS BIGINT) AS total_salary,
       sum(value.salary) / count(*) AS avg_salary
FROM ({RECORDS_SQL}) WHERE value IS NOT NULL AND value.department IS NOT NULL AND value.salary IS NOT NULL
GROUP BY value.department
"""


def department_stats_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department stats over current employees, maintained from signed changes."""
    return es.department_stats_table_stream(spark, table_path(tables_dir, "employee_changes"))


def department_stats_table_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.group_stats(cl.current_rows(_changes(spark, tables_dir)))


DEPARTMENT_STATS_TABLE_SQL = f"""
SELECT department, count(*) AS employee_count, CAST(sum(salary) AS BIGINT) AS total_salary, sum(salary) / count(*) AS avg_salary
FROM ({CURRENT_EMPLOYEES_SQL}) WHERE department IS NOT NULL AND salary IS NOT NULL GROUP BY department
"""


def people_per_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current employees at each age."""
    return cl.value_counts(cl.current_rows(_changes(spark, tables_dir)))


PEOPLE_PER_AGE_SQL = f"SELECT age, count(*) AS people FROM ({CURRENT_EMPLOYEES_SQL}) WHERE age IS NOT NULL GROUP BY age"


def query_department_state(spark: SparkSession, tables_dir: str, department: str | None = None) -> DataFrame:
    """Run the streaming department job over all changes, then answer from its committed
    state store (one department, or all when ``department`` is None)."""
    work = scratch_path(spark, "department-state")
    es.department_stats_table_stream(spark, table_path(tables_dir, "employee_changes"), work)
    return es.query_department_state(spark, work, department)


QUERY_DEPARTMENT_STATE_SQL = DEPARTMENT_STATS_TABLE_SQL


def throttle_employee_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's newest update at the end of every five-minute wait, from the live changelog."""
    return es.throttled_updates(spark, table_path(tables_dir, "employee_changes"))


def department_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees moved into and out of each department by the changelog's records."""
    return cl.department_flows(_changes(spark, tables_dir))


DEPARTMENT_FLOWS_SQL = f"""
WITH p AS (SELECT value, lag(value) OVER (PARTITION BY emp_id ORDER BY "offset", "partition") AS prev FROM ({RECORDS_SQL})),
m AS (SELECT prev.department AS src, value.department AS dst FROM p WHERE prev.department IS DISTINCT FROM value.department),
f AS (SELECT dst AS department, 1 AS a, 0 AS d FROM m WHERE dst IS NOT NULL
      UNION ALL SELECT src, 0, 1 FROM m WHERE src IS NOT NULL)
SELECT department, CAST(sum(a) AS BIGINT) AS arrivals, CAST(sum(d) AS BIGINT) AS departures,
       CAST(sum(a) - sum(d) AS BIGINT) AS net_change
FROM f GROUP BY department
"""


def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state an employee has had, and from when to when it held."""
    return cl.state_history(_changes(spark, tables_dir))


EMPLOYEE_HISTORY_SQL = f"""
WITH p AS (SELECT *, lag("offset") OVER w IS NULL AS is_first, lag(value) OVER w AS old FROM ({RECORDS_SQL})
           WINDOW w AS (PARTITION BY emp_id ORDER BY "offset", "partition")),
s AS (SELECT *, lead(arrival_time) OVER (PARTITION BY emp_id ORDER BY "offset", "partition") AS valid_to
      FROM p WHERE is_first OR value IS DISTINCT FROM old)
SELECT emp_id, "partition", "offset", value.name AS name, value.department AS department, value.salary AS salary,
       value.age AS age, arrival_time AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM s WHERE value IS NOT NULL
"""
