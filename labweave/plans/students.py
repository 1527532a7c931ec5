"""The students teaching table: counts, groupings, filters, DML and schema changes.

The maintenance jobs read the given table and write the changed one to an
output folder, as a new version; the given table is never written to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labweave.operators.dml import add_columns, delete_where, drop_columns, update_where
from labweave.operators.keyed import assign_ids
from labweave.session import new_run_dir
from labweave.sources import read_table
from labweave.sources.published import publish

BASE_COLUMNS = ["id", "name", "lastname", "age", "grade", "major"]
OPTIONAL_FIELDS = [T.StructField("gpa", T.DoubleType()), T.StructField("enrollment_year", T.IntegerType())]
# Declared text widths of the students table (characters).
MAX_LENGTHS = {"name": 50, "lastname": 50, "grade": 10, "major": 100}


def students_counts(students: DataFrame) -> DataFrame:
    """Total students and students whose grade is exactly 'A'."""
    return students.agg(
        F.count(F.lit(1)).alias("total_students"),
        F.count_if(F.coalesce(F.col("grade") == "A", F.lit(False))).alias("grade_a_students"),
    )


def students_distinct_values(students: DataFrame) -> DataFrame:
    """Distinct majors and grades as (column_name, value), binary order, NULL last."""
    majors = students.select(F.lit("major").alias("column_name"), F.col("major").alias("value")).distinct()
    grades = students.select(F.lit("grade").alias("column_name"), F.col("grade").alias("value")).distinct()
    return majors.unionByName(grades).orderBy("column_name", F.asc_nulls_last("value"))


def students_per_major(students: DataFrame) -> DataFrame:
    """Students per major as stored, largest first, then major (NULL last)."""
    return students.groupBy("major").agg(F.count(F.lit(1)).alias("cnt")).orderBy(
        F.desc("cnt"), F.asc_nulls_last("major"))


def students_avg_age_by_grade(students: DataFrame) -> DataFrame:
    """Mean age per grade as stored (unrounded), by grade with NULL last."""
    return students.groupBy("grade").agg(F.avg("age").alias("avg_age")).orderBy(F.asc_nulls_last("grade"))


def majors_with_several_students(students: DataFrame) -> DataFrame:
    """Majors with more than one student (a HAVING filter)."""
    return students.groupBy("major").agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1).orderBy(
        F.desc("cnt"), F.asc_nulls_last("major"))


def students_filter_views(students: DataFrame) -> DataFrame:
    """The fixed selections, each row labelled with its view name."""
    s = students.select(*BASE_COLUMNS)

    def view(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("view_name"), *BASE_COLUMNS)

    top3 = s.orderBy(F.desc_nulls_first("lastname"), F.asc("id")).limit(3)
    return (
        view("age_over_21", s.where(F.col("age") > 21))
        .unionByName(view("grade_a", s.where(F.col("grade") == "A")))
        .unionByName(view("top3_lastname_desc", top3))
        .unionByName(view("name_starts_a", s.where(F.col("name").startswith("A"))))
        .unionByName(view("age_20_to_22", s.where(F.col("age").between(20, 22))))
    )


def apply_student_dml(students: DataFrame) -> DataFrame:
    """The maintenance statements, in order; each sees the previous one's result."""
    s = update_where(students, F.col("name") == "James", {"grade": F.lit("A")})
    s = update_where(s, F.col("major") == "Statistics", {"age": F.col("age") + 1})
    s = delete_where(s, F.col("lastname") == "Smith")
    return delete_where(s, F.col("age") < 19)


def students_dml_script(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the update and delete statements to the given table and write what is left.

    The statements start from the given table, so another run on the same folder writes the same rows.
    """
    out_dir = out_dir or new_run_dir(spark, "students_dml")
    return publish(apply_student_dml(_s(spark, base_dir).select(*BASE_COLUMNS)), f"{out_dir}/students")


def students_schema_migration(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add gpa and enrollment_year where they are missing, then drop them; each step writes the table anew."""
    table = f"{out_dir or new_run_dir(spark, 'students_migration')}/students"
    widened = publish(add_columns(_s(spark, base_dir), OPTIONAL_FIELDS), table)
    return publish(drop_columns(widened, [f.name for f in OPTIONAL_FIELDS]), table).select(*BASE_COLUMNS)


def students_renumbered(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Empty the table, restart ids at 1 and insert the rows again in old-id order; return new and old ids."""
    out_dir = out_dir or new_run_dir(spark, "students_renumber")
    students = _s(spark, base_dir).select(*BASE_COLUMNS)
    publish(students.limit(0), f"{out_dir}/students")
    numbered = assign_ids(students, "id", start=1, id_name="new_id").withColumnRenamed("id", "old_id")
    numbered = publish(numbered.select("new_id", "old_id", *BASE_COLUMNS[1:]), f"{out_dir}/students_ids")
    publish(numbered.drop("old_id").withColumnRenamed("new_id", "id"), f"{out_dir}/students")
    return numbered


def _s(spark, base_dir):
    return read_table(spark, base_dir, "students")


def run_students_counts(spark, base_dir):
    return students_counts(_s(spark, base_dir))


def run_students_distinct_values(spark, base_dir):
    return students_distinct_values(_s(spark, base_dir))


def run_students_per_major(spark, base_dir):
    return students_per_major(_s(spark, base_dir))


def run_students_avg_age_by_grade(spark, base_dir):
    return students_avg_age_by_grade(_s(spark, base_dir))


def run_majors_with_several_students(spark, base_dir):
    return majors_with_several_students(_s(spark, base_dir))


def run_students_filter_views(spark, base_dir):
    return students_filter_views(_s(spark, base_dir))


STUDENTS_COUNTS_SQL = """
SELECT count(*) AS total_students, count(*) FILTER (WHERE grade = 'A') AS grade_a_students FROM students
"""
STUDENTS_DISTINCT_VALUES_SQL = """
SELECT * FROM (SELECT DISTINCT 'major' AS column_name, major AS value FROM students
               UNION ALL SELECT DISTINCT 'grade', grade FROM students)
ORDER BY column_name, value NULLS LAST
"""
STUDENTS_PER_MAJOR_SQL = """
SELECT major, count(*) AS cnt FROM students GROUP BY major ORDER BY cnt DESC, major NULLS LAST
"""
STUDENTS_AVG_AGE_BY_GRADE_SQL = """
SELECT grade, avg(age)::DOUBLE AS avg_age FROM students GROUP BY grade ORDER BY grade NULLS LAST
"""
MAJORS_WITH_SEVERAL_STUDENTS_SQL = """
SELECT major, count(*) AS cnt FROM students GROUP BY major HAVING count(*) > 1 ORDER BY cnt DESC
"""
STUDENTS_FILTER_VIEWS_SQL = """
SELECT 'age_over_21' AS view_name, id, name, lastname, age, grade, major FROM students WHERE age > 21
UNION ALL SELECT 'grade_a', id, name, lastname, age, grade, major FROM students WHERE grade = 'A'
UNION ALL SELECT * FROM (SELECT 'top3_lastname_desc', id, name, lastname, age, grade, major FROM students
                         ORDER BY lastname DESC NULLS FIRST, id LIMIT 3)
UNION ALL SELECT 'name_starts_a', id, name, lastname, age, grade, major FROM students WHERE starts_with(name, 'A')
UNION ALL SELECT 'age_20_to_22', id, name, lastname, age, grade, major FROM students WHERE age BETWEEN 20 AND 22
"""
STUDENTS_DML_SCRIPT_SQL = """
WITH u1 AS (SELECT id, name, lastname, age, CASE WHEN name = 'James' THEN 'A' ELSE grade END AS grade, major FROM students),
     u2 AS (SELECT id, name, lastname, CASE WHEN major = 'Statistics' THEN age + 1 ELSE age END AS age, grade, major FROM u1)
SELECT * FROM u2 WHERE NOT coalesce(lastname = 'Smith', false) AND NOT coalesce(age < 19, false)
"""
STUDENTS_SCHEMA_MIGRATION_SQL = "SELECT id, name, lastname, age, grade, major FROM students"
STUDENTS_RENUMBERED_SQL = """
SELECT row_number() OVER (ORDER BY id) AS new_id, id AS old_id, name, lastname, age, grade, major FROM students
"""
