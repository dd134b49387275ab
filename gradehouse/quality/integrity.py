"""Checks for unique, foreign key and value constraints, which a database enforces but Parquet does not."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from gradehouse.functions.columns import or_zero
from gradehouse.functions.scales import MAX_SCORE
from gradehouse.names import (
    COMPONENTS,
    COURSE,
    CREDITS,
    ENROLMENT,
    FACULTY,
    INSTRUCTOR,
    MAJOR,
    STUDENT,
    TERM,
    TOTAL,
)
from gradehouse.operators.joins import union_all
from gradehouse.operators.versions import IS_CURRENT, VALID_FROM, VALID_TO, VERSION
from gradehouse.session import literal_frame
from gradehouse.sources import schemas
from gradehouse.warehouse import model
from gradehouse.warehouse.conform import Datasets

UNIQUE = "unique"
REFERENCE = "reference"
REQUIRED = "required"
CHECK = "check"

# The registrar's minimum admission age, in years.
MINIMUM_AGE = 15

CURRENT_STUDENTS = f"{model.STUDENT_DIMENSION.name} (current)"

_CONSTRAINT = ["table_name", "kind", "columns"]


@dataclass(frozen=True)
class Constraints:
    """Integrity constraints for one table. As in SQL, nulls violate only `key` and `required`.

    `references` maps foreign key columns to their parent tables. `checks` maps columns to SQL conditions.
    """

    key: str
    required: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)

    def listed(self) -> list[tuple[str, str]]:
        """Return a (kind, columns) pair for every constraint."""
        return [
            *[(UNIQUE, ", ".join(columns)) for columns in ([self.key], *self.unique)],
            *[(REFERENCE, column) for column in self.references],
            *self.row_conditions(),
        ]

    def row_conditions(self) -> dict[tuple[str, str], str]:
        """Return the row-level constraints as SQL conditions, keyed by (kind, column)."""
        not_null_checks = {
            (REQUIRED, column): f"{column} IS NOT NULL"
            for column in (self.key, *self.required)
        }
        return not_null_checks | {
            (CHECK, column): condition for column, condition in self.checks.items()
        }


def registrar_constraints(day: date) -> dict[str, Constraints]:
    """Return the registrar database's constraints as of `day`. Tables extracted at different times may violate them."""
    return {
        schemas.FACULTIES: Constraints(FACULTY, required=["ten_khoa"]),
        schemas.MAJORS: Constraints(
            MAJOR, required=["ten_nganh"], references={FACULTY: schemas.FACULTIES}
        ),
        schemas.TERMS: Constraints(TERM, required=["nam_hoc", "hoc_ky"]),
        schemas.COURSES: Constraints(
            COURSE,
            required=["ma_mon", "ten_mon", CREDITS],
            unique=[["ma_mon"]],
            references={FACULTY: schemas.FACULTIES},
            checks={
                CREDITS: f"{CREDITS} BETWEEN 1 AND 12",
                "hoc_ky_de_xuat": "hoc_ky_de_xuat BETWEEN 1 AND 12",
            },
        ),
        schemas.INSTRUCTORS: Constraints(
            INSTRUCTOR,
            required=["ho", "ten", "email"],
            unique=[["email"]],
            references={FACULTY: schemas.FACULTIES},
        ),
        schemas.CLASSES: Constraints(
            "ma_lop",
            required=["ten_lop", "khoa_hoc"],
            references={MAJOR: schemas.MAJORS, "ma_co_van": schemas.INSTRUCTORS},
        ),
        schemas.STUDENTS: Constraints(
            STUDENT,
            required=["ho", "ten", "ngay_sinh", "email", "khoa_hoc"],
            unique=[["email"]],
            references={MAJOR: schemas.MAJORS, "ma_lop": schemas.CLASSES},
            checks={
                "gioi_tinh": "gioi_tinh IN ('Nam', 'Nu', 'Khac')",
                "ngay_sinh": f"ngay_sinh <= DATE '{day.isoformat()}' - INTERVAL {MINIMUM_AGE} YEARS",
            },
        ),
        schemas.ENROLMENTS: Constraints(
            ENROLMENT,
            unique=[[STUDENT, COURSE, TERM]],
            references={
                STUDENT: schemas.STUDENTS,
                COURSE: schemas.COURSES,
                TERM: schemas.TERMS,
                INSTRUCTOR: schemas.INSTRUCTORS,
            },
        ),
        schemas.GRADES: Constraints(
            "ma_diem",
            unique=[[ENROLMENT]],
            references={ENROLMENT: schemas.ENROLMENTS},
            checks={
                score: f"{score} BETWEEN 0 AND {MAX_SCORE}"
                for score in (*COMPONENTS, TOTAL)
            },
        ),
    }


def warehouse_constraints() -> dict[str, Constraints]:
    """Return the post-load invariants: unique grains, one current version per student, and facts that reference it."""
    student_dim = model.STUDENT_DIMENSION
    parent_tables = {
        dimension.key: dimension.name for dimension in model.DIMENSIONS
    } | {student_dim.key: CURRENT_STUDENTS}
    dimension_constraints = {
        dimension.name: Constraints(
            dimension.key, required=[dimension.code], unique=[[dimension.code]]
        )
        for dimension in model.DIMENSIONS
        if not dimension.tracked
    }
    scd2_constraints = Constraints(
        student_dim.key,
        required=[STUDENT, VERSION, VALID_FROM, IS_CURRENT],
        unique=[[STUDENT, VERSION]],
        checks={
            IS_CURRENT: f"{IS_CURRENT} = ({VALID_TO} IS NULL)",
            VALID_TO: f"{VALID_TO} >= {VALID_FROM}",
        },
    )
    fact_constraints = {
        fact.name: Constraints(
            fact.key,
            required=[*fact.grain, model.STUDENT_KEY, model.TERM_KEY],
            unique=[fact.grain],
            references={
                dimension.key: parent_tables[dimension.key]
                for dimension in fact.dimensions
            },
        )
        for fact in model.FACTS
    }
    return {
        **dimension_constraints,
        student_dim.name: scd2_constraints,
        CURRENT_STUDENTS: Constraints(student_dim.key, unique=[[STUDENT]]),
        **fact_constraints,
        model.SUMMARY: Constraints(
            STUDENT,
            required=[student_dim.key],
            references={student_dim.key: CURRENT_STUDENTS},
        ),
    }


def check_registrar(sources: Datasets, day: date | None = None) -> DataFrame:
    """Check the extracted registrar tables against their constraints, with ages as of `day` (default: today)."""
    return count_violations(
        sources.__getitem__, registrar_constraints(day or date.today())
    )


def check_warehouse(warehouse: model.Warehouse) -> DataFrame:
    """Check the stored star schema against its constraints."""

    def read_table(name: str) -> DataFrame:
        return (
            warehouse.members(model.STUDENT_DIMENSION)
            if name == CURRENT_STUDENTS
            else warehouse.read(name)
        )

    return count_violations(read_table, warehouse_constraints())


def count_violations(
    read: Callable[[str], DataFrame], table_constraints: Mapping[str, Constraints]
) -> DataFrame:
    """Count the rows that violate each constraint, with the smallest violating value or key as `example`.

    Every occurrence of a duplicate value counts. Each check scans only the columns it needs.
    """
    tables = {name: read(name) for name in table_constraints}
    violations = []
    for name, constraints in table_constraints.items():
        df = tables[name]
        violations.append(_find_row_violations(name, df, constraints))
        violations += [
            _find_duplicates(name, df, columns)
            for columns in ([constraints.key], *constraints.unique)
        ]
        violations += [
            _find_foreign_key_violations(
                name, df, column, tables[parent].select(table_constraints[parent].key)
            )
            for column, parent in constraints.references.items()
        ]
    violation_counts = (
        union_all(violations)
        .groupBy(*_CONSTRAINT)
        .agg(F.sum("count").alias("violations"), F.min("example").alias("example"))
    )
    constraint_rows = [
        dict(zip(_CONSTRAINT, (name, *entry)))
        for name in table_constraints
        for entry in table_constraints[name].listed()
    ]
    return (
        literal_frame(
            violation_counts.sparkSession,
            constraint_rows,
            "table_name string, kind string, columns string",
        )
        .join(violation_counts, _CONSTRAINT, "left")
        .withColumn("violations", or_zero("violations"))
    )


def _constraint_literals(table: str, kind: str, columns: str) -> list[str]:
    return [
        f"'{value}' AS {name}"
        for name, value in zip(_CONSTRAINT, (table, kind, columns))
    ]


def _find_row_violations(
    table: str, rows: DataFrame, constraints: Constraints
) -> DataFrame:
    conditions = constraints.row_conditions()
    violations_sql = ", ".join(
        f"IF(NOT ({condition}), struct({', '.join(_constraint_literals(table, *constraint))}), NULL)"
        for constraint, condition in conditions.items()
    )
    return rows.filter(
        " OR ".join(f"NOT ({condition})" for condition in conditions.values())
    ).selectExpr(
        f"inline(array_compact(array({violations_sql})))",
        "1L AS count",
        f"string({constraints.key}) AS example",
    )


def _find_duplicates(table: str, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    columns_sql = ", ".join(columns)
    duplicates = (
        rows.dropna(subset=list(columns)).groupBy(*columns).count().filter("count > 1")
    )
    return duplicates.selectExpr(
        *_constraint_literals(table, UNIQUE, columns_sql),
        "count",
        f"concat_ws(' / ', {columns_sql}) AS example",
    )


def _find_foreign_key_violations(
    table: str, rows: DataFrame, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Find orphaned foreign keys. Unlike an anti-join, aggregating a union reduces skewed keys before the shuffle."""
    foreign_keys = rows.selectExpr(f"{column} AS value", "false AS is_key").dropna()
    return (
        foreign_keys.unionByName(
            parent_keys.toDF("value").selectExpr("value", "true AS is_key")
        )
        .groupBy("value")
        .agg(count("*").alias("count"), bool_or("is_key").alias("is_key"))
        .filter("NOT is_key")
        .selectExpr(
            *_constraint_literals(table, REFERENCE, column),
            "count",
            "string(value) AS example",
        )
    )
