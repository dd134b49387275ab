"""Tests for registrar JDBC reads. Uses Spark's bundled Derby in memory, so no server or port is needed."""

from contextlib import closing

import pytest
from pyspark.sql.types import StructType

from gradehouse.sources import schemas
from gradehouse.sources.bundle import Sources
from gradehouse.sources.registrar import RegistrarDatabase
from tests.campus import AUTUMN, SPRING, Campus
from tests.support import values

SQL_TYPES = {"string": "VARCHAR(200)", "timestamp_ntz": "TIMESTAMP"}


@pytest.fixture(scope="module")
def registrar(spark):
    campus = Campus(spark)
    campus.course("C1")
    campus.add(schemas.CLASSES, ma_lop="L2", ngay_tao="2023-03-26 02:30:00.123456")
    campus.add(schemas.CLASSES, ma_lop="L3", ngay_tao="2024-08-01 00:00:00")
    for i in range(12):
        campus.student(f"S{i}", ngay_sinh=f"{1995 + i}-05-05")
        campus.attempt(f"S{i}", "C1", AUTUMN if i % 3 else SPRING, 7.25)
    return campus


@pytest.fixture(scope="module")
def url(spark, registrar, tmp_path_factory):
    java = spark._jvm.java
    jdbc_url = "jdbc:derby:memory:campus"
    java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    with closing(
        java.sql.DriverManager.getConnection(f"{jdbc_url};create=true")
    ) as connection:
        execute = connection.createStatement().execute
        for table, schema in schemas.REGISTRAR.items():
            column_types = {
                field.name: field.dataType.simpleString()
                for field in StructType.fromDDL(schema)
            }
            columns_ddl = ", ".join(
                f"{name} {SQL_TYPES.get(dtype, dtype)}"
                for name, dtype in column_types.items()
            )
            execute(f"CREATE TABLE {table} ({columns_ddl})")
            for row in registrar.rows[table]:
                literals = {
                    name: f"'{value}'" if isinstance(value, str) else str(value)
                    for name, value in row.items()
                }
                literals = {
                    name: literal
                    for name, literal in literals.items()
                    if row[name] is not None
                }
                execute(
                    f"INSERT INTO {table} ({', '.join(literals)}) VALUES ({', '.join(literals.values())})"
                )
    return jdbc_url


def test_read_all_returns_complete_tables_with_declared_schemas(spark, registrar, url):
    tables = RegistrarDatabase(spark, url, connections=3).read_all()
    assert tables.keys() == schemas.REGISTRAR.keys()
    for name, df in tables.items():
        assert df.dtypes == registrar.table(name).dtypes
        assert values(df) == values(registrar.table(name))
    assert (
        tables[schemas.GRADES].selectExpr("spark_partition_id()").distinct().count()
        == 3
    )


def test_term_extract_filters_facts_and_keeps_all_students(
    spark, registrar, url, tmp_path
):
    sources = Sources.from_systems(
        RegistrarDatabase(spark, url), str(tmp_path), str(tmp_path), term=SPRING
    )
    expected = registrar.sources().for_term(SPRING)
    assert sources[schemas.GRADES].count() == 4
    for name in (
        schemas.STUDENTS,
        schemas.ENROLMENTS,
        schemas.GRADES,
        schemas.CONDUCT,
        schemas.FINANCE,
    ):
        assert values(sources[name]) == values(expected[name], *sources[name].columns)


def test_term_filter_rejects_sql_injection(spark, url):
    with pytest.raises(ValueError, match="not a term code"):
        RegistrarDatabase(spark, url).read(schemas.GRADES, term="x' OR '1'='1")
