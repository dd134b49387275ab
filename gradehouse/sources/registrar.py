"""Read the registrar's live relational database over JDBC."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradehouse.session import run_concurrently
from gradehouse.sources import schemas

# Numeric or date partition columns for parallel JDBC reads of the tables that grow over time.
SPLIT_BY = {
    schemas.INSTRUCTORS: "ngay_tuyen_dung",
    schemas.CLASSES: "CAST(ngay_tao AS DATE)",
    schemas.STUDENTS: "ngay_sinh",
    schemas.ENROLMENTS: "ma_dang_ky",
    schemas.GRADES: "ma_diem",
}


@dataclass(frozen=True)
class RegistrarDatabase:
    """JDBC reader for the registrar's database at `url`.

    `properties` holds JDBC options such as credentials. `connections` limits concurrent connections per table.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read_all(self, term: str | None = None) -> dict[str, DataFrame]:
        """Return all nine tables, keyed by name."""
        return run_concurrently(
            self.spark, lambda table: self.read(table, term), schemas.REGISTRAR
        )

    def read(self, table: str, term: str | None = None) -> DataFrame:
        """Read a table with its declared schema, pushing down any `term` filter for enrolments and grades."""
        schema = StructType.fromDDL(schemas.REGISTRAR[table])
        columns = ", ".join(schema.names)
        from_clause = f"FROM {table} {_term_condition(table, term)}"
        if table not in SPLIT_BY:
            return self._query(f"SELECT {columns} {from_clause}").to(schema)

        partition_col = SPLIT_BY[table]
        lower_bound, upper_bound = self._query(
            f"SELECT MIN({partition_col}) AS lowest, MAX({partition_col}) AS highest {from_clause}"
        ).first()
        partition_options = {
            "partitionColumn": "split_by",
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self.connections),
        }
        query = f"SELECT {columns}, {partition_col} AS split_by {from_clause}"
        return self._query(
            query, **({} if lower_bound is None else partition_options)
        ).to(schema)

    def read_gpa(self) -> DataFrame:
        """Read all columns of the registrar's GPA table and lowercase their names."""
        gpa_df = self._query(f"SELECT * FROM {schemas.REGISTRAR_GPA}")
        return gpa_df.toDF(*map(str.lower, gpa_df.columns))

    def _query(self, query: str, **options: str) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, fetchsize="10000", preferTimestampNTZ="true"
        )
        return reader.options(
            **{**self.properties, **options}, dbtable=f"({query}) extracted"
        ).load()


def _term_condition(table: str, term: str | None) -> str:
    if term is not None and not re.fullmatch(r"[\w-]+", term):
        raise ValueError(f"{term!r} is not a term code")
    term_filter = f"WHERE ma_hoc_ky = '{term}'"
    if term and table == schemas.ENROLMENTS:
        return term_filter
    if term and table == schemas.GRADES:
        return f"WHERE ma_dang_ky IN (SELECT ma_dang_ky FROM {schemas.ENROLMENTS} {term_filter})"
    return ""
