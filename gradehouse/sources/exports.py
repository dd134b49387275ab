"""Export feeds in their source formats, with one partition per term and an 'all' partition for all terms.

Output is partitioned as `export_name=<term or all>`. Each export is written to a staging directory that Spark and
Hadoop ignore, then swapped with the previous export. A plain read of the path therefore sees only the latest complete
export. Previous exports remain in `_retired` for a retention policy to clean up.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count,
    current_timestamp,
    date_format,
    explode,
    lit,
    map_from_entries,
    pmod,
    size,
    struct,
    xxhash64,
)

from gradehouse.functions.terms import is_summer
from gradehouse.names import FEED_TERM, STUDENT, TERM
from gradehouse.operators.joins import broadcast_if_small
from gradehouse.sources.conduct import CSV_DIALECT
from gradehouse.sources.finance_files import ALL_TERMS
from gradehouse.sources.schemas import (
    CONDUCT_CELL_SCHEMA,
    CONDUCT_CELLS,
    FINANCE_FIELD_SCHEMA,
    FINANCE_FIELDS,
)
from gradehouse.storage.files import Location, Manifest, unique_folder_name

EXPORT = "export_name"

_PENDING, _RETIRED = "_pending", "_retired"

# Multiline CSV files and JSON documents are not splittable, so cap the size of both.
LINES_PER_FILE = 1_000_000
RECORDS_PER_ENVELOPE = 10_000

# Metadata values for finance envelopes.
SCHEMA_VERSION = "3.0"
SOURCE_SYSTEM = "fee-portal"
API_ENDPOINT = "/api/tai-chinh/sinh-vien?hoc_ky="

ENVELOPE_SCHEMA = f"""
    metadata struct<generated_at string, schema_version string, source_system string, hoc_ky string,
                    api_endpoint string, record_count bigint, includes_hk3 boolean>,
    data array<struct<{FINANCE_FIELD_SCHEMA.replace("double", "bigint")}>>"""


def _finalise_committed_export(root: Location) -> Location | None:
    """Retire the previous export and move the last committed one into place, completing any interrupted swap."""
    state = Manifest(root).current()
    if state is None:
        return None
    folder_name = state["folder"]
    previous_name = state.get("replaces")
    if previous_name and (root / previous_name).exists():
        (root / previous_name).move_to(root / _RETIRED / previous_name)
    if (root / _PENDING / folder_name).exists():
        (root / _PENDING / folder_name).move_to(root / folder_name)
    return root / folder_name


def current_export(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest complete export under `path`."""
    folder = _finalise_committed_export(Location(spark, path))
    if folder is None:
        raise FileNotFoundError(f"nothing has been exported to {path}")
    return folder.path


def _publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    root = Location(spark, path)
    folder_name = unique_folder_name()
    _finalise_committed_export(root)
    manifest = Manifest(root)
    previous_name = (manifest.current() or {}).get("folder")
    write((root / _PENDING / folder_name).path)
    manifest.commit({"folder": folder_name, "replaces": previous_name})
    return current_export(spark, path)


def _explode_export_names(term_col: str) -> Column:
    return explode(array_compact(array(col(term_col), lit(ALL_TERMS)))).alias(EXPORT)


def export_conduct(records_df: DataFrame, terms_df: DataFrame, path: str) -> str:
    """Export conduct records as CSV and return the directory. Records with unknown terms are written only to 'all'."""
    known_terms_df = broadcast_if_small(terms_df.select(TERM))
    export_df = records_df.join(
        known_terms_df, col(FEED_TERM) == col(TERM), "left"
    ).select(*CONDUCT_CELLS, _explode_export_names(TERM))
    writer = export_df.write.partitionBy(EXPORT).options(
        **CSV_DIALECT, maxRecordsPerFile=LINES_PER_FILE
    )
    return _publish(records_df.sparkSession, path, writer.csv)


def read_conduct_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the current conduct export, including the `export_name` partition column."""
    schema = f"{CONDUCT_CELL_SCHEMA}, {EXPORT} string"
    return spark.read.csv(current_export(spark, path), schema=schema, **CSV_DIALECT)


def export_finance(
    fact_df: DataFrame, path: str, records_per_envelope: int = RECORDS_PER_ENVELOPE
) -> str:
    """Export the stored finance fact table as JSON envelopes, one per file, and return the directory.

    Each export partition is hash-bucketed into envelopes. The envelope count scales with the row count, so envelope
    size does not grow with the data.
    """
    export_df = fact_df.withColumn(FEED_TERM, col(TERM)).select(
        *FINANCE_FIELDS, _explode_export_names(TERM)
    )
    counts_df = export_df.groupBy(EXPORT).agg(
        ceil(count("*") / records_per_envelope).alias("envelopes")
    )
    envelope_counts = counts_df.agg(
        map_from_entries(collect_list(struct(EXPORT, "envelopes")))
    ).scalar()
    metadata = struct(
        date_format(current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss").alias("generated_at"),
        lit(SCHEMA_VERSION).alias("schema_version"),
        lit(SOURCE_SYSTEM).alias("source_system"),
        col(EXPORT).alias(FEED_TERM),
        concat(lit(API_ENDPOINT), EXPORT).alias("api_endpoint"),
        size("data").alias("record_count"),
        "includes_hk3",
    )
    envelopes_df = (
        export_df.withColumn(
            "envelope", pmod(xxhash64(STUDENT, FEED_TERM), envelope_counts[col(EXPORT)])
        )
        .repartition(EXPORT, "envelope")
        .groupBy(EXPORT, "envelope")
        .agg(
            collect_list(struct(*FINANCE_FIELDS)).alias("data"),
            bool_or(is_summer(FEED_TERM)).alias("includes_hk3"),
        )
        .select(metadata.alias("metadata"), "data", EXPORT)
    )
    writer = envelopes_df.write.partitionBy(EXPORT).options(
        ignoreNullFields=False, maxRecordsPerFile=1
    )
    return _publish(fact_df.sparkSession, path, writer.json)


def read_finance_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the envelopes of the current finance export, including the `export_name` partition column."""
    return spark.read.json(
        current_export(spark, path), schema=f"{ENVELOPE_SCHEMA}, {EXPORT} string"
    )
