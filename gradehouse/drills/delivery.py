"""Apply injected faults to each source's raw format so the production readers can be tested on corrupted data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    create_map,
    explode_outer,
    flatten,
    isnull,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_entries,
    parse_json,
    schema_of_variant,
    sequence,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from gradehouse.drills.injection import FaultInjection
from gradehouse.sources import finance, schemas
from gradehouse.sources.bundle import Sources

_JSON_OBJECT_TYPE = "map<string, variant>"


def get_source_table_name(dataset: str) -> str:
    """Return the name of the raw source table that a dataset is read from."""
    return {
        schemas.CONDUCT: schemas.CONDUCT_LINES,
        schemas.FINANCE: schemas.FINANCE_RESPONSES,
    }.get(dataset, dataset)


def build_corrupted_table(injection: FaultInjection, sources: Sources) -> DataFrame:
    """Return the raw source table with faults applied. Unaffected records are preserved, including malformed ones."""
    dataset = injection.drill.dataset
    if dataset == schemas.CONDUCT:
        return _apply_line_edits(sources[schemas.CONDUCT_LINES], injection.edits())
    if dataset == schemas.FINANCE:
        return _apply_response_edits(
            sources[schemas.FINANCE_RESPONSES], injection.edits()
        )
    return injection.damaged()


def _apply_line_edits(lines: DataFrame, edits: DataFrame) -> DataFrame:
    changes = col("changes")
    updated_columns = {
        name: when(
            map_contains_key(changes, name), changes[name].cast("string")
        ).otherwise(col(name))
        for name in schemas.CONDUCT_CELLS
    }
    edited_lines = lines.join(edits, list(schemas.CONDUCT_ORDER), "left").withColumns(
        updated_columns
    )
    return edited_lines.withColumn(
        "copy", explode_outer(sequence(lit(1), "copies"))
    ).select(*lines.columns)


def _update_json_fields(fields: Column, changes: Column) -> Column:
    """Merge `changes` into `fields` and serialise the result as JSON. A null in `changes` removes the field."""
    unchanged_fields = map_filter(
        fields, lambda name, _: ~map_contains_key(changes, name)
    )
    return to_json(
        map_concat(
            unchanged_fields, map_filter(changes, lambda _, value: value.isNotNull())
        )
    )


def _apply_response_edits(responses: DataFrame, edits: DataFrame) -> DataFrame:
    def apply_edit(element: Column, index: Column) -> Column:
        edit = col("edits")[index + 1]
        json_text = _update_json_fields(
            try_parse_json(element.cast("string")).cast(_JSON_OBJECT_TYPE),
            edit["changes"],
        )
        is_double_encoded = schema_of_variant(element) == "STRING"
        record = when(is_double_encoded, json_text.cast("variant")).otherwise(
            parse_json(json_text)
        )
        copies = array_repeat(coalesce(record, element), edit["copies"])
        return when(edit.isNull(), array(element)).otherwise(copies)

    edits_by_position = map_from_entries(
        collect_list(struct("position", struct("changes", "copies")))
    )
    elements = flatten(transform("elements", apply_edit))
    data_field = create_map(lit("data"), elements.cast("variant"))
    updated_body = coalesce(
        _update_json_fields(
            try_parse_json("body").try_cast(_JSON_OBJECT_TYPE), data_field
        ),
        to_json(elements),
    )
    return (
        finance.parse_responses(responses)
        .join(
            edits.groupBy("payload_id").agg(edits_by_position.alias("edits")),
            "payload_id",
            "left",
        )
        .withColumn("body", when(isnull("edits"), col("body")).otherwise(updated_body))
        .select(*responses.columns)
    )
