"""Tests for predictions on held-out students and terms, and for segmentation quality."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from gradehouse.models import predictions, queries
from gradehouse.names import COURSE, ENROLMENT, EXAM, STUDENT, TERM, TOTAL
from gradehouse.sources import schemas
from gradehouse.sources.bundle import Sources
from gradehouse.sql_definitions import build_statement
from gradehouse.warehouse.star import SourceStar
from tests.support import assert_same_rows, sample_folder, connect_duckdb, values

LAST_SPRING = "HK2-2024-25"
LAST_AUTUMN = "HK1-2025-26"


@pytest.fixture
def tables():
    return sample_folder("sf0.01")


def load_with_term_start(data_dir, name):
    """Run a SQL definition in DuckDB and return its rows joined with their term start dates."""
    cursor = connect_duckdb(data_dir).execute(
        f"FROM ({build_statement(name)}) JOIN hoc_ky_nam_hoc USING (ma_hoc_ky)"
    )
    columns = [column[0] for column in cursor.description]
    return pd.DataFrame.from_records(
        cursor.fetchall(), columns=columns, coerce_float=True
    )


def to_pandas(df):
    return pd.DataFrame.from_records(
        df.collect(), columns=df.columns, coerce_float=True
    )


def area_under_roc(scores, labels):
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_warning_model_matches_gpa_auc_and_beats_constant_baseline(spark, tables):
    gpas = load_with_term_start(tables, "term_gpa").query(f"{TERM} == '{LAST_SPRING}'")
    predicted = to_pandas(queries.predict_next_term_warning(spark, tables))
    assert (
        sorted(predicted[STUDENT]) == sorted(gpas[STUDENT])
        and predicted.probability.between(0, 1).all()
    )

    eval_df = predicted.dropna().merge(gpas, on=STUDENT).astype({"actual": float})
    assert (
        area_under_roc(eval_df.probability, eval_df.actual)
        >= area_under_roc(-eval_df.gpa_hoc_ky, eval_df.actual) - 0.03
    )
    assert ((eval_df.probability - eval_df.actual) ** 2).mean() < eval_df.actual.var(
        ddof=0
    )


def test_dropout_model_matches_first_term_gpa_auc(spark, tables):
    gpas = load_with_term_start(tables, "term_gpa").sort_values("ngay_bat_dau")
    first_gpas = gpas[
        ~gpas[TERM].str.contains("HK3") & ~gpas[STUDENT].str.match("B2[12]")
    ].drop_duplicates(STUDENT)
    predicted = to_pandas(queries.predict_dropout(spark, tables))
    assert (
        sorted(predicted[STUDENT]) == sorted(first_gpas[STUDENT])
        and predicted.probability.between(0, 1).all()
    )

    eval_df = predicted.merge(first_gpas, on=STUDENT)
    assert (
        area_under_roc(eval_df.probability, eval_df.actual)
        >= area_under_roc(-eval_df.gpa_hoc_ky, eval_df.actual) - 0.05
    )


def test_exam_model_beats_midterm_and_constant_baselines(spark, rough_tables):
    grades = load_with_term_start(rough_tables, "load_grade_fact").query(
        f"{TERM} == '{LAST_AUTUMN}'"
    )
    predicted = to_pandas(queries.predict_exam_score(spark, rough_tables)).merge(
        grades, "outer", [STUDENT, COURSE]
    )
    assert len(predicted) == len(grades) and predicted.predicted.between(0, 10).all()

    eval_df = predicted[
        predicted.actual.between(0, 10) & predicted.diem_giua_ky.between(0, 10)
    ]
    mse, midterm_mse = (
        ((y_pred - eval_df[EXAM]) ** 2).mean()
        for y_pred in (eval_df.predicted, eval_df.diem_giua_ky)
    )
    assert mse < min(midterm_mse, eval_df.actual.var(ddof=0))


@pytest.mark.parametrize(
    ("predict", "term"),
    [
        (predictions.predict_exams, LAST_AUTUMN),
        (predictions.predict_next_warning, LAST_SPRING),
    ],
)
def test_predictions_have_no_target_leakage(spark, predict, term):
    sources = Sources.from_folder(spark, sample_folder("sf0.001"))
    grades = sources[schemas.GRADES].join(
        sources[schemas.ENROLMENTS].select(ENROLMENT, TERM), ENROLMENT
    )
    zeroed_scores = {
        name: when(col(TERM) == LAST_AUTUMN, 0).otherwise(col(name))
        for name in (EXAM, TOTAL)
    }
    altered = sources.replacing({schemas.GRADES: grades.withColumns(zeroed_scores)})
    assert_same_rows(
        *[
            predict(SourceStar(inputs), term).drop("actual").collect()
            for inputs in (sources, altered)
        ]
    )
