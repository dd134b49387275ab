"""Entry points that fit the models directly from a folder of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradehouse.models import difficulty, forecast, predictions
from gradehouse.warehouse.star import SourceStar


def course_difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's mean total score, both raw and adjusted for student ability."""
    return difficulty.course_difficulty(SourceStar.from_folder(spark, data_dir))


def warning_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of students under academic warning per major for each of the next four terms."""
    return forecast.warning_forecast(SourceStar.from_folder(spark, data_dir))


def predict_next_term_warning(
    spark: SparkSession, data_dir: str, term: str = "HK2-2024-25"
) -> DataFrame:
    """Predict the probability of a next-term academic warning for each student in a term."""
    return predictions.predict_next_warning(
        SourceStar.from_folder(spark, data_dir), term
    )


def predict_dropout(
    spark: SparkSession, data_dir: str, training_cohorts: Sequence[str] = ("B21", "B22")
) -> DataFrame:
    """Predict dropout probability for students outside `training_cohorts`, based on their first regular term."""
    return predictions.predict_dropout(
        SourceStar.from_folder(spark, data_dir), training_cohorts
    )


def predict_exam_score(
    spark: SparkSession, data_dir: str, term: str = "HK1-2025-26"
) -> DataFrame:
    """Predict the exam score for each grade record in a term, using only data available before the exam."""
    return predictions.predict_exams(SourceStar.from_folder(spark, data_dir), term)
