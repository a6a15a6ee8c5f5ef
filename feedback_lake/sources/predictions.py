"""Read, write and register held-out predictions as CSV for SQL users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif

from feedback_lake.functions.numbers import finite_or_null
from feedback_lake.schemas import PREDICTIONS
from feedback_lake.sources.catalog import Namespace
from feedback_lake.sources.sinks import CSV_DIALECT, write_csv

PROBABILITY_DIGITS = 8


def predictions_path(output_root: str, job_name: str) -> str:
    """Return the predictions directory for a training run."""
    return f"{output_root}/{job_name}/predictions"


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write the seven prediction columns. Empty strings, NaN and infinity become empty fields."""
    key_cols = ("review_id", "user_id", "parent_asin")
    cleaned_cols = {name: nullif(name, lit("")) for name in key_cols}
    cleaned_cols["rating"] = finite_or_null("rating")
    cleaned_cols["probability_low_rating"] = F.round(
        finite_or_null("probability_low_rating"), PROBABILITY_DIGITS
    )
    write_csv(predictions.select(*PREDICTIONS.names).withColumns(cleaned_cols), path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a predictions directory using the declared schema."""
    return spark.read.schema(PREDICTIONS).options(**CSV_DIALECT).csv(path)


def register_predictions(namespace: Namespace, path: str) -> DataFrame:
    """Register a predictions directory as the typed table `model_predictions` and return it."""
    return namespace.register(
        "model_predictions", path, PREDICTIONS, file_format="csv", options=CSV_DIALECT
    )
