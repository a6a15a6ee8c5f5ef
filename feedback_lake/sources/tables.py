"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from feedback_lake import schemas

SCHEMAS = {
    "raw_reviews": schemas.RAW_REVIEWS,
    "raw_products": schemas.RAW_PRODUCTS,
    "review_lines": schemas.LINES,
    "product_lines": schemas.LINES,
    "past_predictions": schemas.TIMED_PREDICTIONS,
    "past_validation_scores": schemas.VALIDATION_SCORES,
    "past_star_predictions": schemas.STAR_PREDICTIONS,
    "past_model_terms": schemas.MODEL_TERMS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read typed but uncleaned reviews from Parquet."""
    return spark.read.schema(schemas.RAW_REVIEWS).parquet(path)
