"""Low-rating label and train/validation/test split assignment."""

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32, when

RATINGS = (1, 2, 3, 4, 5)
HIGHEST_LOW_RATING = 2
SPLITS = ("train", "validation", "test")

# The published model flags reviews with a probability at or above this threshold.
SERVING_THRESHOLD = 0.62

# In a time-based split, earlier years go to the training set and later years to the test set.
VALIDATION_YEAR = 2022


def is_low_rating() -> Column:
    """Check whether a review has a one- or two-star rating."""
    return col("rating") <= HIGHEST_LOW_RATING


def user_split_bucket(user_id: Column) -> Column:
    """Hash the user id into a deterministic bucket from 0 to 9 (CRC-32 modulo 10)."""
    return (crc32(user_id.cast("binary")) % 10).cast("int")


def _assign_split(split_key: Column, validation_value: int) -> Column:
    return (
        when(split_key < validation_value, "train")
        .when(split_key == validation_value, "validation")
        .otherwise("test")
    )


def split_by_bucket(bucket: Column) -> Column:
    """Assign buckets 0-7 to train, 8 to validation and 9 to test."""
    return _assign_split(bucket, 8)


def split_by_year(year: Column, validation_year: int = VALIDATION_YEAR) -> Column:
    """Assign `validation_year` to validation, earlier years to train and later years to test."""
    return _assign_split(year, validation_year)
