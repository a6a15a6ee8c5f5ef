"""Exceptions that abort a job."""

from pyspark.sql import DataFrame


class LakeError(Exception):
    """Base class for failed checks. The message names the check and what it found."""


class MissingColumnsError(LakeError):
    """The input is missing required columns or keys."""

    def __init__(self, names: list[str]):
        super().__init__(f"missing required columns: {', '.join(sorted(names))}")
        self.names = sorted(names)


class CoverageError(LakeError):
    """Some reviews have no product. `reviews` lists them and `report` holds the job's counts."""

    def __init__(self, reviews: DataFrame, count: int):
        super().__init__(
            f"{count} reviews have no product, so Silver was not published"
        )
        self.reviews = reviews
        self.report = {"unmatched_review_rows": count, "published": False}


class SampleError(LakeError):
    """The requested sample cannot be drawn, or contains lines that strict mode rejects."""


class TrainingInputError(LakeError):
    """A split is invalid for training or evaluation."""


class ConvergenceError(LakeError):
    """Model training stopped before converging."""


class ReconciliationError(LakeError):
    """Stored tables are inconsistent with each other."""


class OutputExistsError(LakeError):
    """An output table or directory already exists."""
