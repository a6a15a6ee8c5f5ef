"""Score streaming reviews and queue predicted low ratings for follow-up."""

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.models import low_rating
from feedback_lake.models.text_model import TextModel
from feedback_lake.operators.scratch import cached
from feedback_lake.plans import reviews, risk
from feedback_lake.schemas import DOUBLE, STRING, TIMESTAMP, struct
from feedback_lake.streaming.job import (
    StreamJob,
    append_batch,
    deduplicate_stream,
    read_appended,
)

_FOLLOW_UP_SCHEMA = struct(
    review_id=STRING,
    parent_asin=STRING,
    product_title=STRING,
    store=STRING,
    review_ts=TIMESTAMP,
    probability_low_rating=DOUBLE,
)


class FollowUp(StreamJob):
    """Queue each review flagged by the model once for manual follow-up, with product details.

    Duplicate reviews have identical scores, so scoring runs before deduplication and only flagged
    reviews are shuffled and kept in state, without their text. A model too large to broadcast needs
    joins that streaming does not support, so it is applied per micro-batch instead. `products_df`
    is read in every micro-batch, so it should be backed by a stored table.
    """

    def __init__(
        self, spark: SparkSession, root: str, model: TextModel, products_df: DataFrame
    ):
        super().__init__(spark, root)
        self.model = model
        self.products = products_df
        self._scores_in_batch = isinstance(model.terms, DataFrame)

    def transform(self, stream: DataFrame) -> DataFrame:
        columns = ("review_id", "parent_asin", "review_ts", "review_text")
        cleaned_df = reviews.clean(stream).select(*columns)
        candidates_df = (
            cleaned_df if self._scores_in_batch else self._flagged(cleaned_df)
        )
        return deduplicate_stream(candidates_df, "review_id")

    def _flagged(self, df: DataFrame) -> DataFrame:
        scored_df = low_rating.score(df, self.model)
        return scored_df.filter("predicted_low_rating = 1").drop("review_text")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            self._flagged(batch_df) if self._scores_in_batch else batch_df
        ) as flagged_df:
            enriched_df = risk.with_product_details(
                flagged_df, self.products, stored=True
            )
            append_batch(
                enriched_df.select(*_FOLLOW_UP_SCHEMA.names),
                self.root / "follow_up",
                batch_id,
            )

    def result(self) -> DataFrame:
        return read_appended(self.root / "follow_up", _FOLLOW_UP_SCHEMA)
