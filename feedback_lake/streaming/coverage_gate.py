"""Buffer streaming reviews until their product metadata arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, expr, lit, pmod, xxhash64

from feedback_lake.operators.frames import from_dicts, alias_columns, union_by_name
from feedback_lake.operators.joins import lookup_join
from feedback_lake.operators.scratch import materialize
from feedback_lake.plans import products, reviews
from feedback_lake.schemas import STRING, TIMESTAMP, struct
from feedback_lake.session import run_concurrently
from feedback_lake.streaming.job import (
    StreamJob,
    append_batch,
    deduplicate_stream,
    read_appended,
)

# Number of hash buckets used to partition buffered reviews by product.
BUCKETS = 32

_REVIEW_SCHEMA = struct(review_id=STRING, parent_asin=STRING, review_ts=TIMESTAMP)


def union_input_streams(raw_reviews: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Union the review and product streams, tagged by `kind`, as input for `CoverageGate`."""
    return union_by_name(
        reviews.clean(raw_reviews).select(
            *_REVIEW_SCHEMA.names, lit("review").alias("kind")
        ),
        products.crawled_keys(raw_products).withColumn("kind", lit("product")),
    )


class CoverageGate(StreamJob):
    """Release each review once, in the first micro-batch where it and its product have arrived.

    A stream-stream join would keep every review in state under its product key. Here the state per
    product only tracks whether it has arrived and whether it has been reviewed, and each batch
    receives those flags for its products. Buffered and released reviews are append-only. The buffer
    is read only when a reviewed product first arrives, and then only that product's bucket.
    """

    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        dedup_key = coalesce("review_id", concat(lit("product:"), "parent_asin"))
        deduplicated_df = deduplicate_stream(
            stream.withColumn("identity", dedup_key), "identity"
        )
        flags = alias_columns(
            known=expr("any(kind = 'product')"), asked=expr("any(kind = 'review')")
        )
        status_df = (
            stream.groupBy("parent_asin").agg(*flags).withColumn("kind", lit("status"))
        )
        return union_by_name(deduplicated_df.drop("identity"), status_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        bucket = pmod(xxhash64("parent_asin"), lit(BUCKETS))
        batch_df = materialize(batch_df.withColumn("bucket", bucket))
        known_products_df = materialize(
            batch_df.filter("known").select("parent_asin", "asked")
        )
        new_products_df = batch_df.filter("kind = 'product'").select(
            "parent_asin", "bucket"
        )
        new_reviews_df = batch_df.filter("kind = 'review'").select(
            *_REVIEW_SCHEMA.names, "bucket"
        )
        joined_df = lookup_join(
            new_reviews_df, known_products_df, ["parent_asin"], "left", stored=True
        )
        unmatched_df = joined_df.filter("asked IS NULL").drop("asked")
        release_keys_df = materialize(
            new_products_df.join(
                known_products_df.filter("asked"), "parent_asin", "left_semi"
            )
        )
        released_df = union_by_name(
            joined_df.filter("asked"), self._held_for(release_keys_df)
        ).select(*_REVIEW_SCHEMA.names)
        run_concurrently(
            batch_df.sparkSession,
            lambda: append_batch(released_df, self.root / "released", batch_id),
            lambda: append_batch(
                new_products_df.drop("bucket"), self.root / "product_keys", batch_id
            ),
        )
        append_batch(
            unmatched_df,
            self.root / "held",
            batch_id,
            ["bucket"],
            order_by=["parent_asin"],
        )

    def _held_for(self, product_keys_df: DataFrame) -> DataFrame:
        spark = product_keys_df.sparkSession
        buffer_dir = self.root / "held"
        bucket_names = {
            f"bucket={row.bucket}"
            for row in product_keys_df.select("bucket").distinct().collect()
        }
        if not (
            paths := [
                str(buffer_dir / name)
                for name in buffer_dir.names()
                if name in bucket_names
            ]
        ):
            return from_dicts(spark, [], _REVIEW_SCHEMA)
        buffered_df = (
            spark.read.schema(_REVIEW_SCHEMA)
            .option("basePath", str(buffer_dir))
            .parquet(*paths)
        )
        return lookup_join(
            buffered_df, product_keys_df, ["parent_asin"], "left_semi", stored=True
        )

    def waiting(self) -> DataFrame:
        """Return the buffered reviews whose product has not arrived yet."""
        buffered_df = read_appended(self.root / "held", _REVIEW_SCHEMA)
        known_products_df = read_appended(
            self.root / "product_keys", struct(parent_asin=STRING)
        )
        unmatched_df = lookup_join(
            buffered_df, known_products_df, ["parent_asin"], "left_anti", stored=True
        )
        return unmatched_df.select(*_REVIEW_SCHEMA.names)

    def result(self) -> DataFrame:
        released_df = read_appended(self.root / "released", _REVIEW_SCHEMA)
        return union_by_name(
            released_df.withColumn("gate_status", lit("released")),
            self.waiting().withColumn("gate_status", lit("waiting")),
        )
