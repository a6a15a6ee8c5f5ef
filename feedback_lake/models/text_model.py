"""Persistence and scoring for linear models over TF-IDF features."""

from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    ln,
    sort_array,
    sqrt,
    try_divide,
)
from pyspark.sql.types import ArrayType

from feedback_lake.functions.labels import SERVING_THRESHOLD
from feedback_lake.functions.numbers import finite_or_null, or_zero
from feedback_lake.functions.terms import count_terms, tfidf, normalized_tfidf_weights
from feedback_lake.models.features import MAX_BROADCAST_TERMS
from feedback_lake.operators.frames import evaluate_once
from feedback_lake.operators.joins import lookup_join
from feedback_lake.operators.scratch import materialize
from feedback_lake.operators.terms import explode_terms
from feedback_lake.schemas import BIGINT, DOUBLE, INT, MODEL_TERMS, STRING, struct
from feedback_lake.sources.sinks import read_parquet
from feedback_lake.sources.versions import VersionedTable

# Legacy models were exported as a term table only, and all use this intercept.
TERM_TABLE_INTERCEPT = -0.5

_CONTRIBUTION = struct(term=STRING, term_count=BIGINT, contribution=DOUBLE)


@dataclass(frozen=True)
class TextModel:
    """The terms, IDF weights, coefficients, intercepts and settings needed to score a review.

    `intercepts` has one entry per coefficient column. `terms` is an in-memory Arrow table if it is
    small enough to broadcast, and otherwise a DataFrame that is joined to the reviews.
    """

    terms: pa.Table | DataFrame
    intercepts: dict[str, float]
    settings: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def from_frame(
        cls,
        terms: DataFrame,
        intercepts: dict[str, float],
        settings: dict[str, Any] | None = None,
        max_broadcast_terms: int = MAX_BROADCAST_TERMS,
    ) -> "TextModel":
        """Build a model from a term table, dropping terms with a non-finite IDF or coefficient."""
        for name in ("idf", *intercepts):
            terms = terms.filter(isnotnull(finite_or_null(name)))
        can_broadcast = terms.count() <= max_broadcast_terms
        return cls(
            terms.toArrow() if can_broadcast else terms, intercepts, settings or {}
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "TextModel":
        """Load a `.parquet` term table or a saved model (default: released version, else latest)."""
        if path.rstrip("/").endswith(".parquet"):
            terms = read_parquet(spark, path, MODEL_TERMS)
            intercepts = {"coefficient": TERM_TABLE_INTERCEPT}
            return cls.from_frame(terms, intercepts, {"threshold": SERVING_THRESHOLD})
        table = VersionedTable(spark, path)
        version = version or table.marked() or table.latest()
        terms = table.read(version)
        manifest = table.manifest(version)
        return cls.from_frame(terms, manifest["intercepts"], manifest["settings"])

    def term_frame(self, spark: SparkSession) -> DataFrame:
        """Return the terms as a DataFrame."""
        if isinstance(self.terms, DataFrame):
            return self.terms
        dtypes = {"term": STRING, "document_count": BIGINT}
        schema = struct(
            **{name: dtypes.get(name, DOUBLE) for name in self.terms.column_names}
        )
        return spark.createDataFrame(self.terms, schema)

    def save(self, spark: SparkSession, path: str) -> int:
        """Save as a new version. Scoring jobs read the previous one until the write completes."""
        table = VersionedTable(spark, path)
        metadata = {"intercepts": self.intercepts, "settings": self.settings}
        return table.replace(self.term_frame(spark), **metadata)

    def with_margins(self, reviews: DataFrame) -> DataFrame:
        """Add a `margins` struct with `known_terms` and one linear score per coefficient column."""
        if isinstance(self.terms, DataFrame):
            return self._margins_by_join(reviews)
        terms_bc = reviews.sparkSession.sparkContext.broadcast(self.terms)
        intercepts = self.intercepts
        schema = struct(known_terms=INT, **dict.fromkeys(intercepts, DOUBLE))
        names = schema.names

        @arrow_udf(schema)
        def compute_margins(texts: pa.Array) -> pa.Array:
            terms = terms_bc.value
            row_ids, term_ids, weights = tfidf(
                texts, terms["term"].combine_chunks(), terms["idf"].to_numpy()
            )
            known_term_counts = np.bincount(row_ids, minlength=len(texts)).astype(
                np.int32
            )
            scores = [
                np.bincount(
                    row_ids, weights * terms[name].to_numpy()[term_ids], len(texts)
                )
                + float(intercept)
                for name, intercept in intercepts.items()
            ]
            return pa.StructArray.from_arrays([known_term_counts, *scores], names)

        return evaluate_once(reviews, "margins", compute_margins("review_text"))

    def with_contributions(
        self, reviews: DataFrame, coef_col: str = "coefficient"
    ) -> DataFrame:
        """Add `contributions`: each in-vocabulary term with its count and score contribution."""
        if isinstance(self.terms, DataFrame):
            return self._contributions_by_join(reviews, coef_col)
        terms_bc = reviews.sparkSession.sparkContext.broadcast(self.terms)
        names = _CONTRIBUTION.names

        @arrow_udf(ArrayType(_CONTRIBUTION))
        def compute_contributions(texts: pa.Array) -> pa.Array:
            terms = terms_bc.value
            counts = count_terms(texts, terms["term"].combine_chunks())
            weights = normalized_tfidf_weights(counts, terms["idf"].to_numpy())
            contributions = weights * terms[coef_col].to_numpy()[counts.term]
            fields = [counts.terms.take(counts.term), counts.count, contributions]
            offsets = np.searchsorted(counts.row, np.arange(len(texts) + 1)).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, names)
            )

        return evaluate_once(
            reviews, "contributions", compute_contributions("review_text")
        )

    def _contributions_by_join(self, reviews: DataFrame, coef_col: str) -> DataFrame:
        reviews = materialize(reviews)
        matched_terms = lookup_join(
            explode_terms(reviews, ["review_id"]), self.terms, ["term"]
        )
        weight = (1 + ln("term_count")) * col("idf")
        norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("review_id")))
        normalized_weight = or_zero(try_divide(weight, norm))
        scored_terms = matched_terms.withColumn(
            "contribution", normalized_weight * col(coef_col)
        )
        contributions = sort_array(collect_list(F.struct(*_CONTRIBUTION.names)))
        per_review = scored_terms.groupBy("review_id").agg(
            contributions.alias("contributions")
        )
        joined = reviews.join(per_review, "review_id", "left")
        return joined.withColumn("contributions", coalesce("contributions", array()))

    def _margins_by_join(self, reviews: DataFrame) -> DataFrame:
        reviews = materialize(reviews)
        matched_terms = lookup_join(
            explode_terms(reviews, ["review_id"]), self.terms, ["term"]
        )
        weight = (1 + ln("term_count")) * col("idf")
        norm = sqrt(F.sum(weight * weight))
        sums = F.struct(
            count("*").cast("int").alias("known_terms"),
            *[
                try_divide(F.sum(weight * col(c)), norm).alias(c)
                for c in self.intercepts
            ],
        )
        raw_margins = col("margins")
        margins = F.struct(
            coalesce(raw_margins["known_terms"], lit(0)).alias("known_terms"),
            *[
                (or_zero(raw_margins[c]) + intercept).alias(c)
                for c, intercept in self.intercepts.items()
            ],
        )
        per_review = matched_terms.groupBy("review_id").agg(sums.alias("margins"))
        return reviews.join(per_review, "review_id", "left").withColumn(
            "margins", margins
        )
