"""Product-level analysis of low ratings and reviewer complaints."""

from pyspark.sql import DataFrame, SparkSession

from feedback_lake.plans import complaints, product_signals
from feedback_lake.queries import inputs


def emerging_product_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product-months with a low-rating share at least 20 points above the prior six months."""
    return product_signals.emerging_issues(inputs.facts(spark, data_dir))


def low_rating_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of one- and two-star reviews across products."""
    return product_signals.low_rating_concentration(inputs.facts(spark, data_dir))


def product_risk_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products within each category by low-rating rate, adjusted for small sample sizes."""
    facts = inputs.facts(spark, data_dir)
    products = inputs.products(spark, data_dir)
    return product_signals.risk_confidence(facts, products)


def reviewer_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust product ratings for reviewer bias and small sample sizes."""
    return product_signals.reviewer_adjusted_ratings(inputs.facts(spark, data_dir))


def bought_together_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-purchased products into families and aggregate their low ratings."""
    crawl = inputs.crawl(spark, data_dir)
    facts = inputs.facts(spark, data_dir)
    return product_signals.bought_together_families(crawl, facts)


def product_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive words and phrases in each product's low-rated reviews."""
    return complaints.complaint_terms(inputs.low_facts(spark, data_dir))


def complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each product's low-rated reviews into recurring themes, with an example of each."""
    facts = inputs.low_facts(spark, data_dir)
    products = inputs.products(spark, data_dir)
    return complaints.complaint_themes(facts, products)
