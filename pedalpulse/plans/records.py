"""Queries on the people and tokens tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpulse.functions.draws import RandomDraws
from pedalpulse.functions.labels import label_completeness
from pedalpulse.jobs.people import clean_people, export_people
from pedalpulse.operators.aggregates import count_by_key
from pedalpulse.operators.cleaning import drop_missing
from pedalpulse.operators.records import conform_to_schema
from pedalpulse.operators.sequences import number_duplicates
from pedalpulse.schemas import PERSON
from pedalpulse.sources.tables import read_table
from pedalpulse.storage import scratch_path

_PERSON_DETAILS = ("name", "age", "height")


def person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the people table to the ``PERSON`` schema."""
    return conform_to_schema(read_table(spark, data_dir, "people"), PERSON)


def people_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing names, ages and heights with defaults."""
    return clean_people(read_table(spark, data_dir, "people"))


def people_keyed_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the people table as CSV partitioned by age and read it back."""
    return export_people(
        read_table(spark, data_dir, "people"), scratch_path(spark, "people")
    )


def drop_incomplete_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop people with any missing value."""
    return drop_missing(read_table(spark, data_dir, "people"))


def drop_empty_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop people whose name, age and height are all missing."""
    return drop_missing(
        read_table(spark, data_dir, "people"), _PERSON_DETAILS, how="all"
    )


def drop_unmeasured_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop people whose age or height is missing."""
    return drop_missing(read_table(spark, data_dir, "people"), ["age", "height"])


def row_shape_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each person by whether name, age and height are all non-null."""
    label = label_completeness(
        _PERSON_DETAILS, complete="test", incomplete="don't know"
    )
    return read_table(spark, data_dir, "people").select(
        "id", label.alias("shape_label")
    )


def random_columns(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate independent random values per person, reproducible by seed in any environment."""
    people = number_duplicates(read_table(spark, data_dir, "people").select("id"))
    rng = RandomDraws(seed, "id", "copy_no")
    return people.select(
        "id",
        rng.uniform("draw").alias("draw"),
        rng.integer("department", 0, 3).alias("dep_id"),
        rng.integer("age", 20, 60).alias("drawn_age"),
        F.when(rng.chance("has key", 0.95), F.col("id") % 8).alias("sparse_key"),
    )


def token_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null names and total rows per token name."""
    tokens = read_table(spark, data_dir, "tokens")
    return count_by_key(tokens, key="name", value="name", name="name_count")


def product_score_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the token scores per product; any NaN propagates to the sum."""
    tokens = read_table(spark, data_dir, "tokens")
    return tokens.groupBy("product_id").agg(F.sum("score").alias("score_sum"))
