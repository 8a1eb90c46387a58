"""Prediction of film runtime from genres, countries, rating and release decade."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    get,
    isnotnull,
    lit,
    log,
    nullif,
    transform,
)

from starreel.functions.dates import decade
from starreel.functions.lists import item_keys
from starreel.functions.text import equals, fold
from starreel.functions.titles import minutes
from starreel.models.training import (
    build_constant_model,
    hash_terms,
    is_holdout,
    report_score,
    save_and_load,
)
from starreel.schema import CONTENT, COUNTRIES, FACTS, FILM, GENRES
from starreel.sources.scratch import materialize
from starreel.sources.tables import write_table
from starreel.warehouse import Warehouse

# Each non-empty hash bucket is a feature. The normal equation solver handles this many in one pass.
NUM_TERM_BUCKETS = 4096
RIDGE_PENALTY = 0.005

# Fallback prediction when no film has a known runtime to train on.
DEFAULT_MINUTES = 100.0


def build_film_examples(warehouse: Warehouse) -> DataFrame:
    """Return film facts with their ``minutes``, if known, and hashed feature ``terms``."""
    known_minutes = nullif(minutes("duration"), lit(0)).alias("minutes")
    columns = {
        CONTENT: [equals("tipo", FILM).alias("is_film"), known_minutes, "rating"],
        GENRES: [item_keys(GENRES.natural_key).alias("genres")],
        COUNTRIES: [item_keys(COUNTRIES.natural_key).alias("countries")],
    }
    films = warehouse.facts_with(columns, optional=[GENRES, COUNTRIES]).filter(
        "is_film"
    )
    terms = concat(
        _feature_terms("genre", "genres"),
        _feature_terms("country", "countries"),
        array(
            _feature_term("main genre", get("genres", 0)),
            _feature_term("rating", fold("rating")),
            _feature_term("decade", decade("release_year")),
        ),
    )
    return films.select(
        FACTS.key, CONTENT.key, "minutes", hash_terms(terms, NUM_TERM_BUCKETS)
    )


def predict_runtime(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Return every film fact with its ``minutes``, if known, and a ``predicted`` runtime.

    The regression target is log minutes, which keeps predictions positive and limits the
    influence of outliers such as mistyped runtimes.
    """
    examples = materialize(build_film_examples(warehouse))
    held_out = isnotnull("minutes") & is_holdout(
        examples.dropna(subset="minutes"), CONTENT.key
    )
    examples = examples.withColumns({"held_out": held_out, "label": log("minutes")})
    train_df = examples.filter("minutes IS NOT NULL AND NOT held_out")

    if train_df.isEmpty():
        stages = [build_constant_model("prediction", f"ln({DEFAULT_MINUTES})")]
    else:
        vectorizer = CountVectorizer(inputCol="terms", outputCol="features").fit(
            train_df
        )
        regressor = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
        stages = [vectorizer, regressor.fit(vectorizer.transform(train_df))]

    model = save_and_load(output_dir, *stages)
    predicted = model.transform(examples).withColumn("predicted", exp("prediction"))
    predicted = predicted.select(FACTS.key, "minutes", "held_out", "predicted")
    predictions = write_table(predicted, f"{output_dir}/predictions")
    training_mean = train_df.agg(avg("minutes")).scalar()
    metrics = (
        predictions.filter("held_out")
        .withColumn("guess", training_mean)
        .agg(
            count("*").alias("held_out_rows"),
            avg(F.abs(col("minutes") - col("predicted"))).alias("mean_error"),
            avg(F.abs(col("minutes") - col("guess"))).alias("baseline_mean_error"),
        )
    )
    report_score(metrics, output_dir)
    return predictions


def _feature_term(name: str, value: Column) -> Column:
    """Build a ``name=value`` term. A null value produces its own distinct term."""
    return concat_ws("=", lit(name), value)


def _feature_terms(name: str, array_col: str) -> Column:
    return transform(
        coalesce(array_col, array()), lambda value: _feature_term(name, value)
    )
