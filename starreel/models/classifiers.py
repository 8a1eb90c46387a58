"""Classifiers that predict an audience for unrated titles and a genre for facts without one.

Both use multinomial naive Bayes over hashed terms, which trains in one aggregation. Features are
limited to the terms associated with the label, as names and filler words would mask the signal.
"""

from __future__ import annotations

from math import sqrt

from pyspark.ml import Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    lower,
    split,
)

from starreel.functions.lists import pieces
from starreel.functions.text import fold
from starreel.functions.titles import audience, minutes
from starreel.models.training import (
    build_constant_model,
    hash_terms,
    is_holdout,
    report_score,
    save_and_load,
)
from starreel.schema import CONTENT, FACTS, GENRES
from starreel.sources.scratch import materialize
from starreel.sources.tables import literal_table, write_table
from starreel.warehouse import Warehouse

NUM_HASH_BUCKETS = 2**18
MIN_DOC_FREQUENCY = 5
SMOOTHING = 0.5
DURATION_BUCKET_MINUTES = 10

# A term is informative if its chi-squared statistic is this many standard deviations above chance.
SIGNIFICANCE_STDDEVS = 3

# Without training data, the most restrictive audience is the safe default.
DEFAULT_AUDIENCE = "adult"


def title_terms(*attributes: str) -> Column:
    """Build the hashed model input from description and title words, duration and attributes."""
    words = split(lower(concat_ws(" ", "description", "title")), r"[^\p{L}\p{M}\p{N}]+")
    values = {name: fold(name) for name in (*attributes, "duration")}
    values["band"] = floor(minutes("duration") / DURATION_BUCKET_MINUTES).cast("string")
    tags = array(
        *(concat_ws("=", lit(f"[{name}]"), value) for name, value in values.items())
    )
    return hash_terms(concat(array_remove(words, ""), tags), NUM_HASH_BUCKETS)


def predict_audience(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Return each content row's rating-based ``audience``, if any, and a ``predicted`` one."""
    label = audience("rating").alias("label")
    examples = warehouse[CONTENT].select(CONTENT.key, label, title_terms("tipo"))
    predictions = _classify(examples, CONTENT.key, output_dir, DEFAULT_AUDIENCE)
    return predictions.withColumnRenamed("label", "audience")


def predict_genre(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Return the first listed ``genre``, if any, and a ``predicted`` one per fact with content."""
    label = get(array_remove(pieces(fold(GENRES.natural_key)), ""), 0).alias("label")
    columns = {
        CONTENT: ["description", "title", "tipo", "rating", "duration"],
        GENRES: [label],
    }
    facts = materialize(warehouse.facts_with(columns, optional=[GENRES]))
    examples = facts.select(
        FACTS.key, CONTENT.key, "label", title_terms("tipo", "rating")
    )
    return _classify(examples, FACTS.key, output_dir, None).withColumnRenamed(
        "label", "genre"
    )


def _classify(
    examples: DataFrame, key: str, output_dir: str, default: str | None
) -> DataFrame:
    held_out = isnotnull("label") & is_holdout(
        examples.dropna(subset="label"), CONTENT.key
    )
    examples = examples.withColumn("held_out", held_out)
    train_df = examples.filter("label IS NOT NULL AND NOT held_out")

    label_counts = dict(sorted(train_df.groupBy("label").count().collect()))
    if vocabulary := _select_informative_terms(train_df, label_counts):
        stages = _train(train_df, list(label_counts), vocabulary)
    else:
        majority_label = max(label_counts, key=label_counts.get, default=default)
        sql_literal = (
            "NULL" if majority_label is None else f"X'{majority_label.encode().hex()}'"
        )
        stages = [build_constant_model("predicted", f"string({sql_literal})")]

    predicted = save_and_load(output_dir, *stages).transform(examples)
    predicted = predicted.select(key, "label", "held_out", "predicted")
    predictions = write_table(predicted, f"{output_dir}/predictions")
    report_score(_evaluate_accuracy(predictions.filter("held_out")), output_dir)
    return predictions


def _select_informative_terms(
    train_df: DataFrame, label_counts: dict[str, int]
) -> list[str]:
    """Select the hashed terms that are associated with the label, using a chi-squared test."""
    dof = len(label_counts) - 1
    if dof < 1:
        return []
    total = sum(label_counts.values())
    priors = literal_table(
        train_df.sparkSession,
        (
            {"label": label, "share": count / total}
            for label, count in label_counts.items()
        ),
        "label string, share double",
    )
    observed = col("count")
    chi_squared = F.sum(F.pow(observed, 2) / col("share")) / F.sum(observed) - F.sum(
        observed
    )
    informative_terms = (
        train_df.select("label", explode(array_distinct("terms")).alias("term"))
        .groupBy("term", "label")
        .count()
        .join(broadcast(priors), "label")
        .groupBy("term")
        .agg(F.sum(observed).alias("uses"), chi_squared.alias("statistic"))
        .filter(col("uses") >= MIN_DOC_FREQUENCY)
        .filter(col("statistic") > dof + SIGNIFICANCE_STDDEVS * sqrt(2 * dof))
    )
    return sorted(row.term for row in informative_terms.collect())


def _train(
    train_df: DataFrame, labels: list[str], vocabulary: list[str]
) -> list[Transformer]:
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features", binary=True
    )
    indexed = StringIndexerModel.from_labels(labels, "label", "class").transform(
        train_df
    )
    nb = NaiveBayes(labelCol="class", smoothing=SMOOTHING)
    model = (
        nb.fit(vectorizer.transform(indexed))
        .setRawPredictionCol("")
        .setProbabilityCol("")
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels
    )
    return [vectorizer, model, label_decoder]


def _evaluate_accuracy(holdout_df: DataFrame) -> DataFrame:
    """Compute accuracy alongside a baseline that always predicts the most common holdout label."""
    per_label = holdout_df.groupBy("label").agg(
        F.count("*").alias("rows"),
        count_if(col("label") == col("predicted")).alias("right"),
    )
    return per_label.agg(
        F.sum("rows").alias("held_out_rows"),
        (F.sum("right") / F.sum("rows")).alias("accuracy"),
        (F.max("rows") / F.sum("rows")).alias("baseline_accuracy"),
    )
