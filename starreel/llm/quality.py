"""Document quality filtering using two fixed thresholds and outlier detection per peer group.

Text is processed entirely with Spark SQL expressions, so it is never serialized to Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    xxhash64,
)

from starreel.llm.outliers import RobustCovariance, chi_square_quantile
from starreel.llm.tasks import ROW_KEY, row_key, row_join_condition
from starreel.operators.joins import lookup
from starreel.sources.scratch import materialize

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Feature expressions and the minimum spread tolerated for each, even in a homogeneous peer group.
# Square roots stabilize the variance of small proportions.
FEATURES = {
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_marks / word_chars)": 0.06,
    "sqrt(n_capitals / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Word trigrams are first sorted as longs, with a 32-bit hash in the high bits and the position in
# the low bits. Only those that share a hash are built as strings and sorted again, which makes the
# count exact despite hash collisions.
_HASHED_TRIGRAMS_SQL = """sort_array(transform(
    if(size(words) < 3, array(), sequence(0, size(words) - 3)),
    i -> shiftleft(bigint(hash(words[i], words[i + 1], words[i + 2])), 32) + i
))"""
_CANDIDATE_TRIGRAMS_SQL = """sort_array(transform(
    transform(
        filter(hashed, (h, i) -> h >> 32 IN (get(hashed, i - 1) >> 32, get(hashed, i + 1) >> 32)),
        h -> int(h & 4294967295)
    ),
    i -> named_struct('text', concat_ws(' ', words[i], words[i + 1], words[i + 2]), 'start', i)
))"""
_REPEATED_STARTS_SQL = """sort_array(
    filter(spelled, (w, i) -> w.text IN (get(spelled, i - 1).text, get(spelled, i + 1).text)).start
)"""
_COVERED_WORDS_SQL = """aggregate(
    transform(starts, (s, i) -> least(get(starts, i + 1) - s, 3)), 0L, (total, n) -> total + n
)"""


@dataclass(frozen=True)
class QualityRules:
    """Fixed quality thresholds and outlier detection settings.

    Documents are grouped by the columns in ``peers``. Groups smaller than ``min_peers`` fall back
    to grouping by the first column only. ``false_alarm_rate`` is the maximum false positive rate
    for normally distributed features.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    peers: Sequence[str] = ("lang", "source")
    min_peers: int = 30
    false_alarm_rate: float = 0.0001


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``distance`` for each row.

    Words are split on ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by repeated trigrams. Documents that are too short or too
    repetitive are flagged ``base_failed``. The rest are used to fit a robust mean and covariance
    per peer group, and are ``kept`` unless their squared Mahalanobis ``distance`` is too large.

    Null or blank text has no words and fails. Long text is never truncated. Null is a valid
    grouping value for language and source. A document with too few peers even at the language level
    is kept with a null distance. Rows are not deduplicated by id, and identical rows get the same
    result. Other columns are ignored, and empty input produces an empty result.
    """
    return _apply_quality_rules(docs, rules).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all input columns."""
    rejected_df = materialize(
        _apply_quality_rules(docs, rules).select(*ROW_KEY, "kept")
    ).filter("NOT kept")
    return docs.join(
        rejected_df, row_join_condition(rejected_df, "text", *rules.peers), "left_anti"
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    keyed_df = docs.select(
        col("doc_id").cast("long"),
        "text",
        *row_key("text", *rules.peers),
        _group_key(rules.peers).alias("narrow"),
        _group_key(rules.peers[:1]).alias("wide"),
    )
    too_short = f"n_words < {max(rules.min_words, 1)}"
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    stats_df = materialize(
        _with_statistics(keyed_df).selectExpr(
            *keyed_df.drop("text").columns,
            *STATISTICS,
            "monotonically_increasing_id() AS row",
            f"{too_short} OR {too_repetitive} AS base_failed",
            f"if(base_failed, NULL, array({', '.join(FEATURES)})) AS point",
        )
    )

    model = RobustCovariance(list(FEATURES.values()))
    group_col = explode(array_distinct(array("narrow", "wide"))).alias("group")
    features_df = stats_df.filter("NOT base_failed").select("row", "point", group_col)
    estimates_df = model.fit(features_df, rules.min_peers)

    fitted_groups_df = estimates_df.selectExpr("group AS narrow", "group")
    assigned_df = lookup(stats_df, fitted_groups_df, "narrow", row_id="row")
    assigned_df = assigned_df.withColumn("group", coalesce("group", "wide"))
    max_distance = chi_square_quantile(1 - rules.false_alarm_rate, len(FEATURES))
    passes_rules = ~col("base_failed") & coalesce(
        col("distance") <= max_distance, lit(True)
    )
    return model.measure(assigned_df, estimates_df).withColumn("kept", passes_rules)


def _group_key(columns: Sequence[str]) -> Column:
    return xxhash64(*map(isnull, columns), *columns)


def _with_statistics(docs: DataFrame) -> DataFrame:
    array_exprs = {
        "words": f"regexp_extract_all(text, r'{_WORD_PATTERN}', 0)",
        "hashed": _HASHED_TRIGRAMS_SQL,
        "spelled": _CANDIDATE_TRIGRAMS_SQL,
        "starts": _REPEATED_STARTS_SQL,
        "lines": rf"filter(split(text, '\n'), line -> line RLIKE r'{_WORD_PATTERN}')",
    }
    # Each array is used several times, so Spark keeps it as a column instead of inlining it.
    df = docs.withColumn("text", coalesce("text", lit("")))
    for name, expr in array_exprs.items():
        df = df.withColumn(name, F.expr(expr))
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_marks": r"regexp_count(text, r'[\p{P}\p{S}]')",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _COVERED_WORDS_SQL,
    }
    return df.withColumns(
        {name: F.expr(expr).cast("long") for name, expr in count_exprs.items()}
    )
