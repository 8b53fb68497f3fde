"""Unsupervised quality filters, implemented with built-in Spark functions only.

Two fixed rules reject very short and very repetitive texts. Typical text statistics vary by language and source, so a
robust mean and covariance are also estimated for each stratum and used to reject outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from moderato.llm.frames import (
    WORD_PATTERN,
    broadcast_if_small,
    select_valid_documents,
    evaluate_once,
)
from moderato.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from moderato.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"


def compute_text_statistics(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return `doc_id`, `extra_cols` and per-document text statistics, computed in one pass without a shuffle.

    The statistics are `n_words`, `n_distinct_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals`,
    `n_lines` (lines containing a word), `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words` (words
    covered by an eight-word window that occurs at least twice). All are 0 for null or empty text.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed = select_valid_documents(
        docs,
        struct(col("doc_id").cast("long").alias("doc_id"), *extra_cols).alias("row"),
    )
    parsed = parsed.withColumns(
        {"words": regexp_extract_all("text", lit(WORD_PATTERN), 0), "lines": lines}
    )
    counts = {
        "n_words": size("words"),
        "n_distinct_words": size(array_distinct("words")),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return parsed.select(
        "row.*", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def apply_quality_rules(
    docs: DataFrame, false_alarms: float = 1e-6, min_stratum: int = 50
) -> DataFrame:
    """Return the output of `compute_text_statistics` with `base_failed`, the Mahalanobis `distance` and `kept`.

    A text fails the base rules if it has fewer than 20 words or over 30% of them are in repeated windows. A minimum
    covariance determinant estimate is fitted to the remaining documents for each `lang` and `source`, treating null as
    a regular value. `false_alarms` is the false positive rate of the distance threshold for normally distributed
    statistics. A stratum with fewer than `min_stratum` documents falls back to the estimate for its language, then for
    the corpus. If the corpus is also too small, `distance` is null and only the base rules apply. Duplicate rows are
    evaluated individually, and a document exactly at the threshold is kept.
    """
    stratum_cols = (col(name).cast("string").alias(name) for name in ("lang", "source"))
    statistics = materialize(compute_text_statistics(docs, *stratum_cols), "statistics")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    features, resolution = zip(*_transformed_statistics())
    points = statistics.withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
            "point": array(*features),
        }
    )

    stratum_keys = [
        to_json(F.slice(array("lang", "source"), 1, depth)) for depth in (2, 1, 0)
    ]
    samples = points.where(~col("base_failed")).select(
        explode(array(*stratum_keys)).alias("stratum"), "point"
    )
    estimates = fit_mcd(samples, resolution, min_points=min_stratum).select(
        "stratum", "centre", "precision"
    )
    estimates = broadcast_if_small(materialize(estimates, "estimates"))

    scored = points.withColumn("distance", lit(None).cast("double"))
    distance = coalesce(
        "distance", sqrt(F.abs(squared_mahalanobis_distance(len(features))))
    )
    for stratum in stratum_keys:
        scored = scored.withColumn("stratum", stratum).join(
            estimates, "stratum", "left"
        )
        scored = scored.withColumn("distance", distance).drop("centre", "precision")
    is_outlier = (
        coalesce("distance", lit(0.0))
        > chi_square_quantile(1 - false_alarms, len(features)) ** 0.5
    )
    return scored.withColumn("kept", ~col("base_failed") & ~is_outlier).drop(
        "lang", "source", "stratum", "point"
    )


def _transformed_statistics() -> list[tuple[Column, float]]:
    """Return features that are roughly normally distributed for prose, each with its smallest meaningful difference.

    The square root stabilizes the variance of a proportion. Length is excluded because it is a weak quality signal.
    """
    return [
        (log(try_divide("word_chars", "n_words")), 0.05),
        (try_divide(log("n_distinct_words"), log("n_words")), 0.04),
        (sqrt(try_divide("n_symbols", "word_chars")), 0.04),
        (sqrt(try_divide("n_capitals", "word_chars")), 0.05),
        (sqrt(try_divide("n_dup_lines", "n_lines")), 0.15),
        (sqrt(try_divide("n_repeat_words", "n_words")), 0.15),
    ]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs at least twice."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    # Inside a lambda, `slice` would copy all the words for every window.
    windows = transform(
        starts,
        lambda start: concat_ws(" ", *(words[start + n] for n in range(REPEAT_WINDOW))),
    )

    def count_covered_words(windows: Column) -> Column:
        """Sort to make duplicate windows adjacent. Most texts have none, so run a cheaper hash set check first."""
        indexed = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        repeated_starts = sort_array(
            evaluate_once(sort_array(indexed), _filter_adjacent_duplicates)["start"]
        )
        has_repeats = size(array_distinct(windows)) < size(windows)
        return when(has_repeats, _window_union_size(repeated_starts)).otherwise(0)

    return when(
        size(words) > REPEAT_WINDOW, evaluate_once(windows, count_covered_words)
    ).otherwise(0)


def _filter_adjacent_duplicates(ordered: Column) -> Column:
    def is_repeated(item: Column, i: Column) -> Column:
        return (item["window"] == get(ordered, i - 1)["window"]) | (
            item["window"] == get(ordered, i + 1)["window"]
        )

    return F.filter(ordered, is_repeated)


def _window_union_size(starts: Column) -> Column:
    """Return the size of the union of the windows at `starts`, which must be sorted in ascending order."""

    def add_window(acc: Column, start: Column) -> Column:
        added = least(start - acc["start"], lit(REPEAT_WINDOW))
        return struct(start.alias("start"), (acc["total"] + added).alias("total"))

    initial = struct(lit(-REPEAT_WINDOW).alias("start"), lit(0).alias("total"))
    return aggregate(starts, initial, add_window)["total"]
