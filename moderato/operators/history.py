"""Reports over `request_history`, the classifier service's own request log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    length,
    lit,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    size,
    sort_array,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from moderato import defaults
from moderato.functions import labels
from moderato.functions.clock import HOUR_S, floor_to
from moderato.functions.numeric import (
    confusion_counts,
    finite_or_null,
    is_finite,
    precision_and_recall,
)
from moderato.functions.text import digest
from moderato.operators.scaling import top_n_per_group
from moderato.operators.training import compute_majority_labels


def build_request_history_view(history: DataFrame) -> DataFrame:
    """Format every request for display on the dashboard."""
    return history.select(
        "history_id",
        "ts",
        _source_name(),
        "text_raw",
        labels.format_label(col("prediction_label")).alias("shown_label"),
        labels.format_ms(col("processing_time_ms")).alias("shown_ms"),
        length("text_raw").alias("text_length"),
    )


def get_recent_by_source(
    history: DataFrame, limit: int = defaults.RECENT_ROWS_PER_SOURCE
) -> DataFrame:
    """Return the latest requests for each source, with their 1-based rank in `place`."""
    with_source = history.withColumn("source_name", _source_name())
    return top_n_per_group(
        with_source, ["source_name"], [desc("ts"), desc("history_id")], limit
    ).select(
        "source_name",
        "place",
        "history_id",
        "ts",
        "text_raw",
        "prediction_label",
        "processing_time_ms",
    )


def aggregate_toxicity_by_source_hour(history: DataFrame) -> DataFrame:
    """Aggregate request count, toxic share, distinct toxic texts and mean processing time by source and hour."""
    toxic_count = count_if(_is_toxic())
    non_toxic_count = count_if(_is_non_toxic())
    return history.groupBy(
        _source_name(), floor_to("ts", HOUR_S).alias("hour_start")
    ).agg(
        count("*").alias("requests"),
        toxic_count.alias("toxic"),
        non_toxic_count.alias("non_toxic"),
        try_divide(toxic_count, toxic_count + non_toxic_count).alias("toxic_share"),
        count_distinct(when(_is_toxic(), digest("text_raw"))).alias("toxic_texts"),
        avg(finite_or_null(col("processing_time_ms"))).alias("mean_ms"),
    )


def detect_toxicity_spikes(
    history: DataFrame,
    window_s: int = 900,
    baseline_s: int = HOUR_S,
    factor: int = 2,
    min_verdicts: int = 20,
) -> DataFrame:
    """Flag the windows in which a source's toxic share is at least `factor` times its trailing baseline."""
    window_counts = (
        history.where(_has_verdict())
        .groupBy(_source_name(), floor_to("ts", window_s).alias("window_start"))
        .agg(count("*").alias("verdicts"), count_if(_is_toxic()).alias("toxic"))
    )
    baseline_window = (
        Window.partitionBy("source_name")
        .orderBy(unix_seconds("window_start"))
        .rangeBetween(-baseline_s, -1)
    )
    baseline_cols = {
        f"base_{name}": coalesce(F.sum(name).over(baseline_window), lit(0))
        for name in ("verdicts", "toxic")
    }
    # Cast to decimal: products of counts overflow 64 bits at a few billion verdicts.
    toxic, base_toxic = (
        col(name).cast("decimal(16,0)") for name in ("toxic", "base_toxic")
    )
    meets_threshold = (toxic > 0) & (
        toxic * col("base_verdicts") >= base_toxic * (factor * col("verdicts"))
    )
    has_min_verdicts = least("verdicts", "base_verdicts") >= min_verdicts
    return window_counts.withColumns(baseline_cols).withColumn(
        "spike", has_min_verdicts & meets_threshold
    )


def summarize_verdicts_by_text(history: DataFrame) -> DataFrame:
    """Summarize the requests and verdicts for each text, flagging conflicting verdicts."""
    latest_verdict = F.max(
        when(_has_verdict(), struct("ts", "history_id", "prediction_label"))
    )
    return (
        history.groupBy("text_raw")
        .agg(
            count("*").alias("requests"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_distinct("model_name").alias("models"),
            count_if(_is_toxic()).alias("toxic"),
            count_if(_is_non_toxic()).alias("non_toxic"),
            latest_verdict["prediction_label"].alias("latest_label"),
        )
        .withColumn("disputed", (col("toxic") > 0) & (col("non_toxic") > 0))
    )


def get_latest_verdicts(history: DataFrame, key_col: str = "text_raw") -> DataFrame:
    """Return the latest verdict and the verdict count per text and model. Also supports streaming DataFrames."""
    latest_verdict = F.max(struct("ts", "history_id", "prediction_label"))
    return (
        history.where(_has_verdict())
        .groupBy(key_col, "model_name")
        .agg(latest_verdict.alias("newest"), count("*").alias("verdicts"))
        .select(
            key_col,
            "model_name",
            "newest.history_id",
            "newest.ts",
            "newest.prediction_label",
            "verdicts",
        )
    )


def compute_model_agreement(history: DataFrame) -> DataFrame:
    """Compute agreement and Cohen's kappa for each pair of models, over the texts that both have classified.

    Texts are first counted by verdict pattern, which has at most one entry per model. Model pairs are then
    generated per pattern rather than per text, so the number of pairs does not grow with the history.
    """
    vote = struct("model_name", _is_toxic().alias("toxic"))
    patterns = (
        _get_latest_verdicts_by_digest(history)
        .groupBy("digest")
        .agg(sort_array(collect_list(vote)).alias("votes"))
        .groupBy("votes")
        .count()
    )
    pairs = patterns.select("*", posexplode("votes").alias("index", "a")).select(
        "count",
        "a",
        explode(F.slice("votes", col("index") + 2, size("votes"))).alias("b"),
    )

    def count_texts_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    a_is_toxic = col("a.toxic")
    b_is_toxic = col("b.toxic")
    counts = pairs.groupBy(
        col("a.model_name").alias("model_a"), col("b.model_name").alias("model_b")
    ).agg(
        F.sum("count").alias("texts"),
        count_texts_where(a_is_toxic & b_is_toxic).alias("both_toxic"),
        count_texts_where(a_is_toxic & ~b_is_toxic).alias("only_a"),
        count_texts_where(~a_is_toxic & b_is_toxic).alias("only_b"),
    )
    text_count, both_toxic, only_a, only_b = map(
        col, ("texts", "both_toxic", "only_a", "only_b")
    )
    share_a = (both_toxic + only_a) / text_count
    share_b = (both_toxic + only_b) / text_count
    chance_agreement = share_a * share_b + (1 - share_a) * (1 - share_b)
    agreement = (text_count - only_a - only_b) / text_count
    return counts.withColumns(
        {
            "agreement": agreement,
            "kappa": try_divide(agreement - chance_agreement, 1 - chance_agreement),
        }
    )


def compute_model_accuracy(history: DataFrame, judgements: DataFrame) -> DataFrame:
    """Evaluate each model's latest verdicts against the moderators' majority labels, counting each text once."""
    ground_truth = compute_majority_labels(
        judgements.withColumn("digest", digest("text_raw")), "digest"
    )
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return (
        _get_latest_verdicts_by_digest(history)
        .join(ground_truth, "digest")
        .groupBy("model_name")
        .agg(*confusion_counts(_is_toxic(), col("is_toxic")))
        .withColumns(
            precision_and_recall() | {"f1": try_divide(2 * tp, 2 * tp + fp + fn)}
        )
    )


def processing_time_fit(history: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of processing time on text length for each model."""
    x = length("text_raw")
    y = col("processing_time_ms")
    # Compare min and max to detect constant values; a floating-point variance may not be exactly zero.
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    return (
        history.where(col("model_name").isNotNull() & is_finite(y) & (y >= 0))
        .groupBy("model_name")
        .agg(
            count("*").alias("requests"),
            when(x_varies, regr_intercept(y, x)).alias("base_ms"),
            when(x_varies, regr_slope(y, x)).alias("ms_per_char"),
            when(x_varies & y_varies, regr_r2(y, x)).alias("r_squared"),
        )
    )


def _get_latest_verdicts_by_digest(history: DataFrame) -> DataFrame:
    with_model = history.where(col("model_name").isNotNull())
    return get_latest_verdicts(
        with_model.withColumn("digest", digest("text_raw")), "digest"
    )


def _source_name() -> Column:
    return labels.source_or_unknown().alias("source_name")


def _is_toxic() -> Column:
    return col("prediction_label") == labels.TOXIC


def _is_non_toxic() -> Column:
    return col("prediction_label") == labels.NON_TOXIC


def _has_verdict() -> Column:
    return col("prediction_label").isin(labels.TOXIC, labels.NON_TOXIC)
