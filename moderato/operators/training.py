"""Build training examples from moderator judgements and compute classifier evaluation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from moderato.functions.numeric import confusion_counts, precision_and_recall
from moderato.operators.scaling import with_running_total

HOLDOUT_MODULUS = 5


def compute_majority_labels(judgements: DataFrame, key: str = "text_raw") -> DataFrame:
    """Return one row per text, with its majority-vote `is_toxic` label and minimum `text_id`. Ties are dropped."""
    margin = F.sum(when(col("is_toxic") == 1, 1).otherwise(-1))
    return (
        judgements.where(col("is_toxic").isin(0, 1) & col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("text_id").alias("text_id"), margin.alias("margin"))
        .where(col("margin") != 0)
        .select(key, "text_id", (col("margin") > 0).cast("int").alias("is_toxic"))
    )


def build_training_examples(judgements: DataFrame) -> DataFrame:
    """Return distinct labelled texts, about 20% of them `held_out`. Deduplicating before the split prevents leakage."""
    return compute_majority_labels(judgements.where(col("text_raw") != "")).select(
        "text_id",
        col("text_raw").alias("text"),
        "is_toxic",
        (pmod("text_id", lit(HOLDOUT_MODULUS)) == 0).alias("held_out"),
    )


def sweep_thresholds(scored: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute precision and recall of `score` against `is_toxic` at each threshold, in a single aggregation."""
    is_toxic = col("is_toxic") == 1

    def count_at_threshold(threshold_pct: int):
        is_flagged = col("score") >= threshold_pct / 100
        return struct(
            lit(threshold_pct).alias("threshold_pct"),
            count_if(is_toxic).alias("positives"),
            count_if(~is_toxic).alias("negatives"),
            count_if(is_flagged & is_toxic).alias("tp"),
            count_if(is_flagged & ~is_toxic).alias("fp"),
        )

    return (
        scored.agg(
            array(*map(count_at_threshold, range(0, 101, step_pct))).alias("thresholds")
        )
        .select(inline("thresholds"))
        .withColumn("fn", col("positives") - col("tp"))
        .withColumns(precision_and_recall())
        .drop("fn")
    )


def compute_evaluation_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix counts of `prediction`, precision, recall and exact ROC AUC."""
    counts_by_score = scored.groupBy("score").agg(
        *confusion_counts(col("prediction") == 1, col("is_toxic"))
    )
    positives = col("tp") + col("fn")
    negatives = (col("fp") + col("tn")).cast("double")
    return (
        with_running_total(
            counts_by_score, "negatives_through", negatives, order=["score"]
        )
        .withColumn("wins", positives * (col("negatives_through") - negatives / 2))
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("tp", "fp", "fn", "tn")
            ),
            try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias(
                "roc_auc"
            ),
        )
        .withColumns(precision_and_recall())
    )


def compute_accuracy_by_language(
    flagged_documents: DataFrame, labels: DataFrame
) -> DataFrame:
    """Evaluate `flagged` against the labels for each `lang`. Unlabelled documents count only towards the totals."""
    return (
        flagged_documents.select("doc_id", "lang", "flagged")
        .join(labels, "doc_id", "left")
        .groupBy("lang")
        .agg(
            count("*").alias("docs"),
            count_if("flagged").alias("flagged"),
            *confusion_counts(col("flagged"), col("toxic")),
        )
        .withColumns(precision_and_recall())
    )
