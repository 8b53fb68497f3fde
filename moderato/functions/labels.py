"""Labels, outcome values and display formatting for classification results."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from moderato import defaults
from moderato.functions.numeric import finite_or_null

TOXIC = "toxic"
NON_TOXIC = "non_toxic"

# Classification outcomes.
OK = "ok"
BLANK = "blank"
RETRIES_EXHAUSTED = "retries_exhausted"
ERROR = "error"


def succeeded() -> Column:
    return col("outcome") == OK


def toxicity_label(is_toxic: Column) -> Column:
    """Return `toxic` where the condition is true, and `non_toxic` where it is false or null."""
    return when(is_toxic, TOXIC).otherwise(NON_TOXIC)


def source_or_unknown(source_name: Column | str = "source_name") -> Column:
    return coalesce(source_name, lit(defaults.UNKNOWN_SOURCE))


def format_label(label: Column) -> Column:
    """Map a label to its dashboard display value. Unexpected values pass through."""
    return when(label == TOXIC, "TOXIC").when(label == NON_TOXIC, "OK").otherwise(label)


def format_ms(milliseconds: Column) -> Column:
    """Round to one decimal place, with ties away from zero. Non-finite values become null."""
    return F.round(finite_or_null(milliseconds), 1)


def latency_band(
    mean_s: Column,
    yellow_threshold_s: float = defaults.YELLOW_THRESHOLD_S,
    red_threshold_s: float = defaults.RED_THRESHOLD_S,
) -> Column:
    """Map a mean latency to its colour band, preserving nulls."""
    return (
        when(mean_s >= red_threshold_s, "red")
        .when(mean_s >= yellow_threshold_s, "yellow")
        .when(mean_s.isNotNull(), "green")
    )
