"""Mix sources to target weights by balanced sampling, using the cube method of Deville and Tillé (2004).

A source's target sets the expected number of copies of each of its documents. The integer part is always included, and
the fractional part is an inclusion probability. The flight phase applies an unbiased random walk to the probabilities,
preserving the source's expected word and document counts, until at most two are fractional. The landing phase resolves
the remainder.
"""

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from moderato.llm.frames import (
    WORD_PATTERN,
    broadcast_if_small,
    select_valid_documents,
    deduplicate_by,
    deterministic_uniform,
)
from moderato.operators.scaling import union_all
from moderato.scratch import materialize

_DRAWS_SCHEMA = "doc_id long, source string, size long, source_size long, target double, n_docs long, expected double"

# The flight phase leaves at most one undecided document per balancing constraint.
_MAX_UNDECIDED = 2
_ROUNDING_TOLERANCE = 1e-9


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources sorted by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    sources = (
        select_valid_documents(docs, col("source").cast("string").alias("source"))
        .select("source")
        .distinct()
    )
    return sources.withColumn(
        "weight",
        lit([float(weight) for weight in pattern])[source_index % len(pattern)],
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 2,
    tolerance: float = math.inf,
    seed: int = 0,
    block_docs: int = 1000,
) -> DataFrame:
    """Build a per-document sampling plan in which the word counts per `source` follow `weights`.

    The total word budget is `budget` times the corpus word count. Each target is capped at `max_repeats` times the
    source size, and the excess is redistributed by weight. Null is treated as a regular source, and sources without a
    positive weight are not sampled.

    Returns, for every row, `doc_id`, `source`, `size` in words, `source_size`, the source's `target`, the number of
    full `copies` and the number of words `taken`. If full copies miss a target by more than the relative `tolerance`,
    a truncated copy is added to meet it. Text without words has size 0 and is sampled normally. Duplicate rows are
    sampled separately. The result is deterministic for a given `seed`, regardless of input partitioning.
    """
    if block_docs <= 2 * _MAX_UNDECIDED:
        raise ValueError(f"block_docs must be above {2 * _MAX_UNDECIDED}")
    size = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size")
    valid_docs = select_valid_documents(
        docs, col("source").cast("string").alias("source")
    )
    sizes = materialize(valid_docs.select("doc_id", "source", size), "sizes")
    targets = materialize(
        _compute_source_targets(sizes, weights, budget, max_repeats), "targets"
    )
    max_remaining = targets.agg(F.max("n_docs")).first()[0] or 0
    undecided = sizes.join(
        broadcast_if_small(targets), col("source").eqNullSafe(col("of_source"))
    )
    undecided = undecided.drop("of_source")

    # Run the flight phase per block and regroup undecided rows until each source fits in one block for landing.
    decided = []
    while max_remaining > block_docs:
        flight_result = materialize(
            _apply_in_blocks(
                undecided, block_docs, (seed, len(decided)), _run_flight_phase
            ),
            "flight",
        )
        is_decided = col("expected") == floor("expected")
        decided.append(flight_result.where(is_decided))
        undecided = flight_result.where(~is_decided).withColumn(
            "n_docs", _MAX_UNDECIDED * ceil(col("n_docs") / block_docs)
        )
        max_remaining = _MAX_UNDECIDED * math.ceil(max_remaining / block_docs)
    landing_result = _apply_in_blocks(
        undecided,
        block_docs,
        (seed, len(decided)),
        lambda block: _run_landing_phase(_run_flight_phase(block), tolerance),
    )
    return union_all([*decided, landing_result]).select(
        *("doc_id", "source", "size", "source_size", "target"),
        floor("expected").alias("copies"),
        F.round(col("expected") * col("size")).cast("long").alias("taken"),
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of `docs` according to `plan`. A truncated copy differs only in its `text`.

    Rows are first deduplicated by `doc_id`, keeping the one with the smallest text.
    """
    full_copies = array_repeat(lit(None).cast("long"), col("copies").cast("int"))
    remainder = col("taken") - col("copies") * col("size")
    copies = plan.select(
        "doc_id",
        explode(
            when(remainder > 0, array_append(full_copies, remainder)).otherwise(
                full_copies
            )
        ),
    )
    unique_docs = deduplicate_by(docs, "doc_id").select(
        "doc_id", struct("*").alias("row")
    )
    words = split("row.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = when(col("n_words").isNull(), col("row.text"))
    text = text.otherwise(array_join(F.slice(words, 1, col("n_words").cast("int")), ""))
    mixed = unique_docs.join(copies.toDF("doc_id", "n_words"), "doc_id")
    return mixed.select(col("row").withField("text", text).alias("row")).select("row.*")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Return one row per source with its `target` word count and the `expected` number of copies per document.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. Each source gives a candidate level
    (words per unit weight), assuming exactly the preceding sources are capped. The final level is the maximum.
    """
    weights = weights.groupBy(col("source").alias("weighted")).agg(
        F.max("weight").alias("weight")
    )
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    sources = totals.join(weights, col("source").eqNullSafe(col("weighted")), "left")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * max_repeats
    ordered_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = (
        budget * F.sum("source_size").over(full_window)
        - F.sum(cap).over(running_window)
        + cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    levels = sources.withColumn(
        "level", when(weight > 0, remaining_words / remaining_weight).otherwise(0.0)
    )
    targets = levels.withColumn(
        "target", least(cap.cast("double"), weight * F.max("level").over(full_window))
    )
    expected = coalesce(try_divide("target", "source_size"), lit(0.0)).alias("expected")
    return targets.select(
        col("source").alias("of_source"), "source_size", "target", "n_docs", expected
    )


def _apply_in_blocks(
    draws: DataFrame, block_docs: int, seeds: tuple[int, int], block_fn
) -> DataFrame:
    """Apply `block_fn` to per-source blocks of about `block_docs` rows, giving each row a seeded random number."""
    salt = lit(list(seeds))
    block = pmod(xxhash64("doc_id", salt), ceil(col("n_docs") / block_docs))
    bucketed = draws.withColumns(
        {"block": block, "luck": deterministic_uniform("doc_id", salt, lit("luck"))}
    )
    return bucketed.groupBy("source", "block").applyInArrow(
        lambda rows: block_fn(rows).drop(["block", "luck"]), _DRAWS_SCHEMA
    )


def _run_flight_phase(block: pa.Table) -> pa.Table:
    """Run the fast flight phase of Chauvet and Tillé (2006).

    Each step updates three inclusion probabilities and sets at least one to 0 or 1. Documents are processed longest
    first, which leaves short ones for the landing phase.
    """
    block = block.sort_by(
        [("size", "descending"), ("doc_id", "ascending"), ("expected", "ascending")]
    )
    sizes = block["size"].to_pylist()
    random_values = block["luck"].to_pylist()
    base_copies, probs = np.divmod(block["expected"].to_numpy(), 1)
    probs, active_rows = probs.tolist(), []
    for row in np.flatnonzero(probs).tolist():
        active_rows.append(row)
        if len(active_rows) <= _MAX_UNDECIDED:
            continue
        # The cross product of (1, 1, 1) and the sizes is orthogonal to both constraints.
        a, b, c = (sizes[i] for i in active_rows)
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        slopes = [(i, slope) for i, slope in zip(active_rows, direction) if slope]
        max_forward = min(((slope > 0) - probs[i]) / slope for i, slope in slopes)
        max_backward = min((probs[i] - (slope < 0)) / slope for i, slope in slopes)
        step = (
            max_forward
            if random_values[row] * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for i, slope in slopes:
            prob = probs[i] + step * slope
            probs[i] = (
                round(prob) if abs(prob - round(prob)) < _ROUNDING_TOLERANCE else prob
            )
        active_rows = [i for i in active_rows if 0 < probs[i] < 1]
    return _with_expected(block, base_copies + probs)


def _run_landing_phase(block: pa.Table, tolerance: float) -> pa.Table:
    """Round the remaining probabilities to minimise the word count error, then the document count error."""
    expected, probs = np.divmod(block["expected"].to_numpy(), 1)
    rows = np.flatnonzero(probs)
    sizes, probs = block["size"].to_numpy()[rows], probs[rows]
    target_words = float(sizes @ probs)
    roundings = map(np.array, itertools.product((0.0, 1.0), repeat=len(rows)))
    selection = min(
        roundings,
        key=lambda mask: (
            abs(sizes @ mask - target_words),
            abs(mask.sum() - probs.sum()),
        ),
    )
    if abs(sizes @ selection - target_words) > max(
        0.5, tolerance * block["target"][0].as_py()
    ):
        selection = np.clip(
            (round(target_words) - np.cumsum(sizes) + sizes) / np.maximum(sizes, 1),
            0,
            1,
        )
    expected[rows] += selection
    return _with_expected(block, expected)


def _with_expected(block: pa.Table, expected: np.ndarray) -> pa.Table:
    return block.set_column(
        block.schema.get_field_index("expected"), "expected", pa.array(expected)
    )
