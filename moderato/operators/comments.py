"""Parse fetched listing pages into cleaned, deduplicated comments.

A page is a row of `feed_pages`. The expected payload is {"data": {"children": [{"data": {"body": ...}}]}}.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from moderato import defaults
from moderato.functions import json_values
from moderato.functions.clock import HOUR_S, MICROS_PER_SECOND, floor_to, micros_between
from moderato.functions.text import digest, is_blank, strip
from moderato.operators.scaling import (
    prevent_inlining,
    union_all,
    with_previous,
    with_running_total,
)
from moderato.scratch import materialize

PAGE_KEY = ("poll_id", "feed", "fetched_at")
ARRIVAL_ORDER = ("fetched_at", "poll_id", "child_no")


def fetch_result() -> Column:
    """Return `ok` for a valid page, otherwise the failure reason: `no_answer`, `http_error` or `bad_json`."""
    status = col("http_status")
    return (
        when(status.isNull(), "no_answer")
        .when(~status.between(200, 299), "http_error")
        .when(json_values.is_json_object(col("payload")), "ok")
        .otherwise("bad_json")
    )


def parse_pages(pages: DataFrame, fields: tuple[str, ...] = ("body",)) -> DataFrame:
    """Add `fetch_result` and `listing`, an array with the requested data `fields` of each child of a valid page.

    Fields are parsed as variants to distinguish strings from numbers.
    """
    child_schema = (
        f"struct<data: struct<{', '.join(f'{name}: variant' for name in fields)}>>"
    )

    def parse_children(element_type: str) -> Column:
        return from_json("payload", f"data struct<children: array<{element_type}>>")[
            "data"
        ]["children"]

    def extract_fields(child: Column) -> Column:
        return struct(
            *(
                try_variant_get(child, f"$.data.{name}", "variant").alias(name)
                for name in fields
            )
        )

    # A single non-object child makes the whole typed array null, so fall back to parsing each child separately.
    children = coalesce(
        parse_children(child_schema)["data"],
        transform(parse_children("variant"), extract_fields),
    )
    return pages.withColumn("fetch_result", fetch_result()).withColumn(
        "listing", coalesce(when(col("fetch_result") == "ok", children), array())
    )


def flatten_listing(pages: DataFrame, fields: tuple[str, ...] = ("body",)) -> DataFrame:
    """Explode valid pages into one row per child, with its position in `child_no`. Non-string fields become null."""
    return (
        parse_pages(pages, fields)
        .select(*PAGE_KEY, posexplode_outer("listing").alias("child_no", "child"))
        .where(col("child_no").isNotNull())
        .select(
            *PAGE_KEY,
            "child_no",
            *(json_values.as_string(col("child")[name]).alias(name) for name in fields),
        )
    )


def cleaned_text(body: Column) -> Column:
    """Return the stripped body, or null if blank or a tombstone. A whitespace-padded tombstone counts as user text."""
    return when(~is_blank(body) & ~body.isin(*defaults.TOMBSTONES), strip(body))


def clean_comments(pages: DataFrame) -> DataFrame:
    """Return one row per non-blank, non-tombstone comment on each page. Duplicate pages produce duplicate rows."""
    return (
        flatten_listing(pages)
        .select(
            *PAGE_KEY,
            "child_no",
            prevent_inlining(cleaned_text(col("body"))).alias("text"),
        )
        .where(col("text").isNotNull())
    )


def parse_polls_and_comments(pages: DataFrame) -> DataFrame:
    """Return the `clean_comments` rows plus one poll row (null `text`) per page, parsing each page only once.

    A poll row holds the page's `fetch_result` and its comment digests in `shown`. `digest` is the text digest for
    comments and the poll id for polls, so a single deduplication drops both duplicate texts and duplicate pages.
    """
    texts = transform(
        "listing", lambda child: cleaned_text(json_values.as_string(child["body"]))
    )
    parsed = parse_pages(pages).select(*PAGE_KEY, "fetch_result", texts.alias("texts"))
    is_poll = col("child_no") == size("texts")
    return (
        parsed.withColumn("digests", transform("texts", digest))
        .select(
            "*",
            posexplode_outer(array_append("texts", lit(None).cast("string"))).alias(
                "child_no", "text"
            ),
        )
        .where(is_poll | col("text").isNotNull())
        .select(
            *(*PAGE_KEY, "child_no", "text", "fetch_result"),
            when(is_poll, array_compact("digests")).alias("shown"),
            coalesce(
                get("digests", "child_no"), col("poll_id").cast("string").cast("binary")
            ).alias("digest"),
        )
    )


def split_polls_and_comments(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_poll = col("text").isNull()
    return df.where(is_poll).drop("child_no", "text", "digest"), df.where(
        ~is_poll
    ).drop("fetch_result", "shown")


def get_first_arrivals(comments: DataFrame, key_col: str) -> DataFrame:
    """Return the earliest row for each value of `key_col` across all feeds.

    Pages overlap heavily, so map-side aggregation removes most duplicates.
    """
    other_cols = [
        name for name in comments.columns if name not in (key_col, *ARRIVAL_ORDER)
    ]
    first_row = F.min(struct(*ARRIVAL_ORDER, *other_cols))
    return (
        comments.groupBy(key_col)
        .agg(first_row.alias("first"))
        .select(key_col, "first.*")
    )


def dedup_texts(comments: DataFrame) -> DataFrame:
    """Deduplicate texts by `digest`, keeping the earliest row. The digest is computed if the column is missing."""
    keyed = (
        comments
        if "digest" in comments.columns
        else comments.withColumn("digest", digest("text"))
    )
    return get_first_arrivals(keyed, "digest").select(comments.columns)


def count_new_comments_by_poll(pages: DataFrame) -> DataFrame:
    """Count new texts per poll, with a running total sent across all feeds. Polls with no new texts are omitted."""
    occurrences = clean_comments(pages).select(
        *PAGE_KEY, "child_no", digest("text").alias("digest")
    )
    return with_running_total(
        _count_new_per_poll(occurrences),
        "total_sent",
        col("new_comments"),
        order=["fetched_at", "poll_id"],
    )


def compute_poll_health(
    polls: DataFrame, new_comments: DataFrame, feed_states: DataFrame | None = None
) -> DataFrame:
    """Return each distinct poll with its count of first-seen `new_comments` (`sent`), running total and feed state.

    The state is `failed_in_row` (consecutive failed polls up to this one) and `last_sent_at`. It resumes from
    `feed_states`, which has one row per feed. Feeds are polled at a fixed rate, so each feed's window partition grows
    only with elapsed time.
    """
    occurrences = polls.select(
        *PAGE_KEY, posexplode("shown").alias("child_no", "digest")
    )
    sent = dedup_texts(occurrences).join(new_comments, "digest", "left_semi")
    counts = polls.drop("shown").join(
        sent.groupBy("poll_id").agg(count("*").alias("sent")), "poll_id", "left"
    )
    counts = with_running_total(
        counts.fillna({"sent": 0}), "total_sent", col("sent"), ["fetched_at", "poll_id"]
    )

    is_ok = col("fetch_result") == "ok"
    state = {
        "failed_in_row": (~is_ok).cast("bigint"),
        "last_sent_at": when(col("sent") > 0, col("fetched_at")),
    }
    # Rows from `feed_states` have a null `fetched_at`, so they sort before their feed's polls.
    combined = union_all(
        [counts.withColumns(state), *([] if feed_states is None else [feed_states])]
    )
    feed_window = (
        Window.partitionBy("feed")
        .orderBy("fetched_at", "poll_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    failures_at_last_success = coalesce(
        F.max(when(is_ok, col("failures"))).over(feed_window), lit(0)
    )
    return (
        combined.withColumn("failures", F.sum("failed_in_row").over(feed_window))
        .withColumn("last_sent_at", F.max("last_sent_at").over(feed_window))
        .withColumn("failed_in_row", col("failures") - failures_at_last_success)
        .where(col("poll_id").isNotNull())
        .drop("failures")
    )


def compute_ingest_funnel(pages: DataFrame) -> DataFrame:
    """Return per-feed counts of poll outcomes and of comments fetched, kept and sent."""
    digests = transform(
        "listing",
        lambda child: digest(cleaned_text(json_values.as_string(child["body"]))),
    )
    polls = materialize(
        parse_pages(pages)
        .select(
            *PAGE_KEY,
            (col("fetch_result") == "ok").alias("usable"),
            digests.alias("digests"),
        )
        .dropDuplicates(["poll_id"]),
        "polls",
    )
    occurrences = polls.select(
        *PAGE_KEY, posexplode("digests").alias("child_no", "digest")
    ).dropna(subset="digest")
    return (
        polls.select(
            *PAGE_KEY,
            "usable",
            size("digests").alias("children"),
            size(array_compact("digests")).alias("kept"),
        )
        .join(_count_new_per_poll(occurrences), list(PAGE_KEY), "left")
        .groupBy("feed")
        .agg(
            count("*").alias("polls"),
            count_if(~col("usable")).alias("failed_polls"),
            count_if(col("usable") & col("new_comments").isNull()).alias("idle_polls"),
            F.sum("children").alias("children"),
            F.sum("kept").alias("kept"),
            coalesce(F.sum("new_comments"), lit(0)).alias("sent"),
        )
    )


def detect_poll_overflows(pages: DataFrame) -> DataFrame:
    """Return polls that do not overlap with their feed's previous page, meaning comments may have been missed.

    Only valid pages with at least one comment `name` are considered. `gap_s` is the time since the previous page.
    """
    names = array_compact(
        transform("listing", lambda child: json_values.as_string(child["name"]))
    )
    names_by_poll = (
        parse_pages(pages, ("name",))
        .select(
            "feed",
            struct("fetched_at", "poll_id").alias("poll"),
            prevent_inlining(names).alias("names"),
        )
        .where(size("names") > 0)
    )
    gap_us = micros_between("previous.poll.fetched_at", "poll.fetched_at")
    return (
        with_previous(
            materialize(names_by_poll, "shown"),
            ["feed"],
            "poll",
            floor_to("poll.fetched_at", HOUR_S),
        )
        .where(~arrays_overlap("names", "previous.names"))
        .select(
            "feed",
            "poll.poll_id",
            "poll.fetched_at",
            (gap_us / MICROS_PER_SECOND).alias("gap_s"),
        )
    )


def _count_new_per_poll(occurrences: DataFrame) -> DataFrame:
    return (
        dedup_texts(occurrences)
        .groupBy(*PAGE_KEY)
        .agg(count("*").alias("new_comments"))
    )
