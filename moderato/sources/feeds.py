"""Fetchers for the latest page of comment feeds.

A fetcher maps polls (`feed`, `poll_no`) to pages: the same columns plus `poll_id`, `fetched_at`,
`http_status` and the raw `payload`. A failed fetch also produces a page row and does not fail the job.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol
from urllib.parse import quote

import requests
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from moderato import defaults
from moderato.http_calls import SessionFactory, call, with_calls
from moderato.operators.scaling import with_running_total
from moderato.scratch import materialize


class FeedFetcher(Protocol):
    def fetch(self, polls: DataFrame) -> DataFrame:
        """Fetch one page for each poll."""


@dataclass(frozen=True)
class HttpFeedFetcher:
    """Fetches pages over HTTP. `url_template` must contain `{feed}` and may contain `{page_size}`."""

    url_template: str
    page_size: int = defaults.FEED_PAGE_SIZE
    timeout_s: float = defaults.FEED_TIMEOUT_S
    user_agent: str = "moderato"
    calls_per_task: int = 4
    open_session: SessionFactory = requests.Session

    def fetch(self, polls: DataFrame) -> DataFrame:
        template = self.url_template
        page_size = self.page_size
        request_kwargs = {
            "headers": {"User-Agent": self.user_agent},
            "timeout": self.timeout_s,
        }

        def fetch_page(session: requests.Session, feed: str) -> list[dict]:
            url = template.format(feed=quote(feed, safe=""), page_size=page_size)
            return [call(session, "GET", url, **request_kwargs)]

        requests_df = polls.select("feed", "poll_no", col("feed").alias("asked"))
        response = col("calls")[0]
        return with_calls(
            requests_df, "asked", fetch_page, self.open_session, self.calls_per_task
        ).select(
            "feed",
            "poll_no",
            xxhash64("feed", "poll_no", response["sent_at"]).alias("poll_id"),
            response["sent_at"].alias("fetched_at"),
            response["http_status"].alias("http_status"),
            response["reply_body"].alias("payload"),
        )


@dataclass(frozen=True)
class RecordedFeedFetcher:
    """Replays a `feed_pages` table: a feed's n-th poll returns its n-th page, ordered by fetch time."""

    pages: DataFrame

    def polls(self) -> DataFrame:
        """Return one poll for each recorded page of each feed."""
        return self._numbered.select("feed", "poll_no")

    def fetch(self, polls: DataFrame) -> DataFrame:
        responses = self.pages.select(
            "poll_id", "http_status", "payload"
        ).dropDuplicates(["poll_id"])
        return polls.join(self._numbered, ["feed", "poll_no"]).join(
            responses, "poll_id"
        )

    @cached_property
    def _numbered(self) -> DataFrame:
        polls = self.pages.select("feed", "fetched_at", "poll_id").distinct()
        numbered = with_running_total(
            polls, "poll_no", lit(1), order=["fetched_at", "poll_id"], keys=["feed"]
        )
        return materialize(numbered, "polls")


def filter_by_feeds(df: DataFrame, feeds: list[str] | None) -> DataFrame:
    """Filter to the given feeds, or return all rows if none are given."""
    return df.where(col("feed").isin(feeds)) if feeds else df
