"""Route sources to topics and partitions, and attribute log positions back to their source.

The joins have no broadcast hints: Spark broadcasts the route table if it is small enough, and otherwise falls
back to a shuffle join with adaptive skew handling.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from moderato import defaults
from moderato.functions.labels import source_or_unknown
from moderato.operators.scaling import union_all


@dataclass(frozen=True)
class Routing:
    """Producer routes (`source_routes`), validated against the existing topics (`broker_topics`)."""

    routes: DataFrame
    known_topics: DataFrame
    fallback_topic: str = defaults.FALLBACK_TOPIC

    def route_messages(self, df: DataFrame) -> DataFrame:
        """Add `topic`, `partition_no` and `fell_back` by joining to the routes on `source_name`.

        A source whose topic is missing or unknown falls back to the default topic, but keeps its partition.
        A null partition leaves partition assignment to the broker.
        """
        return (
            df.join(self._checked_routes(), "source_name", "left")
            .withColumn("fell_back", col("topic").isNull())
            .withColumn("topic", coalesce("topic", lit(self.fallback_topic)))
        )

    def route_of(self, source_name: str) -> Row:
        """Resolve one source's route as `route_messages` would, for producers that do not need a join."""
        route = self._checked_routes().where(col("source_name") == source_name).first()
        topic, partition_no = (
            (route.topic, route.partition_no) if route else (None, None)
        )
        return Row(
            source_name=source_name,
            topic=self.fallback_topic if topic is None else topic,
            partition_no=partition_no,
            fell_back=topic is None,
        )

    def _checked_routes(self) -> DataFrame:
        """Return the routes with unknown topics set to null.

        Spark estimates an outer join's size as the product of its inputs, which would quickly exceed the
        broadcast threshold. Semi and anti joins preserve the route table's size estimate.
        """
        valid, invalid = (
            self.routes.join(self.known_topics, "topic", how)
            for how in ("left_semi", "left_anti")
        )
        return union_all([valid, invalid.drop("topic")]).select(
            "source_name", "topic", "partition_no"
        )


def attribute_source(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the minimum `source_name` routed to each row's topic and partition, or `unknown` if there is none."""
    source_lookup = routes.groupBy("topic", "partition_no").agg(
        F.min("source_name").alias("source_name")
    )
    return df.join(source_lookup, ["topic", "partition_no"], "left").withColumn(
        "source_name", source_or_unknown()
    )
