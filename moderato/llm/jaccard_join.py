"""An exact Jaccard self-join on word shingles: the grouped prefix join of Bouros, Ge and Mamoulis (2012).

Documents are grouped by set size and prefix. Candidates are generated and filtered at group level, then expanded to
member pairs and verified against their words. Documents with identical words are represented by a single member.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from moderato.llm import shingles
from moderato.llm.components import connected_components
from moderato.llm.frames import (
    select_valid_documents,
    deduplicate_by,
    materialize_and_clean_up,
    deterministic_uniform,
)
from moderato.scratch import materialize

# Factor by which the number of candidates compared per document grows in each round.
_WAVE_GROWTH = 16


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of `width`-word shingles have a Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace and ASCII-lowercased. A text with fewer than `width` words is a single shingle.
    A null text or one without words has no shingles and matches nothing. Rows are deduplicated by `doc_id`, keeping
    the smallest text. Each task holds about `block_bytes` of text at a time; this setting does not affect results.
    """

    width: int = 5
    percent: int = 80
    block_bytes: int = 3 << 20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in the document's connected component.

        A near-duplicate cluster has quadratically many edges, but few are needed to connect it. Each member is
        therefore compared with up to three likely matches first, then with growing samples of its other candidates.
        The final round verifies every candidate pair that is not yet connected.
        """
        return materialize_and_clean_up(
            docs.sparkSession,
            "components",
            lambda: self._components(self._prefixes(docs)),
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct texts, and a mapping from documents to their representatives.

        Pairs have `doc_id` < `other_id`, `n_common` and `n_either`. The second DataFrame maps each `doc_id` to the
        `member_id` that represents it in the pairs: the smallest id with the same words.
        """
        prefixes = self._prefixes(docs)
        members = _select_members(prefixes)
        singletons = _init_singleton_components(members)
        postings = _cross_component_postings(
            singletons, _build_groups(members), self.percent
        )
        candidates = self._open_pairs(singletons, postings, postings).select(
            "doc_id", "other_id"
        )
        membership = _propagate_to_documents(
            prefixes, members.withColumnRenamed("doc_id", "member_id"), "member_id"
        )
        return self._verified(candidates, members), membership.drop("n_shingles")

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, keeping one unchanged row per component: the one with the smallest id."""
        root_ids = (
            self.components(docs)
            .where(col("doc_id") == col("component_id"))
            .select("doc_id")
        )
        return deduplicate_by(docs.join(root_ids, "doc_id", "left_semi"), "doc_id")

    def _prefixes(self, docs: DataFrame) -> DataFrame:
        return materialize(
            shingles.compute_prefixes(
                select_valid_documents(docs), self.width, self.percent, self.block_bytes
            ),
            "prefixes",
        )

    def _components(self, prefixes: DataFrame) -> DataFrame:
        members = _select_members(prefixes)
        groups = _build_groups(members)
        seed_components = connected_components(
            self._verified(self._likely_pairs(members, groups), members)
        )
        labelled = _merged(_init_singleton_components(members), seed_components)
        sample_size = 1
        is_final = False
        while not is_final:
            postings = _cross_component_postings(labelled, groups, self.percent)
            sample_size *= _WAVE_GROWTH
            is_final = not _sample_saves_work(postings, sample_size)
            targets = (
                postings
                if is_final
                else postings.where(
                    deterministic_uniform("part") * col("n_postings") < sample_size
                )
            )
            edges = self._verified(
                self._open_pairs(labelled, postings, targets), members
            )
            component_mapping = connected_components(
                edges.select("component_id", "other_component_id")
            )
            if not component_mapping.isEmpty():
                labelled = _merged(labelled, component_mapping)
        return _propagate_to_documents(prefixes, labelled, "component_id")

    def _likely_pairs(self, members: DataFrame, groups: DataFrame) -> DataFrame:
        """Pair each member with its group's leader, and each leader with the hubs of its first and last token.

        A token's hub is the group where its relative position is lowest. That group has the fewest rare shingles and
        tends to be the original document of a near-duplicate cluster.
        """
        postings = _build_postings(groups, self.percent)
        hub_rank = struct(
            col("posting.position") / col("posting.size"), "leader_id", "posting"
        )
        hubs = postings.groupBy("token").agg(
            F.min(hub_rank).alias("hub"), count("*").alias("n_groups")
        )
        hubs = materialize(hubs.where(col("n_groups") > 1), "hubs")
        hub_ids = (
            agg_func("hub.leader_id", "posting.position")
            for agg_func in (min_by, max_by)
        )
        between_groups = (
            postings.join(hubs, "token")
            .where(
                (col("leader_id") != col("hub.leader_id"))
                & _is_candidate_pair("posting", "hub.posting")
            )
            .groupBy(col("leader_id").alias("doc_id"))
            .agg(array_distinct(array(*hub_ids)).alias("hubs"))
            .select("doc_id", explode("hubs").alias("other_id"))
        )
        within_groups = members.join(
            groups.select("group_id", col("leader_id").alias("other_id")), "group_id"
        )
        return (
            within_groups.select("doc_id", "other_id")
            .where("doc_id != other_id")
            .union(between_groups)
        )

    def _open_pairs(
        self, members: DataFrame, postings: DataFrame, targets: DataFrame
    ) -> DataFrame:
        """Return cross-component member pairs whose groups pass the prefix, position and parity filters.

        Only postings outside a token's largest component probe `targets`, so pairs within that component are skipped.
        """
        others = targets.select(
            "token",
            struct("part", "posting", "is_outside", "odd", "even").alias("other"),
        )
        is_canonical = ~col("other.is_outside") | (
            col("part.component_id") < col("other.part.component_id")
        )
        part_mismatches = (
            col(left)[i].bitwiseAND(col(right)[i])
            for left, right in (("odd", "other.even"), ("even", "other.odd"))
            for i in range(shingles.PARITY_WORDS)
        )
        passes_parity_filter = self._few_enough(
            part_mismatches, col("posting.size") + col("other.posting.size")
        )
        part_pairs = (
            postings.where("is_outside")
            .join(others, "token")
            .where(
                is_canonical
                & _is_candidate_pair("posting", "other.posting")
                & passes_parity_filter
            )
            .select(
                least("part", "other.part").alias("part"),
                greatest("part", "other.part").alias("other_part"),
            )
            .distinct()
        )
        members = members.select(
            _group_component_key(),
            struct("doc_id", "n_shingles", "parities").alias("member"),
        )
        left, right = col("member"), col("other")
        member_mismatches = (
            left["parities"][i].bitwiseXOR(right["parities"][i])
            for i in range(shingles.PARITY_WORDS)
        )
        return (
            part_pairs.join(members, "part")
            .join(members.toDF("other_part", "other"), "other_part")
            .where(
                self._few_enough(
                    member_mismatches, left["n_shingles"] + right["n_shingles"]
                )
            )
            .select(
                least(left["doc_id"], right["doc_id"]).alias("doc_id"),
                greatest(left["doc_id"], right["doc_id"]).alias("other_id"),
                "part.component_id",
                col("other_part.component_id").alias("other_component_id"),
            )
        )

    def _few_enough(
        self, parity_mismatches: Iterable[Column], total_size: Column
    ) -> Column:
        """Check that the threshold is reachable. Each mismatched parity bit implies a shingle in only one set."""
        return sum(map(bit_count, parity_mismatches)) * (
            100 + self.percent
        ) <= total_size * (100 - self.percent)

    def _verified(self, pairs: DataFrame, members: DataFrame) -> DataFrame:
        # Join the hub side last. The rows then include a text, so Spark sees a skewed key's true size and can split it.
        other_texts = members.select(
            col("doc_id").alias("other_id"), col("text").alias("other_text")
        )
        texts = pairs.join(members.select("doc_id", "text"), "doc_id").join(
            other_texts, "other_id"
        )
        overlap = shingles.shingle_overlap(col("text"), col("other_text"), self.width)
        pair_overlaps = texts.select(*pairs.columns, overlap.alias("sizes")).select(
            *pairs.columns, "sizes.*"
        )
        return pair_overlaps.where(
            100 * col("n_common") >= self.percent * col("n_either")
        )


def _select_members(prefixes: DataFrame) -> DataFrame:
    """Select the lowest-id document for each word sequence that may have a match, and assign its `group_id`."""
    agg_exprs = [
        min_by(name, "doc_id").alias(name)
        for name in prefixes.columns
        if name != "digest"
    ]
    members = (
        prefixes.where(col("digest").isNotNull()).groupBy("digest").agg(*agg_exprs)
    )
    return materialize(
        members.withColumn("group_id", xxhash64("n_shingles", "prefix")), "members"
    )


def _build_groups(members: DataFrame) -> DataFrame:
    # On a `group_id` hash collision both prefixes are kept, which only produces extra candidates.
    groups = members.groupBy("group_id", "n_shingles", "n_private", "prefix").agg(
        F.min("doc_id").alias("leader_id")
    )
    return materialize(groups, "groups")


def _build_postings(groups: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index: one row per prefix `token`, with a `posting` of the set `size` and token `position`.

    `reach` is the maximum size of a matching set, assuming this token is the first one the two sets share.
    """
    size = col("n_shingles")
    position = col("n_private") + col("place")
    max_match_size = floor((size - position) * (100 + percent) / percent) - size
    posting = struct(
        size.alias("size"), position.alias("position"), max_match_size.alias("reach")
    )
    tokens = groups.select("*", posexplode("prefix").alias("place", "token"))
    return tokens.withColumn("posting", posting).drop("prefix", "place")


def _is_candidate_pair(posting: str, other: str) -> Column:
    """Check whether two postings pass the size and position filters."""
    return (col(posting)["size"] <= col(other)["reach"]) & (
        col(other)["size"] <= col(posting)["reach"]
    )


def _group_component_key() -> Column:
    """Return the `part` key, which identifies the members of one group within one component."""
    return struct("group_id", "component_id").alias("part")


def _cross_component_postings(
    members: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Return per-`part` postings for tokens in multiple components, pruned by each token's min size and max reach.

    `odd` and `even` are bitmasks of the parities on which all members of the part agree.
    """
    words = [col("parities")[i] for i in range(shingles.PARITY_WORDS)]
    odd = array(*map(bit_and, words))
    even = array(*(bitwise_not(bit_or(word)) for word in words))
    parts = materialize(
        members.groupBy("group_id", _group_component_key()).agg(
            odd.alias("odd"), even.alias("even")
        ),
        "parts",
    )
    postings = _build_postings(
        groups.join(parts.select("group_id", "part"), "group_id"), percent
    )
    bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    shared_tokens = (
        postings.select("token", "part.component_id", "posting.*")
        .groupBy("token", "component_id")
        .agg(count("*").alias("count"), *bounds)
        .groupBy("token")
        .agg(
            max_by("component_id", "count"), F.sum("count"), count("*"), struct(*bounds)
        )
        .toDF("token", "largest", "n_postings", "n_components", "best")
        .where(col("n_components") > 1)
    )
    is_outside = (col("part.component_id") != col("largest")).alias("is_outside")
    postings = postings.join(materialize(shared_tokens, "tokens"), "token").where(
        _is_candidate_pair("posting", "best")
    )
    postings = postings.join(parts.drop("group_id"), "part")
    return materialize(
        postings.select(
            "token", "part", "posting", "n_postings", is_outside, "odd", "even"
        ),
        "postings",
    )


def _sample_saves_work(postings: DataFrame, sample_size: int) -> bool:
    """Check whether probing all candidates costs several times more than a round with `sample_size` per posting."""

    def estimate_cost(n_probes: Column) -> Column:
        return F.sum(when(col("is_outside"), n_probes).otherwise(1))

    return bool(
        postings.agg(
            estimate_cost(col("n_postings"))
            > 4 * estimate_cost(least("n_postings", lit(sample_size)))
        ).first()[0]
    )


def _init_singleton_components(members: DataFrame) -> DataFrame:
    return members.drop("prefix", "text").withColumn("component_id", col("doc_id"))


def _merged(labelled: DataFrame, component_mapping: DataFrame) -> DataFrame:
    """Update each member's `component_id` using the mapping returned by `connected_components`."""
    relabelled = labelled.join(
        component_mapping.toDF("component_id", "merged_id"), "component_id", "left"
    )
    relabelled = relabelled.withColumn(
        "component_id", coalesce("merged_id", "component_id")
    )
    return materialize(relabelled.drop("merged_id"), "labels")


def _propagate_to_documents(
    prefixes: DataFrame, members: DataFrame, name: str
) -> DataFrame:
    """Copy the id column `name` from members to the documents they represent, defaulting to the document's own id."""
    singletons = prefixes.where(col("digest").isNull()).withColumn(name, col("doc_id"))
    represented = prefixes.join(members.select("digest", name), "digest")
    return singletons.select("doc_id", "n_shingles", name).union(
        represented.select("doc_id", "n_shingles", name)
    )
