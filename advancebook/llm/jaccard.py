"""An exact Jaccard similarity join on word shingles, using vertical partitioning.

Shingles are ranked globally, rarest first, and the ranks are split into fragments with equal
numbers of postings. The overlap of two documents is counted per fragment and then summed.
See Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017).

Three lossless steps prune the candidate pairs. Documents with identical sets are deduplicated
before the join. Shingles unique to one document only count towards its size. Finally, two similar
sets must share a shingle early in the ranking, while both have enough shingles remaining to reach
the threshold (the prefix and positional filters).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from advancebook.llm.corpus import row_key, with_lookup, anti_join_keys
from advancebook.llm.shingles import (
    HotShingles,
    summarize_shingle_sets,
    rank_shared_shingles,
)
from advancebook.operators.components import connected_components
from advancebook.operators.joins import spread_join
from advancebook.operators.ranking import first_per_group
from advancebook.sources.scratch import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed for the similarity join; build it with ``of``.

    Attributes:
        members: Each document's ``doc_id``, ``n_shingles`` and ``representative``, the smallest id
            with the same non-empty shingle set.
        surplus: The ``key`` of every row with a duplicate id, and an ``is_chosen`` flag.
        segments: The shared shingles of each representative, split by fragment.
        probes: Prefix postings: the ranks at which a representative may first match a similar one.
    """

    percent: int
    members: DataFrame
    surplus: DataFrame
    segments: DataFrame
    probes: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        shingle_words: int = 5,
        percent: int = 75,
        num_fragments: int = 8,
    ) -> "JaccardJoin":
        """Prepare a join that links documents with a Jaccard similarity of at least ``percent``.

        Only the integer ``doc_id`` and ``text`` are read. A text that is null or has no words has
        an empty set and is never linked. Rows with the same id are treated as one document; if
        their texts differ, the one with the smallest hash is used. Rows with a null id cannot be
        referenced in a link and are excluded.
        """
        if not 0 < percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")
        texts = _cast_doc_id(documents).select("doc_id", "text").dropna(subset="doc_id")
        summaries = materialize(summarize_shingle_sets(texts, shingle_words)).select(
            "key.doc_id", "*"
        )
        members = materialize(_assign_representatives(summaries))
        distinct_sets = members.filter(col("doc_id") == col("representative"))

        redundant_keys = summaries.select("key").join(
            distinct_sets.select("key"), "key", "left_anti"
        )
        ranks = rank_shared_shingles(
            anti_join_keys(
                texts.withColumn("key", row_key("text")), "key", redundant_keys
            ),
            shingle_words,
            distinct_sets.agg(F.sum("n_shingles")).first()[0] or 0,
            HotShingles.among(distinct_sets),
        )
        candidate_docs = materialize(
            ranks.groupBy("doc_id")
            .agg(sort_array(collect_set("rank")).alias("ranks"))
            .join(
                distinct_sets.select("doc_id", col("n_shingles").alias("size")),
                "doc_id",
            )
            .filter(100 * size("ranks").cast("long") >= percent * col("size"))
        )
        return cls(
            percent,
            members.select("doc_id", "n_shingles", "representative"),
            _find_duplicate_keys(summaries),
            _split_into_segments(candidate_docs, num_fragments),
            materialize(_build_prefix_postings(candidate_docs, percent)),
        )

    def links(self) -> DataFrame:
        """Return all linked representative pairs (``doc_id < partner_id``) with ``similarity``.

        A group of n near-duplicates has up to n * n / 2 pairs; ``components`` needs far fewer.
        """
        pairs = _find_candidate_pairs(self.probes, self.probes).filter(
            col("doc_id") < col("partner_id")
        )
        return self._linked(pairs.select("doc_id", "partner_id").distinct())

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the number of other documents it links to.

        Documents with identical sets are counted without enumerating their pairs; otherwise the
        cost is the same as for ``links``.
        """
        group_sizes = materialize(self.members.groupBy("representative").count())
        endpoints = array("doc_id", "partner_id")
        directed_edges = self.links().select(
            explode(array(endpoints, reverse(endpoints))).alias("ends")
        )
        partners = materialize(
            directed_edges.select(
                col("ends")[0].alias("own"), col("ends")[1].alias("representative")
            )
        )
        totals = (
            group_sizes.union(
                spread_join(partners, group_sizes, "representative").select(
                    "own", "count"
                )
            )
            .groupBy("representative")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        return spread_join(self.members, totals, "representative").select(
            "doc_id", "n_links"
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's smallest id.

        Each document is first compared only with the anchor of each of its probes, which connects
        a group of near-duplicates in linear time. Candidate pairs that are still in different
        components are then compared, so no link that would change the result is missed.
        """
        anchor_pairs = materialize(
            self.probes.filter(col("anchor_id") != col("doc_id"))
            .select("doc_id", col("anchor_id").alias("partner_id"))
            .distinct()
        )
        components = connected_components(self._linked(anchor_pairs).drop("similarity"))
        remaining_pairs = materialize(
            self._pairs_across(components).subtract(anchor_pairs)
        )
        if not remaining_pairs.isEmpty():
            links = self._linked(remaining_pairs).drop("similarity")
            components = connected_components(components.union(links))
        labels = components.withColumnRenamed("node", "representative")
        return self.members.join(labels, "representative", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("component", "representative").alias("component_id"),
        )

    def _linked(self, pairs: DataFrame) -> DataFrame:
        """Filter distinct ``pairs`` by the similarity threshold, summing per-fragment overlaps."""
        left_segments = spread_join(pairs, self.segments, "doc_id")
        segment_pairs = spread_join(
            left_segments,
            _rename_partner_columns(self.segments, "fragment"),
            ["partner_id", "fragment"],
        )
        partial_overlap = size(array_intersect("ranks", "partner_ranks"))
        overlaps = segment_pairs.groupBy(
            "doc_id", "partner_id", "size", "partner_size"
        ).agg(F.sum(partial_overlap).alias("overlap"))
        union_size = col("size") + col("partner_size") - col("overlap")
        return overlaps.filter(
            100 * col("overlap") >= self.percent * union_size
        ).select(
            "doc_id", "partner_id", (col("overlap") / union_size).alias("similarity")
        )

    def _pairs_across(self, components: DataFrame) -> DataFrame:
        """Return the candidate pairs whose documents are in different components.

        At least one side of such a pair is outside the largest component at the shared rank, so
        the members of that component are never paired with each other.
        """
        labelled_probes = self.probes.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).withColumn("component", coalesce("component", "doc_id"))
        multi_component_ranks = materialize(
            labelled_probes.groupBy("rank", "component")
            .count()
            .groupBy("rank")
            .agg(
                F.max(struct("count", "component"))["component"].alias("largest"),
                count("*").alias("components"),
            )
            .filter(col("components") > 1)
        )
        probes = materialize(labelled_probes.join(multi_component_ranks, "rank"))
        minority_probes = probes.filter(col("component") != col("largest"))
        is_cross_component = (col("partner_component") == col("largest")) | (
            col("partner_component") < col("component")
        )
        return (
            _find_candidate_pairs(minority_probes, probes)
            .filter(is_cross_component)
            .select("doc_id", "partner_id")
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep one row for the smallest document id in each component, preserving all columns.

    Rows with a null id or no words are never linked, so they are retained.
    """
    join = JaccardJoin.of(documents, shingle_words, percent)
    near_duplicate_ids = (
        join.components().filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    wrapped = _cast_doc_id(documents.select(struct("*").alias("row"), "doc_id", "text"))
    retained_docs = anti_join_keys(wrapped, "doc_id", near_duplicate_ids)
    flagged = with_lookup(retained_docs, "surplus", row_key("text"), join.surplus)
    deduplicated = first_per_group(
        flagged.filter("surplus.is_chosen"), ["doc_id"], [to_json("row")]
    )
    return flagged.filter(col("surplus").isNull()).union(deduplicated).select("row.*")


def _cast_doc_id(documents: DataFrame) -> DataFrame:
    return documents.withColumn("doc_id", col("doc_id").cast("long"))


def _assign_representatives(summaries: DataFrame) -> DataFrame:
    """Deduplicate rows by id and add the ``representative`` of each row's shingle set."""
    deduplicated = first_per_group(summaries, ["doc_id"], ["key.content"])
    duplicate_sets = materialize(
        deduplicated.filter(col("n_shingles") > 0)
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("smallest"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    representative = coalesce("smallest", "doc_id").alias("representative")
    return deduplicated.join(duplicate_sets, "set_id", "left").select(
        "doc_id", "key", "n_shingles", "shingles", representative
    )


def _find_duplicate_keys(summaries: DataFrame) -> DataFrame:
    duplicate_ids = (
        summaries.groupBy("doc_id")
        .agg(F.min("key.content").alias("chosen"), count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    keys = spread_join(
        summaries.select("doc_id", "key").distinct(),
        duplicate_ids,
        "doc_id",
        keys_like=summaries,
    )
    return keys.select("key", (col("key.content") == col("chosen")).alias("is_chosen"))


def _split_into_segments(candidate_docs: DataFrame, num_fragments: int) -> DataFrame:
    """Split each document's ranks at pivots that balance the postings across fragments."""
    probabilities = [i / num_fragments for i in range(num_fragments)]
    ranks = candidate_docs.select(explode("ranks").alias("rank"))
    pivots = [
        int(pivot)
        for pivot in ranks.approxQuantile("rank", probabilities, 0.1 / num_fragments)
    ]
    bounds = [0, *pivots[1:], 2**63]

    def extract_segment(low: int, high: int) -> Column:
        return F.filter("ranks", lambda rank: rank.between(low, high - 1))

    segments = posexplode(array(*map(extract_segment, bounds, bounds[1:]))).alias(
        "fragment", "ranks"
    )
    return candidate_docs.select("doc_id", "size", segments).filter(size("ranks") > 0)


def _build_prefix_postings(candidate_docs: DataFrame, percent: int) -> DataFrame:
    """Return ``rank``, ``doc_id``, ``size`` and ``reach`` for each rank in a document's prefix.

    If two sets first match at this rank, their overlap is at most the number of remaining ranks.
    ``reach`` is the largest partner size for which that overlap meets the threshold. The anchor of
    a rank is the document with the largest fraction of its set remaining; ``anchor_id`` is set only
    if the posting and the anchor pass the positional filter.
    """
    min_overlap = ceil(col("size") * percent / 100).cast("int")
    prefixes = candidate_docs.withColumn("shared", size("ranks")).select(
        "doc_id",
        "size",
        "shared",
        posexplode(F.slice("ranks", 1, col("shared") - min_overlap + 1)).alias(
            "place", "rank"
        ),
    )
    max_overlap = (col("shared") - col("place")).cast("long")
    max_partner_size = floor(max_overlap * (100 + percent) / percent) - col("size")
    probes = prefixes.select("rank", "doc_id", "size", max_partner_size.alias("reach"))
    anchor_sort_key = struct(col("size") / col("reach"), "doc_id", "size", "reach")
    shared_ranks = (
        probes.groupBy("rank")
        .agg(
            F.min(anchor_sort_key).alias("anchor"),
            F.min("size").alias("least_size"),
            count("*").alias("documents"),
        )
        .filter(col("documents") > 1)
    )
    may_match_anchor = _passes_positional_filter(
        col("anchor.size"), col("anchor.reach")
    )
    return (
        spread_join(probes, shared_ranks, "rank")
        .filter(col("reach") >= col("least_size"))
        .select(
            *probes.columns,
            when(may_match_anchor, col("anchor.doc_id")).alias("anchor_id"),
        )
    )


def _find_candidate_pairs(probes: DataFrame, partners: DataFrame) -> DataFrame:
    """Join probes on rank and keep the pairs that pass the positional filter."""
    pairs = spread_join(_rename_partner_columns(partners, "rank"), probes, "rank")
    return pairs.filter(
        _passes_positional_filter(col("partner_size"), col("partner_reach"))
    )


def _passes_positional_filter(partner_size: Column, partner_reach: Column) -> Column:
    return (partner_size <= col("reach")) & (col("size") <= partner_reach)


def _rename_partner_columns(df: DataFrame, join_key: str) -> DataFrame:
    renames = {
        name: f"partner_{name.removeprefix('doc_')}"
        for name in df.columns
        if name != join_key
    }
    return df.withColumnsRenamed(renames)
