"""Blocking and candidate pair generation for client record linkage.

Each value is first mapped to its typo key: the most frequent spelling within edit distance 1.
Records are then blocked on every combination of three or more of their five fields. This tolerates
typos and up to two other differences, such as a missing name and a change of city.

Records are also blocked on client id. Small blocks are collected into arrays and exploded into
pairs. Large blocks are self-joined in chunks to distribute their pairs across tasks.

Two spellings at edit distance 1 can still have different keys. Each record therefore also probes
with the keys of such neighbours, which finds those pairs without scanning large blocks.
"""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from advancebook.operators.components import build_edges_by_shared_keys
from advancebook.operators.grouping import union_all
from advancebook.operators.joins import spread_join
from advancebook.operators.ranking import top_n_per_group
from advancebook.operators.typos import find_one_edit_pairs
from advancebook.schemas import CLIENT_TEXTS
from advancebook.session import get_shuffle_partitions
from advancebook.sources.scratch import materialize

NAME_FIELDS = ("first_name", "middle_name", "paternal", "maternal")
MIN_SHARED_FIELDS = 3
# Blocks above this size are compared in chunks of about PIECE_RECORDS instead of being collected.
MAX_SMALL_BLOCK_RECORDS = 12
PIECE_RECORDS = 256

# Sets of fields are encoded as bitmasks. Client id blocks use the empty mask.
FIELD_BITS = {field: 1 << index for index, field in enumerate(CLIENT_TEXTS)}
ID_BLOCK_MASK = 0


def full_name() -> Column:
    """Concatenate a record's name fields, separated by ``|``."""
    return concat_ws("|", *NAME_FIELDS)


def has_field(fields: str, field: str) -> Column:
    """Check whether the bit for ``field`` is set in the bitmask column named by ``fields``."""
    return col(fields).bitwiseAND(FIELD_BITS[field]) != 0


def generate_training_pairs(
    records: DataFrame, keyed_records: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return distinct record id pairs (``a_id``, ``b_id``) for model training.

    Includes every pair in the small blocks, and one pair per record in larger groups with the same
    client id or matching fields. An id shared by many records thus has linear rather than
    quadratic weight.
    """
    exact_keys = records.select(
        "record_id", "client_id", xxhash64("name", "city").alias("texts")
    )
    pair_dfs = [
        _generate_small_block_pairs(blocks),
        build_edges_by_shared_keys(keyed_records, "record_id", list(CLIENT_TEXTS)),
        build_edges_by_shared_keys(exact_keys, "record_id", ["texts"]),
        build_edges_by_shared_keys(exact_keys, "record_id", ["client_id"]),
    ]
    return (
        union_all(df.toDF("one", "other") for df in pair_dfs)
        .filter(col("one") != col("other"))
        .select(
            least("one", "other").alias("a_id"), greatest("one", "other").alias("b_id")
        )
        .distinct()
    )


def find_typo_neighbours(records: DataFrame) -> DataFrame:
    """Pair each ``value`` with every ``other`` value of the same ``field`` at edit distance 1.

    The ``usual`` and ``other_usual`` columns hold their respective typo keys.
    """
    values = records.unpivot([], list(CLIENT_TEXTS), "field", "value")
    value_counts = values.filter(col("value") != "").groupBy("field", "value").count()
    vocabulary = value_counts.select("count", "value", "field")
    typo_pairs = materialize(find_one_edit_pairs(vocabulary, "value", within=["field"]))
    neighbours = typo_pairs.union(typo_pairs.select("b", "a"))
    canonical_values = neighbours.groupBy("a").agg(
        F.max(greatest("a", "b"))["value"].alias("usual")
    )
    return materialize(
        neighbours.join(canonical_values.toDF("b", "other_usual"), "b")
        .join(canonical_values, "a")
        .select(
            "a.field", "a.value", "usual", col("b.value").alias("other"), "other_usual"
        )
    )


def build_typo_keys(records: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return ``record_id``, ``client_id`` and each field replaced by the hash of its typo key.

    ``ambiguous`` is a bitmask of the fields whose value has a neighbour with a different key.
    """
    values = records.unpivot(
        ["record_id", "client_id"], list(CLIENT_TEXTS), "field", "value"
    )
    corrections = materialize(
        neighbours.groupBy("field", "value", "usual").agg(
            F.max(col("usual") != col("other_usual")).alias("is_ambiguous")
        )
    )
    key_hash = xxhash64("field", coalesce("usual", "value"))
    key_columns = [
        F.max(when(col("field") == name, key_hash)).alias(name) for name in CLIENT_TEXTS
    ]
    ambiguous_mask = _field_bitmask(
        lambda name: (col("field") == name) & col("is_ambiguous")
    )
    return materialize(
        spread_join(values, corrections, ["field", "value"], "left")
        .groupBy("record_id", "client_id")
        .agg(*key_columns, bit_or(ambiguous_mask).alias("ambiguous"))
    )


def build_blocks(keyed_records: DataFrame) -> DataFrame:
    """Return each multi-record ``block`` with its record ``ids`` (null for large blocks)."""
    members = _explode_blocking_keys(keyed_records).select("record_id", "block")
    ids = collect_list("record_id").over(Window.partitionBy("block"))
    # Take one record over the limit to detect a large block without collecting all its members.
    return materialize(
        top_n_per_group(members, ["block"], ["record_id"], MAX_SMALL_BLOCK_RECORDS + 1)
        .select("block", "rank", ids.alias("ids"))
        .filter(col("rank") == 2)
        .select(
            "block",
            when(F.size("ids") <= MAX_SMALL_BLOCK_RECORDS, col("ids")).alias("ids"),
        )
    )


def get_large_block_members(
    enriched_records: DataFrame, blocks: DataFrame, member_filter: Column
) -> DataFrame:
    """Return one row per ``record`` and large ``block``, with ``keys`` and the ``fields`` mask.

    ``enriched_records`` is the output of ``build_typo_keys`` with a ``record`` struct added. Only
    rows that satisfy ``member_filter`` are kept.
    """
    members = (
        _explode_blocking_keys(enriched_records)
        .filter(member_filter)
        .select("record_id", "block", "fields")
    )
    large_blocks = materialize(blocks.filter(col("ids").isNull()).select("block"))
    records = enriched_records.select(
        "record_id", struct(*CLIENT_TEXTS).alias("keys"), "record"
    )
    return materialize(
        spread_join(members, large_blocks, "block").join(records, "record_id")
    )


def find_typo_pairs(
    enriched_records: DataFrame,
    member_filter: Column,
    key_variants: DataFrame,
    variant_filter: Column,
) -> DataFrame:
    """Find pairs (``a_id``, ``b_id``) that share enough keys and have a typo in another field.

    ``key_variants`` holds rows of ``enriched_records`` with the key for ``field`` replaced by a
    neighbour's key. These are joined to the records on the four- and five-field blocks that include
    that field. ``member_filter`` and ``variant_filter`` select the blocks that the original records
    and the variants, respectively, participate in.
    """
    has_extra_fields = bit_count("fields") > MIN_SHARED_FIELDS
    variant_mask = _field_bitmask(lambda name: col("field") == name)

    def build_join_side(
        df: DataFrame, field_mask: Column, predicate: Column, id_alias: str
    ) -> DataFrame:
        members = _explode_blocking_keys(df).filter(
            has_extra_fields & (col("fields").bitwiseAND(field_mask) != 0)
        )
        return members.filter(predicate).select(
            "block", col("record_id").alias(id_alias)
        )

    block_index = build_join_side(
        enriched_records, col("ambiguous"), member_filter, "a_id"
    )
    probes = materialize(
        build_join_side(key_variants, variant_mask, variant_filter, "b_id")
    )
    return spread_join(block_index, probes, "block").select("a_id", "b_id")


def alike_pairs(members: DataFrame) -> DataFrame:
    """Return record pairs (``a``, ``b``) in large blocks that share enough typo keys.

    ``members`` is the output of ``get_large_block_members``. Each pair is emitted once: from its
    client id block if the ids match, otherwise from the block on all of its matching fields.
    """
    agreement_mask = _field_bitmask(
        lambda name: col("a_keys")[name] == col("b_keys")[name]
    )
    canonical_mask = when(
        col("a.client_id") == col("b.client_id"), ID_BLOCK_MASK
    ).otherwise(agreement_mask)
    is_candidate = bit_count(agreement_mask) >= MIN_SHARED_FIELDS
    return _generate_pairs_in_chunks(
        members, is_candidate & (canonical_mask == col("fields"))
    )


def find_cross_entity_pairs(members: DataFrame, entities: DataFrame) -> DataFrame:
    """Return record pairs (``a``, ``b``) in large blocks that belong to different entities.

    ``members`` holds rows from ``get_large_block_members``.
    """
    labelled_members = members.join(
        entities.toDF("record_id", "entity"), "record_id", "left"
    )
    keyed_members = labelled_members.withColumn("keys", coalesce("entity", "record_id"))
    return _generate_pairs_in_chunks(keyed_members, col("a_keys") != col("b_keys"))


def _generate_pairs_in_chunks(members: DataFrame, pair_filter: Column) -> DataFrame:
    chunk_counts = members.groupBy("block").agg(
        ceil(count("*") / PIECE_RECORDS).alias("pieces")
    )
    members_with_counts = spread_join(members, materialize(chunk_counts), "block")
    join_keys = ["block", "fields", "a_piece", "b_piece"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return members_with_counts.select(
            "block",
            "fields",
            pmod("record_id", "pieces").alias(f"{side}_piece"),
            explode(sequence(lit(0), col("pieces") - 1)).alias(f"{other_side}_piece"),
            col("keys").alias(f"{side}_keys"),
            col("record").alias(side),
        ).repartition(get_shuffle_partitions(members.sparkSession), *join_keys)

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), join_keys
    )
    return pairs.filter(pair_filter & (col("a") < col("b"))).select("a", "b")


def _field_bitmask(predicate: Callable[[str], Column]) -> Column:
    return sum(
        when(predicate(field), bit).otherwise(0) for field, bit in FIELD_BITS.items()
    )


def _explode_blocking_keys(keyed_records: DataFrame) -> DataFrame:
    def build_blocking_key(fields: int, *values: Column | str) -> Column:
        return struct(xxhash64(*values).alias("block"), lit(fields).alias("fields"))

    subset_sizes = range(MIN_SHARED_FIELDS, len(CLIENT_TEXTS) + 1)
    field_subsets = (
        names for size in subset_sizes for names in combinations(CLIENT_TEXTS, size)
    )
    field_keys = (
        build_blocking_key(sum(map(FIELD_BITS.get, names)), *names)
        for names in field_subsets
    )
    id_key = build_blocking_key(ID_BLOCK_MASK, coalesce("client_id", "record_id"))
    return keyed_records.select("*", inline(array(id_key, *field_keys)))


def _generate_small_block_pairs(blocks: DataFrame) -> DataFrame:
    pairs = blocks.select("ids", explode("ids").alias("one")).select(
        "one", explode("ids")
    )
    return pairs.filter(col("one") < col("col"))
