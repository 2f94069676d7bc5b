"""Probabilistic record linkage to identify client rows that refer to the same person.

The model is unsupervised and follows Fellegi and Sunter, "A Theory for Record Linkage" (1969).
Rates of mistyped, missing and changed fields (m-probabilities) are estimated from rows that share a
client id. Value frequencies give the probability that different people agree by chance
(u-probabilities). The prior odds of a match across ids are then fitted by expectation-maximization.
"""

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    exp,
    explode,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    log,
    posexplode,
    regexp_replace,
    struct,
    trim,
    when,
    xxhash64,
)

from advancebook.functions.columns import evaluate_once
from advancebook.functions.text import normalize
from advancebook.identity.candidates import (
    NAME_FIELDS,
    ID_BLOCK_MASK,
    alike_pairs,
    full_name,
    build_blocks,
    has_field,
    get_large_block_members,
    find_typo_pairs,
    generate_training_pairs,
    build_typo_keys,
    find_typo_neighbours,
    find_cross_entity_pairs,
)
from advancebook.operators.components import connected_components
from advancebook.operators.joins import find_hot_keys, spread_join
from advancebook.schemas import CLIENT_TEXTS
from advancebook.sources.scratch import materialize

OUTCOMES = ("equal", "typo", "missing", "changed")
# Prior odds that two rows with the same client id refer to the same person.
SAME_ID_ODDS = 1000
# Maximum plausible ids per person. Further ids with the same name are attributed to other people.
PLAUSIBLE_IDS = 4
# Number of possible edits per character: substitutions, insertions and deletion.
TYPOS_PER_CHARACTER = 52
# Bin width, in natural log units, of the match weight histogram used to estimate the prior.
EVIDENCE_STEP = 0.1
PRIOR_ITERATIONS = 100
# Added to the match weight upper bound so that rounding cannot push it below the actual weight.
ROUNDING_MARGIN = 1e-9

_FREQUENCY_FIELDS = ("name", *CLIENT_TEXTS)


def link_client_records(
    rows: DataFrame, min_probability: float = 0.01, match_threshold: float = 0.5
) -> DataFrame:
    """Return links between distinct client records, each with its match ``probability``.

    A record consists of a client id, a name (four parts joined by ``|``) and a city, all
    normalized. Pairs are returned if they share a client id or the typo keys of three fields and
    score at least ``min_probability``. ``differences`` lists the fields that differ. ``entity_a``
    and ``entity_b`` are the resolved entity ids: the connected components of the links that score
    at least ``match_threshold``.

    For client ids with many records, pairs that share only the id are omitted if other links
    already place them in the same entity. These pairs do not affect the clustering, and a heavily
    shared id would produce a very large number of them.
    """
    scored_links, entities = _linked(
        _get_distinct_records(rows),
        min(min_probability, match_threshold),
        match_threshold,
    )
    links = scored_links.filter(col("probability") >= min_probability)
    hot_keys = find_hot_keys(links, "record_a", "record_b")
    for side in "ab":
        record_col = f"record_{side}"
        entity_col = f"entity_{side}"
        links = spread_join(
            links,
            entities.toDF(record_col, entity_col),
            record_col,
            "left",
            hot=hot_keys,
        )
        links = links.withColumn(entity_col, coalesce(entity_col, record_col)).drop(
            record_col
        )
    return links.drop("evidence")


def _linked(
    records: DataFrame, min_probability: float, match_threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return links scoring at least ``min_probability``, and the components of the accepted links.

    A record is pruned from a large block only if an upper bound shows that none of its pairs there
    can reach ``min_probability``. Typo pairs with different keys are found separately, so the bound
    does not need to cover them.
    """
    num_persons, num_duplicated = records.agg(
        greatest(count_distinct("person"), lit(1)), count_if(col("count") > 1)
    ).first()
    neighbours = find_typo_neighbours(records)
    frequencies = _count_value_frequencies(records)
    enriched_records = materialize(
        _with_value_frequencies(
            records, frequencies, build_typo_keys(records, neighbours)
        )
    )
    blocks = build_blocks(enriched_records)
    training_pairs = materialize(
        generate_training_pairs(records, enriched_records, blocks)
    )

    client_id_pairs = _join_pair_values(
        training_pairs, enriched_records.select("record_id", "client_id")
    )
    same_id_pairs = materialize(
        client_id_pairs.filter(col("a") == col("b")).select(training_pairs.columns)
    )
    rates = _estimate_outcome_rates(
        _compare_pairs(same_id_pairs, enriched_records), num_duplicated
    )
    match_weight = _log_likelihood_ratio(rates, num_persons).alias("evidence")
    weighted_pairs = materialize(
        _compare_pairs(training_pairs, enriched_records).select(
            "a_id", "b_id", "same_id", match_weight
        )
    )
    cross_id_odds = _estimate_prior_odds(weighted_pairs, num_persons)
    blank_counts = _count_persons_with_blanks(records)

    def compute_posterior(weight: Column, same_id: Column) -> Column:
        return 1 / (
            1 + exp(-weight) / when(same_id, SAME_ID_ODDS).otherwise(cross_id_odds)
        )

    def can_reach_threshold(
        min_typo_ratio: Column | None = None, typo_field: Column | None = None
    ) -> Column:
        max_weight = _max_log_likelihood_ratio(
            rates, num_persons, blank_counts, min_typo_ratio, typo_field
        )
        return compute_posterior(max_weight, lit(False)) >= min_probability

    def score_pairs(pairs: DataFrame) -> DataFrame:
        links = pairs.select(
            *_link_columns(), evaluate_once(match_weight).alias("evidence")
        )
        return materialize(
            links.withColumn("probability", posterior)
            .filter(posterior >= min_probability)
            .distinct()
        )

    def get_accepted_edges(links: DataFrame) -> DataFrame:
        return links.filter(col("probability") >= match_threshold).select(
            "record_a", "record_b"
        )

    posterior = compute_posterior(col("evidence"), col("same_id"))
    is_id_block = col("fields") == ID_BLOCK_MASK
    block_members = get_large_block_members(
        enriched_records, blocks, is_id_block | can_reach_threshold()
    )
    key_variants = _expand_key_variants(
        enriched_records,
        _find_neighbour_keys(neighbours, frequencies, rates, num_persons),
    )
    typo_pairs = find_typo_pairs(
        enriched_records,
        can_reach_threshold(lit(0.0)),
        key_variants,
        can_reach_threshold(col("chance"), col("field")),
    )
    candidates = materialize(
        weighted_pairs.filter(posterior >= min_probability)
        .select(typo_pairs.columns)
        .union(typo_pairs)
    )
    pairs = (
        _compare_pairs(candidates, enriched_records)
        .select("a", "b")
        .union(alike_pairs(block_members))
    )
    scored_links = score_pairs(_with_outcomes(pairs))
    entities = connected_components(get_accepted_edges(scored_links))
    if block_members.filter(is_id_block).isEmpty():
        return scored_links, entities
    cross_entity_links = score_pairs(
        _with_outcomes(
            find_cross_entity_pairs(block_members.filter(is_id_block), entities)
        )
    )
    entities = connected_components(
        entities.union(get_accepted_edges(cross_entity_links))
    )
    return materialize(scored_links.union(cross_entity_links).distinct()), entities


def _link_columns() -> list[Column]:
    """Return the output columns for a compared pair."""
    record_columns = [
        col(side)[column].alias(f"{column}_{side}")
        for side in "ab"
        for column in ("client_id", "name", "city")
    ]
    differences = [
        when(col(field) != "equal", concat(lit(f"{field} "), field))
        for field in CLIENT_TEXTS
    ]
    id_columns = [col(side)["record_id"].alias(f"record_{side}") for side in "ab"]
    return [
        *id_columns,
        *record_columns,
        col("same_id"),
        concat_ws(", ", *differences).alias("differences"),
    ]


def _get_distinct_records(rows: DataFrame) -> DataFrame:
    """Normalize and deduplicate client rows, keeping each record's row ``count``.

    Each client id is treated as one ``person``.
    """
    normalized_columns = [
        trim(regexp_replace(normalize(field), r"[^\p{L}\p{N}]+", " ")).alias(field)
        for field in CLIENT_TEXTS
    ]
    record_id = xxhash64("client_id", *CLIENT_TEXTS)
    derived_columns = {
        "record_id": record_id,
        "person": coalesce("client_id", record_id),
        "name": full_name(),
    }
    return materialize(
        rows.groupBy("client_id", *normalized_columns)
        .count()
        .withColumns(derived_columns)
    )


def _value_hash(field: str, value: Column | str) -> Column:
    return xxhash64(lit(field), value)


def _count_value_frequencies(records: DataFrame) -> DataFrame:
    """Count distinct ``persons`` per hashed ``value`` of each field and of the full name."""
    value_hash = explode(
        array(*(_value_hash(field, field) for field in _FREQUENCY_FIELDS))
    ).alias("value")
    person_count = count_distinct("person").alias("persons")
    return materialize(
        records.select("person", value_hash).groupBy("value").agg(person_count)
    )


def _with_value_frequencies(
    records: DataFrame, frequencies: DataFrame, keyed_records: DataFrame
) -> DataFrame:
    """Add a ``record`` struct to ``keyed_records``, with per-value person counts in ``bearers``."""
    hashes = array(*(_value_hash(field, field) for field in _FREQUENCY_FIELDS))
    values = records.select("record_id", posexplode(hashes).alias("place", "value"))
    frequency_columns = [
        F.max(when(col("place") == index, col("persons"))).cast("double").alias(field)
        for index, field in enumerate(_FREQUENCY_FIELDS)
    ]
    return (
        spread_join(values, frequencies, "value")
        .groupBy("record_id")
        .agg(struct(*frequency_columns).alias("bearers"))
        .join(records, "record_id")
        .select(
            "record_id", struct("client_id", *_FREQUENCY_FIELDS, "record_id", "bearers")
        )
        .toDF("record_id", "record")
        .join(keyed_records, "record_id")
    )


def _find_neighbour_keys(
    neighbours: DataFrame,
    frequencies: DataFrame,
    rates: dict[str, dict[str, float]],
    num_persons: int,
) -> DataFrame:
    """Return the alternative typo keys for each ``field`` and hashed ``value``.

    Each ``near_key`` differs from the value's own key and belongs to a value at edit distance 1
    that is at least as frequent. ``chance`` is the minimum non-match likelihood ratio for that key.
    """
    typo_rate = coalesce(
        *(when(col("field") == name, rates[name]["typo"]) for name in rates)
    )
    nonmatch_ratio = _typo_nonmatch_ratio(
        col("commoner"), col("rarer"), col("length"), typo_rate, num_persons
    )
    return materialize(
        neighbours.filter(col("usual") != col("other_usual"))
        .select(
            "field",
            *(xxhash64("field", name).alias(name) for name in ("value", "other")),
            xxhash64("field", "other_usual").alias("near_key"),
            least(F.length("value"), F.length("other")).alias("length"),
        )
        .join(frequencies.toDF("value", "rarer"), "value")
        .join(frequencies.toDF("other", "commoner"), "other")
        .filter(col("rarer") <= col("commoner"))
        .groupBy("field", "value", "near_key")
        .agg(F.min(nonmatch_ratio).alias("chance"))
    )


def _expand_key_variants(
    enriched_records: DataFrame, neighbour_keys: DataFrame
) -> DataFrame:
    """Emit one row per record and neighbour key, substituting that key into its ``field``."""
    hashes = [
        when(has_field("ambiguous", field), _value_hash(field, col("record")[field]))
        for field in CLIENT_TEXTS
    ]
    values = enriched_records.select(
        "record_id",
        "client_id",
        *CLIENT_TEXTS,
        "ambiguous",
        struct("record.bearers").alias("record"),
        explode(array(*hashes)).alias("value"),
    )
    key_columns = {
        field: when(col("field") == field, col("near_key")).otherwise(col(field))
        for field in CLIENT_TEXTS
    }
    return spread_join(
        values.dropna(subset="value"), neighbour_keys, "value"
    ).withColumns(key_columns)


def _count_persons_with_blanks(records: DataFrame) -> dict[str, int]:
    """Count distinct persons with a blank value per field, omitting fields with no blanks."""
    values = records.unpivot("person", list(CLIENT_TEXTS), "field", "value")
    blank_counts = (
        values.filter(col("value") == "").groupBy("field").agg(count_distinct("person"))
    )
    return dict(blank_counts.collect())


def _join_pair_values(candidates: DataFrame, values: DataFrame) -> DataFrame:
    """Join a (record id, value) lookup table on ``a_id`` and ``b_id``, adding ``a`` and ``b``."""
    pairs = candidates
    hot_keys = find_hot_keys(candidates, "a_id", "b_id")
    for side in "ab":
        join_key = f"{side}_id"
        pairs = spread_join(pairs, values.toDF(join_key, side), join_key, hot=hot_keys)
    return pairs


def _compare_pairs(candidates: DataFrame, enriched_records: DataFrame) -> DataFrame:
    """Add each pair's records, sorted as ``a`` and ``b``, and a comparison outcome per field."""
    pairs = _join_pair_values(
        candidates, enriched_records.select("record_id", "record")
    )
    ordered_pair = struct(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return _with_outcomes(
        pairs.select(*candidates.columns, inline(array(ordered_pair)))
    )


def _with_outcomes(pairs: DataFrame) -> DataFrame:
    def compare_values(a: Column, b: Column) -> Column:
        return (
            when(a == b, "equal")
            .when((a == "") | (b == ""), "missing")
            .when(levenshtein(a, b, 1) == 1, "typo")
            .otherwise("changed")
        )

    same_id = coalesce(col("a.client_id") == col("b.client_id"), lit(False))
    outcomes = {
        field: compare_values(col("a")[field], col("b")[field])
        for field in CLIENT_TEXTS
    }
    return pairs.withColumns({"same_id": same_id, **outcomes})


def _estimate_outcome_rates(
    pairs: DataFrame, num_duplicated: int
) -> dict[str, dict[str, float]]:
    """Estimate each field's comparison outcome rates from pairs with the same client id.

    Each of the ``num_duplicated`` records with exact duplicates counts as one equal pair,
    regardless of how many duplicates it has.
    """
    observed_counts = (
        pairs.filter("same_id")
        .unpivot([], list(CLIENT_TEXTS), "field", "outcome")
        .groupBy("field", "outcome")
        .count()
    )
    smoothed_counts = {
        field: Counter(OUTCOMES) + Counter(equal=num_duplicated)
        for field in CLIENT_TEXTS
    }
    for field, outcome, count in observed_counts.collect():
        smoothed_counts[field][outcome] += count
    return {
        field: {outcome: count / counts.total() for outcome, count in counts.items()}
        for field, counts in smoothed_counts.items()
    }


def _log_likelihood_ratio(
    rates: dict[str, dict[str, float]], num_persons: int
) -> Column:
    """Compute a pair's match weight: the log-likelihood ratio of match to non-match.

    Fields are assumed independent, but a frequent full name is down-weighted regardless of how
    rare its individual parts are.
    """
    nonmatch_ratios = {
        field: _field_nonmatch_ratio(field, rates[field], num_persons)
        for field in CLIENT_TEXTS
    }
    return _combine_field_evidence(
        nonmatch_ratios, greatest("a.bearers.name", "b.bearers.name"), num_persons
    )


def _max_log_likelihood_ratio(
    rates: dict[str, dict[str, float]],
    num_persons: int,
    blank_counts: dict[str, int],
    min_typo_ratio: Column | None,
    typo_field: Column | None,
) -> Column:
    """Upper-bound a ``record``'s match weight over pairs whose keys agree on exactly ``fields``.

    The non-match ratio of an equal or mistyped value is at least its relative frequency. A field
    whose keys differ is treated as changed or missing.

    Args:
        min_typo_ratio: If given, an ``ambiguous`` field whose keys differ may also be a typo, with
            at least this non-match ratio.
        typo_field: Name of a field known to have a typo, with a non-match ratio of at least
            ``min_typo_ratio``.
    """
    frequencies = col("record.bearers")
    nonmatch_ratios = {}
    for field in CLIENT_TEXTS:
        missing_ratio = (
            blank_counts.get(field, math.inf)
            * 2
            / num_persons
            / rates[field]["missing"]
        )
        disagreement_ratio = lit(min(missing_ratio, 1 / rates[field]["changed"]))
        agreement_ratio = frequencies[field] / num_persons
        if min_typo_ratio is not None:
            typo_ratio = when(
                has_field("ambiguous", field), greatest(agreement_ratio, min_typo_ratio)
            )
            disagreement_ratio = least(typo_ratio, disagreement_ratio)
        if typo_field is not None:
            agreement_ratio = when(typo_field == field, min_typo_ratio).otherwise(
                agreement_ratio
            )
        nonmatch_ratios[field] = when(
            has_field("fields", field), agreement_ratio
        ).otherwise(disagreement_ratio)
    return (
        _combine_field_evidence(nonmatch_ratios, frequencies["name"], num_persons)
        + ROUNDING_MARGIN
    )


def _combine_field_evidence(
    nonmatch_ratios: dict[str, Column], name_frequency: Column, num_persons: int
) -> Column:
    """Combine per-field non-match ratios and the full name's frequency into a match weight."""
    name_parts_ratio = math.prod(nonmatch_ratios[field] for field in NAME_FIELDS)
    name_collision_rate = (
        greatest(name_frequency, lit(PLAUSIBLE_IDS)) - PLAUSIBLE_IDS
    ) * (1 / num_persons)
    return -log((name_parts_ratio + name_collision_rate) * nonmatch_ratios["city"])


def _field_nonmatch_ratio(
    field: str, rates: dict[str, float], num_persons: int
) -> Column:
    """Compute the likelihood ratio of non-match to match (u/m) for a field's two values."""
    value = col("a")[field]
    frequencies = [col(side).bearers[field] for side in "ab"]
    max_frequency = greatest(*frequencies)
    min_frequency = least(*frequencies)
    blank_frequency = when(value == "", frequencies[0]).otherwise(frequencies[1])
    typo_ratio = _typo_nonmatch_ratio(
        max_frequency, min_frequency, F.length(value), rates["typo"], num_persons
    )
    outcome = col(field)
    return (
        when(outcome == "equal", max_frequency * (1 / num_persons / rates["equal"]))
        .when(outcome == "typo", typo_ratio)
        .when(
            outcome == "missing", blank_frequency * (2 / num_persons / rates["missing"])
        )
        .otherwise(1 / rates["changed"])
    )


def _typo_nonmatch_ratio(
    max_frequency: Column,
    min_frequency: Column,
    length: Column,
    typo_rate: Column | float,
    num_persons: int,
) -> Column:
    """Compute the non-match ratio of two spellings at edit distance 1 from their frequencies."""
    # In a non-match, the rarer spelling is either a real name or a typo of the more frequent one.
    real_name_term = (min_frequency - 1.0) * length * (TYPOS_PER_CHARACTER / typo_rate)
    return (real_name_term + max_frequency) * (1 / num_persons)


def _estimate_prior_odds(pairs: DataFrame, num_persons: int) -> float:
    """Estimate the prior odds that two records with different client ids are a match.

    Expectation-maximization runs on the driver over a histogram of match weights. The weights are
    log-scaled, so the histogram has at most a few thousand bins.
    """
    weight_bin = F.round(col("evidence") / EVIDENCE_STEP) * EVIDENCE_STEP
    histogram = pairs.filter(~col("same_id")).groupBy(weight_bin).count().collect()
    num_pairs = max(num_persons * (num_persons - 1) / 2, 1)
    odds = 1 / num_persons
    for _ in range(PRIOR_ITERATIONS):
        expected_matches = sum(
            count / (1 + math.exp(-weight) / odds) for weight, count in histogram
        )
        odds = (expected_matches + 1) / num_pairs
    return odds
