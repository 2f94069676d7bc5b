"""Test record linkage against ground-truth identities. All personal data is synthetic."""

import random
import string

import pytest

from advancebook.identity import candidates, linkage
from advancebook.identity.linkage import link_client_records
from advancebook.identity.queries import client_record_linkage
from advancebook.schemas import CLIENT_FEED, CLIENTS
from advancebook.sources.folder import DataFolder
from tests.awkward import awkward_portfolio
from tests.support import frame, collect_rows

PERSONS, NEW_ID = 4000, 1_000_000
RELOCATED_PERSON = ("XIMENA", "ITZEL", "QUINTANAR", "ZUBIETA")


def mistyped(text):
    return text[:3] + "0" + text[4:]


THREE_CHANGES = "first_name typo, maternal missing, city changed"
PERTURBATIONS = {
    "": lambda row: tuple(text.lower() for text in row),
    "paternal typo": lambda row: (*row[:2], mistyped(row[2]), *row[3:]),
    "maternal missing": lambda row: (*row[:3], None, row[4]),
    "city changed": lambda row: (*row[:4], "ELSEWHERE"),
    "middle_name missing, paternal typo": lambda row: (
        row[0],
        "",
        mistyped(row[2]),
        *row[3:],
    ),
    "first_name typo, middle_name typo": lambda row: (
        *map(mistyped, row[:2]),
        *row[2:],
    ),
    "middle_name missing, city changed": lambda row: (
        row[0],
        None,
        *row[2:4],
        "ELSEWHERE",
    ),
    THREE_CHANGES: lambda row: (mistyped(row[0]), *row[1:3], "", "ELSEWHERE"),
}


@pytest.fixture(scope="module")
def register(spark):
    """Generate clients with perturbed duplicates: 800 under the same ID and 800 under a new ID."""
    rng = random.Random(8)

    def sample_values(vocabulary_size):
        vocabulary = [
            "".join(rng.choices(string.ascii_uppercase, k=8))
            for _ in range(vocabulary_size)
        ]
        return rng.choices(
            vocabulary, [1 / (rank + 5) for rank in range(vocabulary_size)], k=PERSONS
        )

    persons = list(
        zip(
            sample_values(200),
            sample_values(200),
            sample_values(900),
            sample_values(900),
            sample_values(40),
        )
    )
    persons[-300:] = [
        ("JUAN", "", "LOPEZ", "PEREZ", city) for *_, city in persons[-300:]
    ]
    rows = [(client_id, *row) for client_id, row in enumerate(persons)]
    for client_id, row in enumerate(persons[:1600]):
        perturb = list(PERTURBATIONS.values())[client_id % len(PERTURBATIONS)]
        rows.append((client_id + NEW_ID * (client_id >= 800), *perturb(row)))
    rows += [
        (-i, *RELOCATED_PERSON, city)
        for i, city in enumerate(["TULA", "LEON", "TEPIC"], 1)
    ]
    return frame(spark, CLIENTS, rows)


@pytest.fixture(scope="module")
def links(register):
    return link_client_records(register, min_probability=0).toPandas()


def test_links_duplicate_clients_with_new_ids(links):
    predicted_links = links[~links.same_id & (links.probability > 0.5)]
    true_positives = predicted_links[
        predicted_links.client_id_b - predicted_links.client_id_a == NEW_ID
    ]
    assert len(true_positives) > 0.98 * len(predicted_links)
    perturbation_counts = true_positives.differences.value_counts()
    assert (
        set(perturbation_counts.index) == set(PERTURBATIONS)
        and perturbation_counts.drop(THREE_CHANGES).min() >= 95
    )
    assert (predicted_links.entity_a == predicted_links.entity_b).all()
    assert true_positives.entity_a.nunique() > 0.99 * len(true_positives)


def test_candidate_pairs_include_records_with_three_differences(links):
    true_pairs = links[links.client_id_b - links.client_id_a == NEW_ID]
    assert (true_pairs.differences == THREE_CHANGES).sum() >= 95


def test_relocated_client_is_fully_linked_and_resolves_to_one_entity(links):
    client_links = links[links.name_a == "|".join(RELOCATED_PERSON)]
    assert (
        len(client_links) == 3
        and len({*client_links.entity_a, *client_links.entity_b}) == 1
    )


def test_clients_sharing_a_common_name_are_all_scored_but_not_linked(links):
    same_name_pairs = links[links.name_a == "JUAN||LOPEZ|PEREZ"]
    assert len(same_name_pairs) == 300 * 299 // 2
    assert (
        same_name_pairs[same_name_pairs.city_a != same_name_pairs.city_b].probability
        < 0.5
    ).all()


def test_pruning_and_chunking_preserve_links_above_threshold(
    register, links, monkeypatch
):
    monkeypatch.setattr(candidates, "PIECE_RECORDS", 5)
    actual = link_client_records(register).toPandas()
    expected = links[links.probability >= 0.01]
    assert sorted(actual.values.tolist()) == sorted(expected.values.tolist())


def test_links_client_with_many_records_to_new_id_in_new_city(spark, register):
    name = ("YARETZI", "CITLALI", "XOCHIHUA", "URRUTIA")
    rows = [
        (-10, *name, f"TOWN {letter * 3}") for letter in string.ascii_uppercase[:15]
    ]
    rows.append((-11, *name, "FARAWAY"))
    # A different person with the same ID, whose two records match on only two fields.
    rows += [
        (-10, "BRUNO", "", "WOLF", "", "ULM"),
        (-10, "BRUNO", "KAI", "WOLF", "LANG", "JENA"),
    ]
    all_links = link_client_records(
        register.union(frame(spark, CLIENTS, rows))
    ).toPandas()
    client_links = all_links[all_links.name_a == "|".join(name)]
    assert (client_links.same_id.sum(), (~client_links.same_id).sum()) == (
        15 * 14 // 2,
        15,
    )
    assert len({*client_links.entity_a, *client_links.entity_b}) == 1
    other_client_links = all_links[
        all_links.name_a.str.startswith("BRUNO")
        & all_links.name_b.str.startswith("BRUNO")
    ]
    assert (other_client_links.entity_a == other_client_links.entity_b).tolist() == [
        True
    ]


def test_finds_typos_across_blocking_keys_without_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []

    def spy_alike_pairs(members_df):
        pairs_df = candidates.alike_pairs(members_df)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(linkage, "alike_pairs", spy_alike_pairs)
    rng = random.Random(3)
    stems = ["".join(rng.choices(string.ascii_uppercase, k=8)) for _ in range(50)]
    # A name ending in -AB gets the -AA blocking key, while its -BB typo gets the -AB key.
    surnames = [
        stem + suffix
        for stem in stems
        for suffix in ("AA", "AA", "AA", "AB", "AB", "BB")
    ]
    rows = [
        (client_id, "JUAN", "", "LOPEZ", name, "LEON")
        for client_id, name in enumerate(surnames)
    ]
    links_df = link_client_records(
        frame(spark, CLIENTS, rows * 2), min_probability=0.001
    )
    typo_links_df = links_df.where("differences = 'maternal typo'").select(
        "client_id_a", "client_id_b"
    )
    assert sorted(collect_rows(typo_links_df)) == [
        (base_id + offset, base_id + 5)
        for base_id in range(0, 300, 6)
        for offset in (3, 4)
    ]
    assert pair_counts == [0]


def test_edge_case_rows_produce_distinct_links_with_valid_probabilities(
    spark, awkward_dir, as_if_large
):
    links = client_record_linkage(spark, awkward_dir).toPandas()
    assert 0 < len(links) < 10 * len(awkward_portfolio()[CLIENTS.name])
    assert links.probability.between(0.01, 1).all() and not links.duplicated().any()


def test_links_sample_updates_to_original_clients_when_ids_are_masked(
    spark, sample_dir
):
    data = DataFolder(spark, sample_dir)
    existing_rows = collect_rows(data.clients)
    updates = collect_rows(data.read(CLIENT_FEED).distinct().select(CLIENTS.columns))
    updated_ids = sorted(
        {row[0] for row in updates} & {row[0] for row in existing_rows} - {None}
    )
    masked_ids = set(updated_ids[::2])
    masked_updates = [
        (-row[0], *row[1:]) if row[0] in masked_ids else row for row in updates
    ]
    links = link_client_records(
        frame(spark, CLIENTS, existing_rows + masked_updates)
    ).toPandas()
    predicted_links = links[
        (links.client_id_a < 0) & (links.client_id_b > 0) & (links.probability > 0.5)
    ]
    true_positives = predicted_links[
        predicted_links.client_id_a == -predicted_links.client_id_b
    ]
    assert true_positives.client_id_b.nunique() > 0.9 * len(masked_ids) and len(
        true_positives
    ) > 0.9 * len(predicted_links)
