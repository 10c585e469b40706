"""Tests for identity clustering and fuzzy customer matching against brute-force results."""

import random
from datetime import date

from mergeproof.reports.relations import identity_clusters, similar_customers
from tests.brute_force import components, edit_distance
from tests.support import to_multiset, write_exports

UNKNOWN = [None, "", "0000000000"]
BIRTH_DATES = [date(1980, 1, 1), date(1990, 2, 2)]


def random_customers(seed):
    """Generate customers with synthetic names, phones and IDs, including many nulls and duplicates."""
    rng = random.Random(seed)
    names = [
        "Ann Lee",
        " ann lee ",
        "Anne Lee",
        "An Le",
        "Änn Lee",
        "änn leé",
        "B",
        " ",
        None,
    ]
    return [
        dict(
            customer_no=rng.choice([*map(str, range(50)), None]),
            full_name=rng.choice(names),
            birth_date=rng.choice([*BIRTH_DATES, date(1900, 1, 1), None]),
            phone=rng.choice([*map(str, range(60)), *UNKNOWN * 10]),
            unique_id_name=rng.choice(["A", "A1", *UNKNOWN]),
            unique_id_value=rng.choice([*map(str, range(20)), *UNKNOWN]),
        )
        for _ in range(60)
    ]


BANKS = {"data1": random_customers(1), "data2": random_customers(2)}


def write_banks(input_dir):
    return write_exports(
        input_dir, data1_customer=BANKS["data1"], data2_customer=BANKS["data2"]
    )


def test_identity_clusters_match_connected_components(spark, tmp_path):
    links = []
    for origin, rows in BANKS.items():
        for row in filter(lambda row: row["customer_no"], rows):
            tokens = [(row["phone"],), (row["unique_id_name"], row["unique_id_value"])]
            valid_tokens = [token for token in tokens if not set(token) & set(UNKNOWN)]
            links.append([f"{origin}:{row['customer_no']}", *valid_tokens])
    clusters = [
        {node for node in component if isinstance(node, str)}
        for component in components(links)
    ]
    expected = [
        (*node.split(":"), min(cluster), len(cluster))
        for cluster in clusters
        for node in cluster
    ]
    assert max(map(len, clusters)) > 3
    assert to_multiset(identity_clusters(spark, write_banks(tmp_path))) == to_multiset(
        expected
    )


def test_similar_customers_match_pairwise_comparison(spark, tmp_path):
    def iter_candidates(origin):
        for row in BANKS[origin]:
            name = (row["full_name"] or "").strip(" ").encode().upper().decode()
            if row["customer_no"] and name and row["birth_date"] in BIRTH_DATES:
                yield row["customer_no"], row["birth_date"], name

    min_distances = {}
    for left_key, left_birth_date, left_name in iter_candidates("data2"):
        for right_key, right_birth_date, right_name in iter_candidates("data1"):
            if (
                left_birth_date == right_birth_date
                and (distance := edit_distance(left_name, right_name)) <= 2
            ):
                min_distances[left_key, right_key] = min(
                    distance, min_distances.get((left_key, right_key), distance)
                )
    expected = [(*pair, distance) for pair, distance in min_distances.items()]
    assert to_multiset(similar_customers(spark, write_banks(tmp_path))) == to_multiset(
        expected
    )
