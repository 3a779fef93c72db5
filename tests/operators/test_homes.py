import random
from collections import defaultdict
from datetime import date

from hearthline.operators.components import connected_components
from hearthline.operators.homes import link_listings, repeat_sale_pairs
from hearthline.sources.literals import create_literal_df
from tests.support import listings, collect_sorted_rows, sales

ELM = {"unparsedaddress": "1 Elm St", "postalcode": "90001"}


def test_connected_components_of_chain_star_and_pair_graphs(spark):
    nodes = random.Random(2).sample(range(-5000, 5000), 900)
    chain = sorted(nodes[:100]) + nodes[100:200]
    star = nodes[200:800]
    pairs = nodes[800:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, max(star)) for leaf in star),
        *zip(pairs[::2], pairs[1::2]),
        *zip(pairs[1::2], pairs[::2]),
    ]
    labels = connected_components(
        create_literal_df(spark, edges, "node bigint, neighbor bigint")
    )

    components = defaultdict(list)
    for node, label in collect_sorted_rows(labels.frame):
        components[label].append(node)
    assert sorted(components.values()) == sorted(
        map(sorted, [chain, star, *zip(pairs[::2], pairs[1::2])])
    )


def test_links_listings_by_address_and_footprint(spark):
    undisclosed_address = {
        "unparsedaddress": "0 Undisclosed",
        "postalcode": "90001",
        "latitude": 0,
    }
    snapshots_df = listings(
        spark,
        ELM | {"listingkey": 5, "livingarea": 900},
        {"listingkey": 4, "unparsedaddress": " 1  ELM st", "postalcode": "90001-1234"},
        {"listingkey": 3},
        {"listingkey": 3},
        ELM | {"listingkey": None, "livingarea": 700},
        {"listingkey": 6, "livingarea": 700},
        undisclosed_address | {"listingkey": 7},
        undisclosed_address | {"listingkey": 8},
    )
    assert collect_sorted_rows(link_listings(snapshots_df)) == [
        (3, 3, 3),
        (4, 3, 3),
        (5, 3, 3),
        (6, 6, 1),
        (7, 7, 1),
        (8, 8, 1),
    ]


def test_unlinked_listing_forms_its_own_component(spark):
    assert collect_sorted_rows(link_listings(listings(spark, {}))) == [(1, 1, 1)]


def test_repeat_sale_pairs_deduplicate_same_day_sales(spark):
    first_date = date(2025, 1, 1)
    second_date = date(2025, 1, 31)
    closings = [
        (first_date, 50),
        (first_date, 100),
        (second_date, 150),
        (date(2025, 6, 1), None),
    ]
    sales_df = sales(
        spark,
        *(ELM | {"closedate": day, "closeprice": price} for day, price in closings)
    )
    assert collect_sorted_rows(repeat_sale_pairs(sales_df)) == [
        ("1 elm st", "90001", second_date, 150, first_date, 100, 30, 1.5)
    ]
