"""Test graph and greedy algorithms against sequential reference implementations on synthetic and sample data."""

import itertools
import random
from unittest.mock import Mock

import numpy as np
import pytest

from namelink.operators import entities, graph, greedy
from namelink.queries import entities as entity_queries
from namelink.queries.patents import collaboration_rank
from tests.support import PlainSql, assert_same_rows, create_df, rows

LINK_SCHEMA = "patent_company string, industry_company string, sim double, patent_core string, industry_core string"
NAME_SCHEMA = (
    "company_name string, province string, city string, district string, core string"
)


def conflict(left: tuple, right: tuple) -> bool:
    return any(a and b and a != b for a, b in zip(left, right))


def sort_links_by_similarity(links: list[tuple]) -> list[tuple]:
    return sorted(
        (link[:3] for link in links), key=lambda link: (-link[2], link[0], link[1])
    )


def reference_crosswalk(links: list[tuple]) -> list[tuple]:
    matches = []
    matched_assignees = set()
    matched_registry = set()
    for a, b, sim in sort_links_by_similarity(links):
        if a not in matched_assignees and b not in matched_registry:
            matches.append((a, b, sim))
            matched_assignees.add(a)
            matched_registry.add(b)
    return matches


def reference_groups(fields: dict[str, tuple], links: list[tuple]) -> list[tuple]:
    groups = {name: {name} for name in fields}
    for a, b, _ in sort_links_by_similarity(links):
        if (
            fields[a][3]
            and fields[b][3]
            and not any(
                conflict(fields[x], fields[y]) for x in groups[a] for y in groups[b]
            )
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [(name, min(group), len(group)) for name, group in groups.items()]


def reference_ranks(edges: list[tuple]) -> list[tuple]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    return list(
        zip(
            nodes,
            np.count_nonzero(weights, axis=0).tolist(),
            (scores / max(len(nodes), 1)).tolist(),
        )
    )


@pytest.fixture(scope="module")
def tangle() -> tuple[dict, list]:
    """Build a random name graph with one hot core, a few other cores, empty cores and many tied similarities."""
    rng = random.Random(3)
    values = [
        ["", "p", "q"],
        ["", "", "c", "d"],
        ["", "", "x", "y"],
        ["", "a", "b", *["hot"] * 5],
    ]
    fields = {
        f"{rng.choice('甲ｚ𠮷')}{i}": tuple(map(rng.choice, values)) for i in range(45)
    }
    pairs = [
        (a, b)
        for a in fields
        for b in fields
        if not conflict(fields[a], fields[b]) and rng.random() < 0.25
    ]
    return fields, [
        (a, b, rng.choice([0.4, 0.7, 1.0]), fields[a][3], fields[b][3])
        for a, b in pairs
    ]


def test_one_to_one(spark, either_size, tangle):
    _, links = tangle
    assert_same_rows(
        greedy.match_one_to_one(create_df(spark, LINK_SCHEMA, links)),
        reference_crosswalk(links),
    )


def test_one_to_one_accepts_non_nullable_columns(spark):
    links = spark.sql("VALUES ('a', 'b', 1D, 'core', 'core')").toDF(
        *LINK_SCHEMA.split()[::2]
    )
    assert rows(greedy.match_one_to_one(links)) == [("a", "b", 1.0)]


def test_pass_count_stays_bounded_as_hot_core_grows(spark, monkeypatch):
    monkeypatch.setattr(graph, "SLICE_EDGES", 100)
    monkeypatch.setattr(greedy, "_sweep", sweep_spy := Mock(wraps=greedy._sweep))

    def count_passes(size: int) -> int:
        pairs = itertools.product(range(size), repeat=2)
        links = [
            (f"a{a}", f"b{b}", 1.0 if a % 2 and not b % 3 else 0.5, "hot", "hot")
            for a, b in pairs
        ]
        sweep_spy.reset_mock()
        assert_same_rows(
            greedy.match_one_to_one(create_df(spark, LINK_SCHEMA, links)),
            reference_crosswalk(links),
        )
        return sweep_spy.call_count

    assert count_passes(120) <= count_passes(60) + 1 <= 5


def test_conflict_free_groups(spark, either_size, tangle):
    fields, links = tangle
    names = create_df(
        spark, NAME_SCHEMA, [(name, *values) for name, values in fields.items()]
    )
    groups = entities.build_conflict_free_groups(
        names, names, create_df(spark, LINK_SCHEMA, links)
    )
    assert_same_rows(groups, reference_groups(fields, links))


def test_greedy_queries(spark, data_dir):
    reference = PlainSql.of(data_dir)
    links = reference.rows("link_assignees")
    fields = {
        name: values
        for name, *values in reference.rows(
            "parsed_sides", "name, province, city, district, core"
        )
    }
    assert_same_rows(
        entity_queries.one_to_one_links(spark, data_dir), reference_crosswalk(links)
    )
    assert_same_rows(
        entity_queries.conflict_free_groups(spark, data_dir),
        reference_groups(fields, links),
    )


def test_connected_components_of_chain_star_and_pairs(spark, either_size):
    chain = [(f"chain {i}", f"chain {i + 1}") for i in range(300)]
    star = [("star hub", f"star {i}") for i in range(200)]
    pairs = [(f"pair{i} a", f"pair{i} b") for i in range(20)] * 2
    roots = rows(
        graph.connected_components(
            create_df(spark, "a string, b string", chain + star + pairs)
        )
    )
    assert len(roots) == len(dict(roots)) == 301 + 201 + 40
    assert len({root for _, root in roots}) == 22
    assert all(node.split()[0] == root.split()[0] for node, root in roots)


def test_paths_resolve_to_terminal_node_or_null_on_cycle(spark, either_size):
    chain = [(step, step + 1) for step in range(140)]
    cycles = [(200, 200), (201, 202), (202, 203), (203, 202)]
    actual = graph.follow_to_end(
        create_df(spark, "node bigint, target bigint", chain + cycles)
    )
    assert_same_rows(
        actual,
        [(node, 140, 140 - node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycles],
    )


def test_page_rank_with_sharded_hub(spark, as_if_large):
    edges = [(0, leaf, 1 + leaf % 3) for leaf in range(1, 150)] + [
        (1, 2, 500),
        (200, 201, 1),
        (201, 202, 9),
    ]
    ranks = graph.page_rank(
        create_df(spark, "a bigint, b bigint, weight bigint", edges)
    )
    assert_same_rows(ranks, reference_ranks(edges), tolerance=1e-3)


def test_collaboration_rank(spark, data_dir):
    expected = reference_ranks(PlainSql.of(data_dir).rows("co_assignee_network"))
    assert_same_rows(collaboration_rank(spark, data_dir), expected, tolerance=1e-3)
