"""Tests for studies, audits and reference history against hand-computed results. All data is synthetic."""

from datetime import datetime

import pytest

from citeweave.operators import dump_audit, keyed_writes
from citeweave.sources import keyed_table, tables
from citeweave.studies import closure_breakdowns, graph_health, impact, similarity
from tests.support import assert_rows_equal, make_df, make_graph

# The closed edges are 1>3 (via 2), 1>4 and 2>4 (via 3). Paper 9 has no record in PAPERS, and paper 5 has no edges.
EDGES = "1>2 1>3 1>4 2>3 2>4 3>4 3>9"
PAPERS = [
    (1, "A", ["ada"], 2003, "x", None),
    (2, "B", ["ada", "bo"], 2002, "x", None),
    (3, "C", ["bo"], 2002, "y", None),
    (4, "D", ["bo"], 1999, "y", None),
    (5, "E", None, None, None, None),
]


@pytest.fixture(scope="module")
def graph(spark):
    return make_graph(spark, EDGES)


@pytest.fixture(scope="module")
def papers(spark):
    return make_df(spark, PAPERS, tables.SCHEMAS["papers"])


def make_blocks_df(spark, *texts):
    records = [(position, "dump", text) for position, text in enumerate(texts)]
    return make_df(spark, records, "position BIGINT, file STRING, text STRING")


def test_closure_by_year_venue_and_author(graph, papers):
    assert_rows_equal(
        closure_breakdowns.closure_by_year(graph, papers),
        [
            (1999, 1, 0, 0, None, None, None),
            (2002, 2, 1, 4, 0.25, 0.25, 0.25),
            (2003, 1, 2, 3, 2 / 3, 2 / 3, 3 / 7),
            (None, 1, 0, 0, None, None, None),
        ],
    )
    by_venue_df = (
        closure_breakdowns.closure_by_venue(graph, papers)
        .filter("grain != 'venue_decade'")
        .drop("pub_decade")
    )
    expected = [
        ("venue", "x", 2, 3, 5, 0.6),
        ("venue", "y", 2, 0, 2, 0.0),
        ("venue", None, 1, 0, 0, None),
    ]
    assert_rows_equal(by_venue_df, [*expected, ("all", None, 5, 3, 7, 3 / 7)])
    by_author_df = closure_breakdowns.closure_by_author(graph, papers)
    assert_rows_equal(
        by_author_df, [("ada", 2, 3, 5, 0.6, 1, 0), ("bo", 3, 1, 4, 0.25, 3, 1)]
    )


def test_closure_by_age_list_length_and_cited_paper(graph, papers):
    by_age_df = closure_breakdowns.closure_by_citation_age(graph, papers)
    assert_rows_equal(
        by_age_df,
        [
            (0, 0, 1, 0.0),
            (1, 1, 2, 0.5),
            (3, 1, 2, 0.5),
            (4, 1, 1, 1.0),
            (None, 0, 1, 0.0),
        ],
    )
    assert_rows_equal(
        closure_breakdowns.closure_by_list_length(graph),
        [(2, 2, 1, 1, 0.25), (3, 1, 1, 2, 2 / 3)],
    )
    by_cited_df = closure_breakdowns.closure_by_cited_paper(graph)
    assert_rows_equal(
        by_cited_df,
        [
            (2, 0, 1, 0.0, None, 0),
            (3, 1, 2, 0.5, 2, 1),
            (4, 2, 3, 2 / 3, 3, 2),
            (9, 0, 1, 0.0, None, 0),
        ],
    )


def test_venue_citation_flows_and_closure_probability(graph, papers):
    flows_df = closure_breakdowns.venue_citation_flows(graph, papers)
    assert_rows_equal(
        flows_df,
        [
            ("x", "x", 1, 0, 0.2),
            ("x", "y", 4, 3, 0.8),
            ("y", "y", 1, 0, 0.5),
            ("y", None, 1, 0, 0.5),
        ],
    )
    assert_rows_equal(
        closure_breakdowns.closure_probability(graph), [(1, 4, 2, 0.5), (2, 1, 1, 1.0)]
    )


def test_impact_metrics(graph, papers):
    most_cited_df = impact.most_cited_per_year(graph, papers)
    assert_rows_equal(
        most_cited_df,
        [
            (1999, 1, 4, "D", 3, 1.0),
            (2002, 1, 3, "C", 2, 4 / 3),
            (2002, 2, 2, "B", 1, 2 / 3),
        ],
    )
    impact_factors_df = impact.venue_impact_factor(graph, papers).filter(
        "report_year BETWEEN 2003 AND 2004"
    )
    expected = [
        ("x", 2003, 1, 1, 1.0),
        ("x", 2004, 2, 0, 0.0),
        ("y", 2003, 1, 1, 1.0),
        ("y", 2004, 1, 0, 0.0),
    ]
    assert_rows_equal(impact_factors_df, expected)
    assert_rows_equal(
        impact.author_h_index(graph, papers), [("ada", 2, 1, 1, 0), ("bo", 3, 6, 2, 1)]
    )
    assert_rows_equal(
        impact.disruption_index(graph), [(2, 1, 0, -1.0), (3, 2, 0, -1.0)]
    )


def test_similar_papers(graph):
    assert_rows_equal(
        similarity.suggest_missing_citations(graph), [(1, 1, 9, 1), (2, 1, 9, 1)]
    )
    assert_rows_equal(
        similarity.related_papers(graph), [(3, 1, 4, 2, 2 / 3), (4, 1, 3, 2, 2 / 3)]
    )
    assert_rows_equal(
        similarity.bibliographic_coupling(graph, min_shared=2), [(1, 2, 2, 2 / 3)]
    )


def test_graph_health(spark, graph, papers):
    assert_rows_equal(
        graph_health.graph_profile(graph.mentions, papers),
        [(5, 0, 7, 7, 0, 1, 1, 3, 3, 6)],
    )
    out_degrees_df = (
        graph_health.degree_distribution(graph, papers)
        .filter("direction = 'out'")
        .drop("direction")
    )
    assert_rows_equal(out_degrees_df, [(0, 3, 1.0), (2, 2, 0.5), (3, 1, 1 / 6)])
    anomalies_df = graph_health.citation_anomalies(
        make_graph(spark, "1>1 1>2 2>1 9>3 4>9"), papers
    )
    expected = [(1, 1, "self"), (1, 2, "mutual"), (2, 1, "mutual"), (2, 1, "future")]
    assert_rows_equal(
        anomalies_df, [*expected, (9, 3, "unknown_src"), (4, 9, "unknown_dst")]
    )


def test_tag_profile_and_duplicate_id_conflicts(spark):
    blocks_df = make_blocks_df(
        spark,
        "#indexa\n#%x\n#%y\n#%",
        "#indexa\n#%y\n#%x",
        "#indexa\n#%y",
        "junk\n#indexb",
    )
    expected = [
        ("#index", 4, 0, 4, 0, 1),
        ("#%", 6, 1, 3, 1, 3),
        ("other", 1, 0, 1, 3, 1),
    ]
    assert_rows_equal(
        dump_audit.profile_tags(blocks_df, ["file"]).drop("file"), expected
    )
    assert_rows_equal(
        dump_audit.find_duplicate_id_conflicts(blocks_df), [("a", 3, 2, 2, ["x"])]
    )


def test_editions_match_on_unambiguous_titles(spark):
    first_df = make_blocks_df(
        spark,
        "#index1\n#*On Graphs!\n#t2001",
        "#index2\n#*Notes\n#t2001",
        "#index3\n#*notes\n#t2001",
    )
    second_df = make_blocks_df(
        spark,
        "#indexa\n#*on graphs\n#t2001",
        "#indexb\n#*On Graphs\n#t2002",
        "#indexc\n#*Notes\n#t2001",
    )
    assert_rows_equal(
        dump_audit.match_editions(first_df, second_df), [("1", "a", "ongraphs", 2001)]
    )


def test_reload_diff(spark):
    blocks_df = make_blocks_df(
        spark, "#indexnew\n#%x", "#indexsame\n#%y\n#%x\n#%x", "#indexother\n#%x\n#%z"
    )
    stored_df = make_df(
        spark,
        [("old", []), ("same", ["x", "y"]), ("other", ["y"])],
        "id STRING, refs ARRAY<STRING>",
    )
    expected = [
        ("new", "added", 1, 0),
        ("old", "removed", 0, 0),
        ("other", "changed", 2, 1),
    ]
    assert_rows_equal(dump_audit.compute_reload_diff(blocks_df, stored_df), expected)


def test_removed_and_restored_reference_has_two_validity_periods(spark):
    day1, day2, day3 = (datetime(2024, 1, day) for day in (1, 2, 3))
    stored_df = make_df(spark, [("a", "x,y", day1, None)], keyed_table.SCHEMA)
    puts = [
        (3, "a", ["x", "y"], day3),
        (1, "a", ["outvoted"], day2),
        (2, "a", ["y"], day2),
        (4, "b", [], day1),
    ]
    history_df = keyed_writes.build_reference_history(
        stored_df, make_df(spark, puts, tables.SCHEMAS["paper_puts"])
    )
    assert_rows_equal(
        history_df,
        [("a", "x", day1, day2), ("a", "x", day3, None), ("a", "y", day1, None)],
    )
