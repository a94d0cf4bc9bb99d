"""Tests for PageRank and reachability on graphs small enough to verify by hand."""

import pytest

from askwave.jobs import ranking
from askwave.operators import pagerank
from askwave.operators.graph import build_graph
from askwave.operators.pagerank import Run, StoppingCriteria, rank_pages
from askwave.plans import link_loop
from askwave.queries import graph
from askwave.sources import edge_text
from askwave.sources.versions import get_current_version
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    collect_rows,
    get_reference_sql,
)
from tests.tables import append_to_table, links, write_folder, write_tables

SMALL_GRAPH = "AB BC CA AC BA"
LARGE_GRAPH = "AB AC AD BC BE CD CF DA DF EB EF FA FC"
LARGE_GRAPH_RANKS_FROM_A = {
    "A": 0.298676,
    "B": 0.103280,
    "C": 0.204323,
    "D": 0.171463,
    "E": 0.043894,
    "F": 0.178364,
}

# Each case is (edges, source page, iterations to converge, expected ranks).
PAGERANK_CASES = {
    "cycle": (SMALL_GRAPH, "A", 20, {"A": 0.492459, "B": 0.209295, "C": 0.298246}),
    "six pages": (LARGE_GRAPH, "A", 23, LARGE_GRAPH_RANKS_FROM_A),
    "dead end loses rank": ("AB BC", "A", 5, {"A": 0.15, "B": 0.1275, "C": 0.108375}),
    "repeat weighs double": ("AB AB AC", "A", 4, {"A": 0.15, "B": 0.085, "C": 0.0425}),
    "self-link": ("AA AB BA", "A", 17, {"A": 0.701754, "B": 0.298246}),
    "source outside": (SMALL_GRAPH, "Z", 2, {"A": 0, "B": 0, "C": 0}),
    "no source": (SMALL_GRAPH, None, 2, {"A": 0, "B": 0, "C": 0}),
}


@pytest.mark.parametrize(
    ("edges", "source", "steps", "ranks"), PAGERANK_CASES.values(), ids=PAGERANK_CASES
)
def test_pagerank_scores_and_iteration_count(run, edges, source, steps, ranks):
    rows = run(
        graph.personalized_pagerank,
        page_links=[*links(edges), (None, "Y")],
        source_pages=[(source,)],
    )
    assert index_by_key(rows, "page", "rank") == pytest.approx(ranks, abs=1e-6)
    assert {(row["iterations"], row["converged"]) for row in rows} == {(steps, True)}


def test_sources_converge_independently(run):
    rows = run(
        graph.pagerank_convergence,
        page_links=links(LARGE_GRAPH),
        source_pages=[*links("A D F F"), (None,)],
    )
    assert index_by_key(
        [row for row in rows if row["converged"]], "source_page", "step"
    ) == {"A": 23, "D": 22, "F": 23}
    assert len(rows) == 23 + 22 + 23


def test_top_pages_include_source_and_break_ties_by_url(run):
    rows = run(
        graph.top_pages_per_source,
        page_links=links(LARGE_GRAPH),
        source_pages=links("A D F Z"),
    )
    pages = index_by_key(rows, "source_page position", "page")
    top_three = {
        source: "".join(pages[source, position] for position in (1, 2, 3))
        for source in "ADFZ"
    }
    assert top_three == {"A": "ACF", "D": "DFA", "F": "FCA", "Z": "ABC"}


def test_reachability_has_no_hop_limit(run):
    chain = [(f"p{n}", f"p{n + 1}") for n in range(20)]
    rows = run(
        graph.reachable_pages,
        page_links=[*chain, ("p20", "p5")],
        source_pages=[("p1",), ("absent",)],
    )
    assert index_by_key(rows, "page", "hops") == {f"p{n}": n - 1 for n in range(1, 21)}


def test_summary_counts_duplicate_edges_dangling_nodes_and_ignored_rows(run):
    (row,) = run(
        graph.graph_summary,
        page_links=[*links("AB AB BB BC"), ("D", None), (None, None)],
    )
    assert list(row.values()) == [3, 4, 3, 1, 1, 1, 2, 3, 2]


def test_lag_two_reports_false_convergence_on_undamped_oscillation(spark):
    cycle_graph = build_graph(
        spark.createDataFrame(links("AB BA"), "src string, dst string")
    )
    for lag, expected in ((2, (2, True)), (1, (6, False))):
        ranks_df = rank_pages(
            cycle_graph, [Run("A", damping=1.0)], StoppingCriteria(max_steps=6, lag=lag)
        ).ranks
        assert {
            (row["iterations"], row["converged"]) for row in collect_rows(ranks_df)
        } == {expected}


def test_splitting_hub_across_tasks_preserves_ranks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(link_loop, "MOST_LINKS_PER_TASK", 30)
    edges = [("hub", f"p{n}") for n in range(60)] + [
        (f"p{n}", "hub") for n in range(0, 60, 2)
    ]
    with link_loop.link_loop(
        build_graph(spark.createDataFrame(edges, "src string, dst string")).stored
    ) as loop:
        assert loop.hubs.count() == 1
    input_dir = write_tables(tmp_path, page_links=edges, source_pages=[("p0",)])
    assert_matches_sql(
        graph.personalized_pagerank(spark, input_dir),
        get_reference_sql(graph.personalized_pagerank),
        input_dir,
    )


def test_interrupted_pagerank_resumes_from_last_checkpoint(
    spark, tmp_path, monkeypatch
):
    input_paths = append_to_table(
        tmp_path, "page_links", links(LARGE_GRAPH)
    ), append_to_table(tmp_path, "source_pages", links("A D"))
    output = str(tmp_path / "out")
    original_advance = pagerank._advance
    start_steps = []

    def fail_on_second_call(loop, checkpoint, *args):
        start_steps.append(checkpoint.facts["step"])
        if len(start_steps) == 2:
            raise InterruptedError
        return original_advance(loop, checkpoint, *args)

    monkeypatch.setattr(pagerank, "_advance", fail_on_second_call)
    with pytest.raises(InterruptedError):
        ranking.rank_from_sources(spark, *input_paths, output)
    ranking.rank_from_sources(spark, *input_paths, output)
    assert start_steps[:3] == [0, 4, 4]
    assert start_steps[2:] == sorted(set(start_steps[2:]))
    ranks = collect_rows(ranking.read_source_ranks(spark, output, "A"))
    assert index_by_key(ranks, "page", "rank") == pytest.approx(
        LARGE_GRAPH_RANKS_FROM_A, abs=1e-6
    )


def test_superseded_checkpoints_are_removed(spark, tmp_path):
    link_graph = build_graph(
        spark.createDataFrame(links(LARGE_GRAPH), "src string, dst string")
    )
    rank_pages(link_graph, [Run("A")], progress_path=str(tmp_path))
    assert len(list(tmp_path.glob("*/v*"))) == 1


def test_early_convergence_returns_ranks_from_converged_iteration(spark, monkeypatch):
    link_graph = build_graph(
        spark.createDataFrame(links(LARGE_GRAPH), "src string, dst string")
    )
    expected_df = rank_pages(link_graph, [Run("A")]).ranks
    monkeypatch.setattr(pagerank, "_steps_to_take", lambda trace, stopping: 15)
    assert_same_rows(rank_pages(link_graph, [Run("A")]).ranks, expected_df)


def test_rank_traps_are_closed_components_of_any_size(run):
    ring = [(f"ring{n:03d}", f"ring{(n + 1) % 150:03d}") for n in range(150)]
    edges = [
        *links("AB AB AD AE AG BC CB DD EF FE FB GH HG HI XY YX"),
        ("F", "ring077"),
        *ring,
        ("D", None),
    ]
    rows = run(graph.rank_traps, page_links=edges, source_pages=[("A",)])
    expected = {
        "B": ("B", 2, 3),
        "C": ("B", 2, 3),
        "D": ("D", 1, 1),
        "X": ("X", 2, 0),
        "Y": ("X", 2, 0),
    }
    expected |= {page: ("ring000", 150, 1) for page, _ in ring}
    assert index_by_key(rows, "page", "trap", "n_pages", "n_entering") == expected
    trap_ranks = index_by_key(rows, "page", "trap_rank")
    assert (trap_ranks["D"], trap_ranks["X"]) == pytest.approx((0.85 / 5, 0))


def test_exports_each_source_ranking_to_separate_directory(spark, tmp_path):
    long_url = "a/../=%" * 100
    edges_dir = write_folder(
        tmp_path / "edges", {"crawl": f"A a\na {long_url}".encode()}
    )
    output = str(tmp_path / "out")
    ranking.export_source_rankings(
        spark,
        edges_dir,
        append_to_table(tmp_path / "old", "source_pages", [("gone",)]),
        output,
    )
    sources_path = append_to_table(
        tmp_path, "source_pages", [("A",), ("a",), ("a",), (long_url,), (None,)]
    )
    rows = collect_rows(
        ranking.export_source_rankings(spark, edges_dir, sources_path, output)
    )
    assert len(rows) == 9
    long_url_ranks = {
        row["source_page"]: row["rank_text"] for row in rows if row["page"] == long_url
    }
    assert long_url_ranks == {"A": "0.108375", "a": "0.127500", long_url: "0.150000"}

    version = get_current_version(spark, output)
    manifest = index_by_key(collect_rows(version.read("sources")), "source_page")
    assert {source: row["iterations"] for source, row in manifest.items()} == {
        "A": 5,
        "a": 4,
        long_url: 3,
    }
    saved_ranks = collect_rows(
        edge_text.read_ranks(spark, version.path(manifest["a"]["folder"]))
    )
    assert index_by_key(saved_ranks, "page", "rank") == {
        "A": 0,
        "a": 0.15,
        long_url: 0.1275,
    }


def test_edge_files_are_ranked_and_saved_as_text(spark, tmp_path):
    lines = ["A B", "\tB\N{EM SPACE}  C extra", "", "lonely", "# note"]
    edges_dir = write_folder(
        tmp_path / "edges", {"crawl.txt": "\n".join(lines).encode()}
    )
    output = str(tmp_path / "out")
    ranking.rank_edge_files(spark, edges_dir, "A", output)
    version = get_current_version(spark, output)
    assert (version.facts["n_pages"], version.facts["n_edges"]) == (5, 3)
    saved_ranks = collect_rows(edge_text.read_ranks(spark, version.path("text")))
    assert index_by_key(saved_ranks, "page", "rank") == {
        "A": 0.15,
        "B": 0.1275,
        "C": 0.108375,
        "#": 0,
        "note": 0,
    }
    report = collect_rows(version.read("report"))
    assert index_by_key(report, "position", "page") == {
        1: "A",
        2: "B",
        3: "C",
        4: "#",
        5: "note",
    }
    assert report[0]["total_rank"] == pytest.approx(0.385875)
    assert index_by_key(collect_rows(version.read("trace")), "step", "converged") == {
        step: step == 5 for step in range(1, 6)
    }


def test_rejects_out_of_range_parameters():
    with pytest.raises(ValueError, match="damping"):
        Run("A", damping=1.5)
    with pytest.raises(ValueError, match="lag"):
        StoppingCriteria(lag=0)
