"""Tests that approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from askwave.operators.matching import find_confident_matches
from askwave.queries import audio, audio_sql, graph, reports, reports_sql
from askwave.queries.common_sql import CRAWLED_EDGES, VALID_EDGES, TYPED_MATCHES
from askwave.queries.inputs import build_corpus_index
from askwave.sources.tables import TYPED_QUESTIONS
from tests.compare import (
    assert_matches_sql,
    index_by_key,
    collect_rows,
    fetch_sql_rows,
    get_reference_sql,
)
from tests.tables import links, write_tables


def compute_exact_ranks(edges_sql: str, tables_dir: str) -> dict[str, dict[str, float]]:
    """Compute exact personalized PageRank for every source page by matrix inversion."""
    rows = fetch_sql_rows(edges_sql, tables_dir)
    page_index = {
        page: i
        for i, page in enumerate(
            sorted({page for row in rows for page in row.values()})
        )
    }
    adjacency = np.zeros((len(page_index), len(page_index)))
    for row in rows:
        adjacency[page_index[row["src"]], page_index[row["dst"]]] += 1
    ranks = 0.15 * np.linalg.inv(
        np.eye(len(page_index))
        - 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True).clip(1)
    )
    return {source: dict(zip(page_index, ranks[i])) for source, i in page_index.items()}


def test_threshold_search_finds_all_confident_matches(spark, tables_dir):
    matches_df = find_confident_matches(
        TYPED_QUESTIONS.load(spark, tables_dir), build_corpus_index(spark, tables_dir)
    )
    expected_sql = "SELECT query_id, if(confident, qa_id, NULL) AS qa_id, if(confident, score, 0) AS score FROM best"
    assert_matches_sql(
        matches_df.select("query_id", "qa_id", "score"),
        f"WITH {TYPED_MATCHES} {expected_sql}",
        tables_dir,
    )


def test_approx_distinct_counts_are_within_five_percent(spark, tables_dir):
    questions_by_day = defaultdict(list)
    seen_questions = set()
    for row in fetch_sql_rows(reports_sql.SPOKEN_QUESTIONS, tables_dir):
        questions_by_day[row["day"]].append(row["question_processed"])
    estimates = index_by_key(
        collect_rows(reports.approx_distinct_questions(spark, tables_dir)), "day"
    )
    assert estimates.keys() == questions_by_day.keys()
    for day, questions in sorted(questions_by_day.items()):
        seen_questions.update(questions)
        assert estimates[day]["n_questions"] == len(questions)
        assert estimates[day]["distinct_today"] == pytest.approx(
            len(set(questions)), rel=0.05, abs=2
        )
        assert estimates[day]["distinct_so_far"] == pytest.approx(
            len(seen_questions), rel=0.05, abs=2
        )


def test_finds_all_frequent_questions_with_exact_counts(spark, tables_dir):
    counts = Counter(
        row["question_processed"]
        for row in fetch_sql_rows(reports_sql.SPOKEN_QUESTIONS, tables_dir)
    )
    actual = index_by_key(
        collect_rows(reports.approx_frequent_questions(spark, tables_dir)),
        "question_processed",
        "n_asked",
    )
    assert actual == {
        question: n for question, n in counts.items() if n >= 0.003 * counts.total()
    }


def test_gap_quantiles_are_observed_values_within_rank_error(spark, tables_dir):
    exact = index_by_key(
        fetch_sql_rows(audio_sql.PACKET_GAPS, tables_dir), "sender", "gaps"
    )
    estimates = index_by_key(
        collect_rows(audio.approx_packet_gaps(spark, tables_dir)), "sender"
    )
    assert estimates.keys() == exact.keys()
    for sender, gaps in exact.items():
        assert estimates[sender]["n_gaps"] == len(gaps)
        for column, quantile in (("p50_us", 0.5), ("p95_us", 0.95), ("p99_us", 0.99)):
            acceptable_gaps = [
                gap
                for rank, gap in enumerate(gaps, 1)
                if abs(rank - quantile * len(gaps)) <= 0.005 * len(gaps) + 1
            ]
            assert estimates[sender][column] in acceptable_gaps


def test_rerank_after_crawl_is_within_l1_tolerance(spark, tables_dir):
    source = fetch_sql_rows(
        "SELECT min(source_page) AS page FROM source_pages", tables_dir
    )[0]["page"]
    exact = compute_exact_ranks(f"{VALID_EDGES} UNION ALL {CRAWLED_EDGES}", tables_dir)[
        source
    ]
    old_ranks = index_by_key(
        fetch_sql_rows(get_reference_sql(graph.personalized_pagerank), tables_dir),
        "page",
        "rank",
    )
    rows = collect_rows(graph.rerank_after_crawl(spark, tables_dir))
    assert index_by_key(rows, "page", "old_rank") == pytest.approx(
        {page: old_ranks.get(page) for page in exact}
    )
    assert sum(abs(row["new_rank"] - exact[row["page"]]) for row in rows) <= 0.001


def test_random_walks_are_within_tolerance_for_90_percent_of_sources(spark, tables_dir):
    exact = compute_exact_ranks(VALID_EDGES, tables_dir)
    estimates_by_source = defaultdict(dict)
    for row in collect_rows(graph.approx_related_pages(spark, tables_dir)):
        estimates_by_source[row["source_page"]][row["page"]] = row["rank"]

    def is_within_tolerance(source: str) -> bool:
        estimates = estimates_by_source[source]
        cutoff = min(estimates.values()) if len(estimates) == 10 else 0
        candidates = (
            (page, rank) for page, rank in exact[source].items() if page != source
        )
        return all(
            (
                abs(estimates[page] - rank) <= 0.01
                if page in estimates
                else rank <= cutoff + 0.01
            )
            for page, rank in candidates
        )

    sources = {
        row["link"] for row in fetch_sql_rows("SELECT link FROM qa_pairs", tables_dir)
    } & exact.keys()
    assert estimates_by_source.keys() <= sources
    assert all(
        source not in pages and len(pages) <= 10
        for source, pages in estimates_by_source.items()
    )
    assert sum(map(is_within_tolerance, sources)) >= 0.9 * len(sources)


def test_random_walks_weight_duplicate_edges_and_stop_at_dangling_nodes(
    spark, tmp_path
):
    pairs = [
        (qa_id, None, None, link, None)
        for qa_id, link in enumerate(["A", "A", "D", "elsewhere", None])
    ]
    input_dir = write_tables(
        tmp_path, page_links=[*links("AB AB AB AC BD"), ("A", None)], qa_pairs=pairs
    )
    ranks = index_by_key(
        collect_rows(graph.approx_related_pages(spark, input_dir)),
        "source_page position page",
        "rank",
    )
    expected = {
        ("A", 1, "B"): 0.095625,
        ("A", 2, "D"): 0.08128125,
        ("A", 3, "C"): 0.031875,
    }
    assert ranks == pytest.approx(expected, abs=1e-3)


def test_related_pages_are_independent_of_other_sources(spark, tmp_path):
    def get_pages_related_to_a(sources: str) -> dict:
        pairs = [(qa_id, None, None, link, None) for qa_id, link in enumerate(sources)]
        input_dir = write_tables(
            tmp_path / sources,
            page_links=links("AB AC BC BD CA CD DA DB"),
            qa_pairs=pairs,
        )
        return index_by_key(
            collect_rows(
                graph.approx_related_pages(spark, input_dir).filter("source_page = 'A'")
            ),
            "page",
            "rank",
        )

    assert get_pages_related_to_a("A") == get_pages_related_to_a("ABCD")
