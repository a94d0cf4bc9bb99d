"""DuckDB reference SQL for the graph queries."""

from askwave.queries.common_sql import graph, pagerank_ctes
from askwave.queries.reports_sql import LINK_USAGE

PER_SOURCE_RESTARTS = """
    SELECT DISTINCT source_page AS run, 0.85::DOUBLE AS d, source_page AS page, 1::DOUBLE AS weight
    FROM source_pages WHERE source_page IS NOT NULL"""

POSITION = "(row_number() OVER (PARTITION BY run ORDER BY round(rank, 12) DESC, page))::INT AS position"

VERTICES = f"WITH {graph()} SELECT page FROM pages"

DEGREES = """
    degrees AS (
        SELECT page, coalesce(outlinks, []) AS outlinks, coalesce(len(outlinks), 0) AS out_degree,
               coalesce(n_in, 0) AS in_degree
        FROM pages
        LEFT JOIN (SELECT src AS page, list(dst ORDER BY dst) AS outlinks FROM edges GROUP BY src) USING (page)
        LEFT JOIN (SELECT dst AS page, count(*) AS n_in FROM edges GROUP BY dst) USING (page))"""

ADJACENCY_LISTS = f"WITH {graph()}, {DEGREES} SELECT * FROM degrees"

GRAPH_SUMMARY = f"""
WITH {graph()}, {DEGREES}
SELECT count(*) AS n_pages, (SELECT count(*) FROM edges) AS n_edges, (SELECT count(*) FROM links) AS n_distinct_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_links,
       count(*) FILTER (out_degree = 0) AS n_dangling, count(*) FILTER (in_degree = 0) AS n_unlinked,
       coalesce(max(out_degree), 0) AS max_out_degree, coalesce(max(in_degree), 0) AS max_in_degree,
       (SELECT count(*) FROM page_links WHERE src IS NULL OR dst IS NULL) AS n_ignored
FROM degrees"""

REACHABLE_PAGES = f"""
WITH RECURSIVE {graph()},
reached (source_page, page, hops) USING KEY (source_page, page) AS (
    SELECT DISTINCT source_page, source_page, 0 FROM source_pages JOIN pages ON page = source_page
    UNION ALL
    SELECT DISTINCT f.source_page, dst, f.hops + 1 FROM reached f JOIN links ON f.page = src
    WHERE NOT EXISTS (FROM recurring.reached r WHERE r.source_page = f.source_page AND r.page = dst))
SELECT * FROM reached"""

INITIAL_RANKS = f"""
WITH {graph()} SELECT page, if(page = (SELECT min(source_page) FROM source_pages), 1, 0)::DOUBLE AS rank FROM pages"""

PERSONALIZED_PAGERANK = f"WITH RECURSIVE {pagerank_ctes()} SELECT page, rank, iterations, converged FROM ranks"

MULTI_SOURCE_PAGERANK = f"""
WITH RECURSIVE {pagerank_ctes(PER_SOURCE_RESTARTS)} SELECT run AS source_page, page, rank, iterations, converged FROM ranks"""

PAGERANK_CONVERGENCE = f"""
WITH RECURSIVE {pagerank_ctes(PER_SOURCE_RESTARTS)}
SELECT run AS source_page, step, max_change, total_rank, n_reached, converged FROM trace"""

RANK_MASS = f"""
WITH RECURSIVE {pagerank_ctes(PER_SOURCE_RESTARTS)} SELECT run AS source_page, sum(rank) AS total_rank FROM ranks
GROUP BY run"""

TOP_PAGES_PER_SOURCE = f"""
WITH RECURSIVE {pagerank_ctes(PER_SOURCE_RESTARTS, max_steps=50)}
SELECT run AS source_page, {POSITION}, page, rank FROM ranks QUALIFY position <= 3"""

COMPARE_SOURCE_PAGES = f"""
WITH RECURSIVE {pagerank_ctes(f"{PER_SOURCE_RESTARTS} ORDER BY run LIMIT 2", max_steps=20)}
SELECT page, a.run AS source_a, b.run AS source_b, a.rank AS rank_a, b.rank AS rank_b
FROM ranks a JOIN ranks b USING (page) WHERE a.run < b.run"""

DAMPING_SWEEP_RESTARTS = """
    SELECT run, run / 100 AS d, (SELECT min(source_page) FROM source_pages) AS page, 1::DOUBLE AS weight
    FROM (SELECT unnest([50, 70, 85, 90]) AS run)"""

DAMPING_SWEEP = f"""
WITH RECURSIVE {pagerank_ctes(DAMPING_SWEEP_RESTARTS)}
SELECT run AS damping_pct, {POSITION}, page, rank, total_rank, iterations, converged FROM ranks QUALIFY position <= 5"""

RANK_CONTRIBUTIONS = f"""
WITH RECURSIVE {pagerank_ctes()}
SELECT src, dst, n_links, rank * share AS contribution,
       rank * share / sum(rank * share) OVER (PARTITION BY dst) AS inflow_share
FROM links JOIN ranks ON page = src WHERE rank > 0"""

RANK_RESIDUALS = f"""
WITH RECURSIVE {pagerank_ctes()},
inflows AS (SELECT dst AS page, sum(rank * share) AS received FROM links JOIN ranks ON page = src GROUP BY dst)
SELECT page, coalesce(received, 0) AS inflow, 0.85 * inflow + 0.15 * coalesce(weight, 0) AS next_rank,
       if(abs(next_rank - rank) >= 1e-12, abs(next_rank - rank), 0) AS change
FROM ranks LEFT JOIN inflows USING (page) LEFT JOIN restarts USING (page)"""

WRITE_RANKS = f"WITH RECURSIVE {pagerank_ctes()} SELECT page, printf('%.6f', rank)::DOUBLE AS rank FROM ranks"

DEMAND_WEIGHTED_RESTARTS = f"""
    SELECT 0 AS run, 0.85::DOUBLE AS d, page, coalesce(n_served / nullif(sum(n_served) OVER (), 0), 0) AS weight
    FROM pages LEFT JOIN ({LINK_USAGE}) ON link = page"""

DEMAND_WEIGHTED_PAGERANK = f"""
WITH RECURSIVE {pagerank_ctes(DEMAND_WEIGHTED_RESTARTS)} SELECT page, weight, rank, iterations FROM ranks
JOIN restarts USING (page)"""

RANK_TRAPS = f"""
WITH RECURSIVE {pagerank_ctes()},
draining AS (
    SELECT page FROM pages ANTI JOIN links ON page = src
    UNION SELECT src FROM draining JOIN links ON page = dst),
reach AS (
    SELECT src AS page, dst AS other FROM links ANTI JOIN draining ON src = page
    UNION SELECT page, dst FROM reach JOIN links ON other = src),
trapped AS (
    SELECT a.page, min(a.other) AS trap, count(*) AS n_pages
    FROM reach a LEFT JOIN reach b ON a.page = b.other AND a.other = b.page
    GROUP BY a.page HAVING count(b.page) = count(*)),
entering AS (
    SELECT trap, sum(n_links)::BIGINT AS n FROM links JOIN trapped ON dst = page
    WHERE src NOT IN (SELECT page FROM trapped) GROUP BY trap)
SELECT page, trap, n_pages, coalesce(n, 0) AS n_entering, sum(rank) OVER (PARTITION BY trap) AS trap_rank
FROM trapped JOIN ranks USING (page) LEFT JOIN entering USING (trap)"""
