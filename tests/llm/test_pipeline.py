"""Tests that each pipeline stage removes exactly the rows it targets. All documents are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from askwave.llm.tables import BENCHMARK, DOCUMENTS
from tests.compare import collect_rows
from tests.llm.texts import generate_sentences, table


def write_inputs(
    spark, data_dir: str, documents: list[tuple], benchmark_items: list[tuple]
) -> None:
    for input_table, rows in ((DOCUMENTS, documents), (BENCHMARK, benchmark_items)):
        table(spark, rows, input_table.schema).write.parquet(input_table.path(data_dir))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng, data_dir = random.Random(0), str(tmp_path)
    benchmark_text = generate_sentences(rng, 30)
    clean = [
        (n, generate_sentences(rng, 100), "north", ("a", "b", "b", None)[n % 4], None)
        for n in range(80)
    ]
    unidentified = [
        (100, generate_sentences(rng, 100, "unknown"), None, "a", 1),
        (101, None, "north", "a", 0),
        (102, "", None, None, 0),
    ]
    duplicates = [
        (200, *clean[0][1:]),
        (201, clean[1][1] + " Ja.", *clean[1][2:]),
        clean[2],
    ]
    contaminated = [
        (
            300,
            f"{generate_sentences(rng, 100)} {benchmark_text.upper().replace('Ø', 'ø')}",
            "north",
            "a",
            None,
        )
    ]
    write_inputs(
        spark,
        data_dir,
        clean + unidentified + duplicates + contaminated,
        [(1, benchmark_text.lower())],
    )

    docs, id_counts_by_stage = spark.read.parquet(DOCUMENTS.path(data_dir)), []
    columns = set(docs.columns)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert set(docs.columns) == columns
        id_counts_by_stage.append(Counter(row["doc_id"] for row in collect_rows(docs)))

    assert id_counts_by_stage[:3] == [
        Counter(row[0] for row in rows)
        for rows in (clean + duplicates + contaminated, clean + contaminated, clean)
    ]
    assert id_counts_by_stage[3] == id_counts_by_stage[4]
    assert Counter(row["source"] for row in collect_rows(docs)) == {
        "a": 40,
        "b": 40,
        None: 40,
    }
    assert len({row["shard"] for row in collect_rows(docs)}) > 50


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_inputs(spark, str(tmp_path), [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "text", "lang", "source", "n_chars", "shard"],
        0,
    )
