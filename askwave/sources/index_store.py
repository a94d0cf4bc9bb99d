"""Save an index as Parquet tables and load it without refitting."""

from __future__ import annotations

from dataclasses import asdict, fields
from functools import partial

from pyspark.sql import SparkSession

from askwave.operators.index import Index, IndexSettings
from askwave.operators.search import SearchTables
from askwave.plans.parallel import run_concurrently
from askwave.sources.versions import Version, get_current_version, new_version


def save_index(index: Index, path: str) -> None:
    """Atomically replace the index under ``path``. Readers see the previous index until the write commits."""
    with new_version(index.rows.sparkSession, path) as version:
        add_index(version, index)


def add_index(version: Version, index: Index) -> Index:
    """Write an index to a version, which may also contain other results, and return the stored index.

    Tables already in the version, such as those of an index fitted with ``keep=version.write``, are skipped.
    """
    tables = {
        "rows": index.rows,
        "question_vocabulary": index.vocabulary,
        "answer_vocabulary": index.answer_vocabulary,
        "applied_edits": index.applied_edits,
        **vars(index.questions),
    }
    tables = {name: table for name, table in tables.items() if table is not None}
    missing_tables = tables.keys() - version.tables.keys()
    run_concurrently(
        version.spark,
        *(partial(version.write, name, tables[name]) for name in missing_tables),
    )
    version.facts["index"] = {
        "settings": asdict(index.settings),
        "n_rows": index.n_rows,
        "first_qa_id": index.first_qa_id,
        "tables": list(tables),
    }
    return _read_index(version)


def load_index(spark: SparkSession, path: str) -> Index:
    """Load the index saved under ``path``. Fails if the index or any of its files is missing."""
    version = get_current_version(spark, path)
    if "index" not in version.facts:
        raise FileNotFoundError(f"{version.folder} holds no index")
    version.require_intact(*version.facts["index"]["tables"])
    return _read_index(version)


def _read_index(version: Version) -> Index:
    metadata = version.facts["index"]
    tables = {name: version.read(name) for name in metadata["tables"]}
    return Index(
        settings=IndexSettings(**metadata["settings"]),
        n_rows=metadata["n_rows"],
        first_qa_id=metadata["first_qa_id"],
        rows=tables["rows"],
        vocabulary=tables["question_vocabulary"],
        answer_vocabulary=tables["answer_vocabulary"],
        questions=SearchTables(*(tables[field.name] for field in fields(SearchTables))),
        applied_edits=tables.get("applied_edits"),
    )
