"""Command-line interface: ``python -m askwave <job> --option value``.

Each job is a function. Its parameters become the subcommand's options and its docstring the help text.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from pkgutil import resolve_name
from typing import Any, get_type_hints

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from askwave.jobs import audio, learning, ranking, services, serving, training
from askwave.operators.service_calls import Service
from askwave.session import build_session
from askwave.sources.versions import publish
from askwave.streaming import answers, corpus, frames, monitors, recordings, typed
from askwave.streaming.runner import Pace


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query such as matching.best_match; write the result, or show its first rows."""
    module_name, _, func_name = name.partition(".")
    result_df = resolve_name(f"askwave.queries.{module_name}:{func_name}")(
        spark, data_dir
    )
    if output:
        publish(result_df, output, func_name)
    else:
        result_df.show()


JOBS = (
    training.import_csv,
    training.train_from_csv,
    training.fit_vocabularies,
    training.index_corpus,
    training.refresh_saved_index,
    training.export_corpus,
    training.merge_corpus_edits,
    serving.answer_typed_questions,
    serving.answer_transcripts,
    serving.answer_voice_requests,
    serving.request_fallbacks,
    serving.merge_final_answers,
    serving.write_responses,
    serving.report_days,
    services.transcribe_wav_files,
    services.generate_fallback_replies,
    services.speak_answers,
    services.answer_wav_files,
    learning.learn_match_confidence,
    learning.learn_topics,
    learning.learn_dense_index,
    learning.find_unanswered_themes,
    ranking.rank_edge_files,
    ranking.rank_from_sources,
    ranking.export_source_rankings,
    ranking.compare_sources,
    ranking.start_rank_table,
    ranking.rerank_after_crawl,
    audio.record_wav_files,
    audio.store_frames,
    audio.store_recordings,
    audio.import_wav_files,
    audio.list_pending_transcriptions,
    answers.serve_transcripts,
    answers.settle_fallbacks,
    typed.answer_typed_stream,
    corpus.follow_corpus_edits,
    frames.emit_frames,
    recordings.record_stream,
    recordings.close_open_recordings,
    monitors.monitor_packet_rates,
    monitors.monitor_transcripts,
    query,
)

# Option parsers by parameter type. A service is specified as ``package.module:variable``.
CONVERTERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    Service: resolve_name,
}


def parse_args(
    argv: Sequence[str] | None = None,
) -> tuple[Callable[..., Any], dict[str, Any]]:
    """Parse the command line and return the selected job and its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="askwave", description="Run one of the library's Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)

    kwargs = vars(parser.parse_args(argv))
    job = kwargs.pop("job")
    if "pace" in inspect.signature(job).parameters:
        kwargs["pace"] = Pace(
            **{field.name: kwargs.pop(field.name) for field in fields(Pace)}
        )
    return job, kwargs


def main(argv: Sequence[str] | None = None) -> None:
    job, kwargs = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("askwave").setLevel(logging.INFO)
    result = job(build_session(f"askwave {_to_kebab_case(job.__name__)}"), **kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def _add_options(parser: argparse.ArgumentParser, func: Callable[..., Any]) -> None:
    type_hints = get_type_hints(func)
    for name, parameter in inspect.signature(func).parameters.items():
        if type_hints[name] is SparkSession:
            continue
        if type_hints[name] is Pace:
            _add_options(parser, Pace)
        elif parameter.default is parameter.empty:
            parser.add_argument(
                f"--{_to_kebab_case(name)}",
                type=CONVERTERS[type_hints[name]],
                required=True,
            )
        else:
            default_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            parser.add_argument(
                f"--{_to_kebab_case(name)}",
                type=CONVERTERS[type_hints[name]],
                **default_kwargs,
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
