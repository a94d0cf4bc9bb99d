"""Tests for parsing CLI options into job parameters."""

import inspect
import json

import pytest

from askwave import cli
from askwave.jobs import ranking
from askwave.streaming.runner import Pace


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_help_lists_all_job_parameters(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.parse_args([job.__name__.replace("_", "-"), "--help"])
    help_text = capsys.readouterr().out
    for name in inspect.signature(job).parameters.keys() - {"spark", "pace"}:
        assert f"--{name.replace('_', '-')}" in help_text


def test_converts_option_types_and_applies_defaults():
    job, job_kwargs = cli.parse_args(
        "rank-edge-files --edge-folder in --source-page A --output out --max-steps 20".split()
    )
    assert job is ranking.rank_edge_files
    assert job_kwargs == {
        "edge_folder": "in",
        "source_page": "A",
        "output": "out",
        "damping": 0.85,
        "max_steps": 20,
        "tolerance": 1e-6,
    }


def test_streaming_options_populate_stream_config():
    _, job_kwargs = cli.parse_args(
        "emit-frames --packets-path in --output out --files-per-batch 5".split()
    )
    assert job_kwargs["pace"] == Pace(files_per_batch=5)


def test_service_is_resolved_from_import_path():
    _, job_kwargs = cli.parse_args(
        "transcribe-wav-files --wav-folder in --output out --recognizer json:loads".split()
    )
    assert job_kwargs["recognizer"] is json.loads


def test_missing_required_option_exits_with_error():
    with pytest.raises(SystemExit, match="2"):
        cli.parse_args(["index-corpus", "--pairs-path", "in"])
