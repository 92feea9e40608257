"""Tests for the command-line interface."""

import json

import pytest

from paxlens import cli
from paxlens.catalog import JOBS


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out
