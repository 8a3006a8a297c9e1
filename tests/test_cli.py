"""The command-line runner finds jobs by name."""

from __future__ import annotations

import pytest

from tablewright.__main__ import find_job
from tablewright.plans import leaderboards
from tablewright.streaming import run_log_audit


def test_find_job_by_name():
    assert find_job("top_scorers") is leaderboards.top_scorers
    assert find_job("run_log_stream_audit") is run_log_audit.run_log_stream_audit
    with pytest.raises(SystemExit):
        find_job("no_such_job")
