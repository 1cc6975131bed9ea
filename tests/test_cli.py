"""The job registry and the command line."""

from __future__ import annotations

from orderlake.__main__ import main
from orderlake.jobs import registry


def test_list(capsys):
    assert main(["--list"]) == 0
    assert "gold_avg_delivery_time" in capsys.readouterr().out
