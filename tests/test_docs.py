"""Check that the documentation lists every query and CLI command."""

import re
from pathlib import Path

from pedalpulse.cli import build_parser
from pedalpulse.plans.catalog import QUERIES

ROOT = Path(__file__).parents[1]


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`", (ROOT / "docs" / "queries.md").read_text(), re.MULTILINE
    )
    assert documented == list(QUERIES)


def test_every_command_is_in_readme():
    commands = re.findall(
        r"^ {4}([a-z][a-z-]+)", build_parser().format_help(), re.MULTILINE
    )
    readme = (ROOT / "README.md").read_text()
    assert commands
    assert [command for command in commands if f"`{command}`" not in readme] == []
