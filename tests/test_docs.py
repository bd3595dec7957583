"""Check that every command and query is documented and that the README example runs."""

import re
from pathlib import Path

from casecast.cli import COMMANDS, STREAMS
from casecast.plans.catalog import QUERIES

ROOT = Path(__file__).resolve().parents[1]
README = (ROOT / "README.md").read_text(encoding="utf-8")


def test_every_command_is_documented():
    assert [name for name in [*COMMANDS, *STREAMS] if f"`{name}`" not in README] == []


def test_every_query_is_documented():
    query_docs = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


def test_readme_python_example_runs(spark, sample_dir, capsys, monkeypatch):
    monkeypatch.setattr("casecast.session.build_session", lambda: spark)
    example = re.search(r"```python\n(.*?)```", README, re.DOTALL)[1]
    exec(example.replace('"data"', repr(sample_dir)), {})
    assert re.search("top_entity.*high_cases", capsys.readouterr().out, re.DOTALL)
