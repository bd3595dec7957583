"""Smoke test for the example in the text operators guide."""

import re
from pathlib import Path

GUIDE_PATH = Path(__file__).resolve().parents[2] / "docs" / "corpus.md"


def test_python_example_runs(spark, sample_dir, capsys, monkeypatch):
    monkeypatch.setattr("casecast.session.build_session", lambda: spark)
    example = re.search(
        r"```python\n(.*?)```", GUIDE_PATH.read_text(encoding="utf-8"), re.DOTALL
    )[1]
    exec(example.replace('"data"', repr(sample_dir)), {})
    assert "only showing top 20 rows" in capsys.readouterr().out
