"""The library stands on its own and never overwrites written data."""

import ast
from pathlib import Path

LIBRARY = Path(__file__).resolve().parents[1] / "tallybook"


def _modules():
    return sorted(LIBRARY.rglob("*.py"))


def test_library_never_writes_in_overwrite_mode():
    for path in _modules():
        source = path.read_text()
        assert 'mode("overwrite")' not in source, path
        assert "localCheckpoint" not in source, path
