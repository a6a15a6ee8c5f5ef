"""Batch entry points. Each takes a session and paths, writes its output and returns a report."""

from typing import Any

Report = dict[str, Any]
