"""Access to the SQL files shipped beside the operators."""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """Text of ``name``.sql inside ``package`` (e.g. ``sessionlens.operators``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
