"""Helpers for writing and reading small text files."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path


def write_text_file(
    directory: Path, lines: Iterable[str], name: str = "input.txt"
) -> str:
    """Write the lines to a new file and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(directory / name)


def read_part_file_lines(directory: Path) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    return "".join(
        part.read_text() for part in sorted(directory.glob("part-*"))
    ).splitlines()
