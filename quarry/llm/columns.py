"""Column names that an operator can add without touching those of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_names(frame: DataFrame, *names: str) -> list[str]:
    """The given names, each lengthened until no column of ``frame`` has it."""
    taken = {name.lower() for name in frame.columns}
    spare = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        spare.append(name)
    return spare
