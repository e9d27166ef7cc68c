"""Header renaming and name-based column resolution."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOWER_UPPER = re.compile(r"(?<=[a-z])(?=[A-Z])")


def snake_case_name(name: str) -> str:
    """``_`` at every lower-to-upper boundary, then lower case.

    Only that boundary splits, so ``oldbalanceOrg`` becomes ``oldbalance_org``
    and ``newbalanceOrig`` becomes ``newbalance_orig``.
    """
    return _LOWER_UPPER.sub("_", name).lower()


def snake_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[snake_case_name(c) for c in df.columns])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case headers only; spaces and hyphens stay."""
    return df.toDF(*[c.lower() for c in df.columns])


def normalize_header(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class MissingColumnsError(ValueError):
    """Raised with every missing target at once."""


def resolve_columns(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Select the source column of each target (target -> source name).

    Names match if they are equal once trimmed, in lower case and with ``_`` for
    spaces; of several matching columns the leftmost is taken. Where no column
    matches, ``-`` counts as ``_`` too. Other columns are dropped. One error lists all
    targets without a source.
    """
    present = {normalize_header(c).replace("-", "_"): c for c in reversed(df.columns)}
    present |= {normalize_header(c): c for c in reversed(df.columns)}
    missing = [target for target, source in targets.items() if source not in present]
    if missing:
        raise MissingColumnsError(f"no column for {', '.join(missing)} among {', '.join(df.columns)}")
    return df.select(*[F.col(quoted(present[source])).alias(target)
                       for target, source in targets.items()])
