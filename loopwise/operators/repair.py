"""Repair of category values that differ from a label only in case or white space."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_spelling(value: Column) -> Column:
    """A-Z in lower case, white space (Unicode's, so no-break spaces too) trimmed and each inner run one space."""
    spaced = F.regexp_replace(value, r"(?U)\s+", " ")
    return F.translate(F.trim(spaced), string.ascii_uppercase, string.ascii_lowercase)


def repair_categories(df: DataFrame, labels: Mapping[str, Sequence[str]], status: str = "status") -> DataFrame:
    """Replace each category by the label it fits and add a status.

    ``unknown``: a value fits no label (it stays as it was); else ``repaired``
    if a value changed; else ``clean``.  NULL stays NULL and fits anything.
    """
    fitting = {c: F.when(plain_spelling(F.col(c)).isin(list(names)), plain_spelling(F.col(c))) for c, names in labels.items()}
    unknown, changed = F.lit(False), F.lit(False)
    for c, label in fitting.items():
        unknown = unknown | (F.col(c).isNotNull() & label.isNull())
        changed = changed | F.coalesce(label != F.col(c), F.lit(False))
    verdict = F.when(unknown, "unknown").when(changed, "repaired").otherwise("clean")
    return df.select("*", verdict.alias(status)).withColumns({c: F.coalesce(label, F.col(c)) for c, label in fitting.items()})
