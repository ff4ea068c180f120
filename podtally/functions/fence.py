"""Evaluate expensive columns exactly once per row.

Catalyst pushes a filter below the projection that defines the columns it
reads, substituting their definitions.  For a filter on a validation reason
or a bot flag that means the whole parsing or regular-expression chain is
evaluated twice (once in the pushed filter, once in the projection) and the
fused stage can outgrow the 64 KB method limit of generated code.

``with_fenced_columns`` computes the columns inside a one-row ``inline``
generator.  Generated columns are outputs of the generator, so predicates on
them stay above it, and each expression runs once per input row, inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_fenced_columns(df: DataFrame, keep: list[str], columns: list[Column]) -> DataFrame:
    """``df.select(*keep, *columns)`` with ``columns`` evaluated once.

    Every entry of ``columns`` must carry an alias."""
    return df.select(*[F.col(f"`{c}`") for c in keep], F.inline(F.array(F.struct(*columns))))
