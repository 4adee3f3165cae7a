"""Queries a load can run, by query key, and the targets they fill."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from billflow.plans import billing
from billflow.sources.declared import (PEER_AVERAGE_REQUIRED, PEER_AVERAGE_TARGET,
                                       PRIOR_PERIOD_AVERAGE_REQUIRED,
                                       PRIOR_PERIOD_AVERAGE_TARGET, SOURCE_SCHEMAS)
from billflow.sources.tables import SourceTables

Query = Callable[[SourceTables], DataFrame]

QUERIES: dict[str, Query] = {
    "peer_average_q": billing.peer_average,
    "prior_period_average_q": billing.prior_period_average,
}

# Query keys of raw-copy loads: ``source:<table>`` reads one source table as is.
SOURCE_PREFIX = "source:"


def source_copy_query(table: str) -> Query:
    """A query returning every row of a source table with its declared schema."""
    def read(t: SourceTables) -> DataFrame:
        return t.strict(table)
    return read


class Registry(dict):
    """Query keys to queries; ``source:<table>`` keys resolve to raw-copy reads."""

    def __contains__(self, key) -> bool:
        return super().__contains__(key) or (
            isinstance(key, str) and key.startswith(SOURCE_PREFIX)
            and key[len(SOURCE_PREFIX):] in SOURCE_SCHEMAS)

    def __getitem__(self, key: str) -> Query:
        if super().__contains__(key):
            return super().__getitem__(key)
        if key in self:
            return source_copy_query(key[len(SOURCE_PREFIX):])
        raise KeyError(key)


def default_registry() -> Registry:
    return Registry(QUERIES)


@dataclass(frozen=True)
class TargetDefinition:
    table: str
    schema: T.StructType
    required: tuple[str, ...]
    comment: str


# Target of each query key: its default table name, schema, NOT NULL columns and comment.
TARGETS: dict[str, TargetDefinition] = {
    "peer_average_q": TargetDefinition(
        "peer_average", PEER_AVERAGE_TARGET, tuple(PEER_AVERAGE_REQUIRED),
        "Daily peer-group average per open consumption review."),
    "prior_period_average_q": TargetDefinition(
        "prior_period_average", PRIOR_PERIOD_AVERAGE_TARGET,
        tuple(PRIOR_PERIOD_AVERAGE_REQUIRED),
        "Daily prior-period average per open consumption review."),
}
