"""Helpers for text spans: arrays of structs with `kind` and code point offsets `start` and `end`."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries. End offsets are exclusive."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return columns for the `base` spans' per-kind counts and SHA-256, and all spans formatted."""
    base_spans = F.filter(spans, lambda span: span["base"])

    def count_by_kind(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *(count_by_kind(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
