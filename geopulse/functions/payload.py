"""JSON payload expressions: typed parsing, JSON type tests and encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geopulse.schemas import ENVELOPE_DDL, STATE_DDL

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_envelope(text: Column | str, ddl: str = ENVELOPE_DDL) -> Column:
    """Parse post envelopes; bad input gives nulls, a field of the wrong type
    gives a null field, and unknown fields are ignored."""
    return F.from_json(_col(text), ddl)


def parse_state(text: Column | str) -> Column:
    """Parse a ``{"state", "country"}`` record; numbers and booleans keep their text."""
    return F.from_json(_col(text), STATE_DDL)


def as_variant(text: Column | str) -> Column:
    """Text to a VARIANT, or null when it is not JSON."""
    return F.try_parse_json(_col(text))


def json_type(variant: Column, path: str) -> Column:
    """JSON type name at ``path`` (``OBJECT<...>``, ``ARRAY<...>``, ``STRING``,
    ``BIGINT``, ``VOID`` for JSON null ...), or null when the path is absent."""
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def is_json_object(variant: Column, path: str = "$") -> Column:
    return F.coalesce(json_type(variant, path).startswith("OBJECT"), F.lit(False))


def is_json_string(variant: Column, path: str) -> Column:
    return F.coalesce(json_type(variant, path) == "STRING", F.lit(False))


def json_int(variant: Column, path: str) -> Column:
    """A JSON integer at ``path`` that fits 32 bits, else null (text, fractions)."""
    return F.when(json_type(variant, path).isin(*_INTEGER_TYPES),
                  F.try_variant_get(variant, path, "int"))


def has_top_level_key(variant: Column, key: str) -> Column:
    """True when the value is a JSON object with ``key`` at the top; false for
    anything else, malformed JSON included."""
    keys = F.json_object_keys(F.to_json(variant))
    return F.coalesce(is_json_object(variant) & F.array_contains(keys, key), F.lit(False))


def encode_json(*cols: Column | str) -> Column:
    """Columns to one JSON object text; null fields are left out."""
    return F.to_json(F.struct(*[_col(c) for c in cols]))
