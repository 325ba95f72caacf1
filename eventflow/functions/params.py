"""Expressions over the JSON text columns of an event.

``event_params`` holds ``{"event_params": [{"key": k, "value": {...}}, ...]}``:
the parameter array sits inside an object, under a key that repeats the
column name. A null cell, invalid JSON, a bare array (no wrapping object) or
a missing key all give a null array. Only the fields a caller needs are put
in the parse schema, so the JSON reader skips the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SLOTS = ("string_value", "int_value", "float_value", "double_value")
SLOT_TYPES = {"string_value": "string", "int_value": "bigint",
              "float_value": "double", "double_value": "double"}

# Strict JSON: the reader's lenient defaults would accept single quotes.
JSON_OPTIONS = {"allowSingleQuotes": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entry_type(slots: tuple[str, ...] = SLOTS, slot_types: dict[str, str] | None = None) -> str:
    types = slot_types or SLOT_TYPES
    value = ", ".join(f"{s}: {types[s]}" for s in slots)
    return f"struct<key: string, value: struct<{value}>>"


def wrapped_array(col: Column | str, entry: str) -> Column:
    """The array that a cell's JSON object holds under ``event_params``; null when there is none.

    The JSON reader stops after the first value. Read as the only item of an
    array, a cell with more text after its object is invalid, as it should be.
    """
    items = F.from_json(F.concat(F.lit("["), _col(col), F.lit("]")), f"array<struct<event_params: array<{entry}>>>", JSON_OPTIONS)
    only = F.transform(F.array(items), lambda i: F.when(F.size(i) == 1, F.get(i, 0).getField("event_params")))
    return F.get(only, 0)


def param_array(col: Column | str = "event_params", slots: tuple[str, ...] = SLOTS,
                slot_types: dict[str, str] | None = None) -> Column:
    """The parameter array of each event; null when there is none."""
    return wrapped_array(col, entry_type(slots, slot_types))


def param_matches(params: Column, key: str) -> Column:
    """Entries of ``params`` whose key equals ``key`` exactly."""
    return F.filter(params, lambda p: p.getField("key") == F.lit(key))


def single_match_value(matches: Column, key: str, slot: str = "string_value",
                       on_duplicate: str = "error") -> Column:
    """The slot of the one matching entry; null if none.

    Two matches are an error by default, as a scalar subquery would be;
    ``on_duplicate='first'`` takes the first match instead.
    """
    value = F.get(matches, 0).getField("value").getField(slot)
    if on_duplicate == "first":
        return value
    if on_duplicate != "error":
        raise ValueError(f"on_duplicate must be 'error' or 'first', not {on_duplicate!r}")
    return F.when(F.size(matches) > 1,
                  F.raise_error(F.lit(f"more than one '{key}' parameter in one event"))
                  .cast(SLOT_TYPES[slot])).otherwise(value)


def param_lookup(col: Column | str, key: str, slot: str = "string_value",
                 on_duplicate: str = "error") -> Column:
    """One parameter's value per event (parses the cell once per use)."""
    params = param_array(col, slots=(slot,))
    return single_match_value(param_matches(params, key), key, slot, on_duplicate)


def json_scalar(col: Column | str, path: str) -> Column:
    """Scalar at ``path`` of a JSON cell as text; null if the cell is null or invalid JSON, else as ``variant_scalar``."""
    return variant_scalar(F.try_parse_json(_col(col)), path)


def variant_scalar(doc: Column, path: str) -> Column:
    """Scalar at ``path`` of a parsed cell as text.

    Null if the path is absent or the value is JSON null, an object or an
    array. Strings come back unquoted.
    """
    value = F.try_variant_get(doc, path, "variant")
    kind = F.schema_of_variant(value)
    is_scalar = ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))
    return F.when(value.isNotNull() & is_scalar, F.try_variant_get(value, "$", "string"))
