"""Column expressions shared by the operators."""

from tidemark.functions.expressions import (
    all_keys_present,
    any_key_missing,
    row_digest,
    strict_integer,
    table_order,
)

__all__ = ["all_keys_present", "any_key_missing", "row_digest", "strict_integer", "table_order"]
