"""Readers, writers and durable stored tables."""

from tessera.sources.sinks import (
    ReplacingOutput,
    key_value_line,
    six_decimals,
    write_key_value,
    write_lines,
    write_matrix,
    write_ranks,
    write_values,
)
from tessera.sources.storage import BatchStore
from tessera.sources.text import (
    load_table,
    parse_matrix,
    parse_pairs,
    read_lines,
    read_lines_with_offset,
    read_matrix,
    read_pairs,
    read_tagged,
    with_dataset,
)

__all__ = [
    "ReplacingOutput",
    "BatchStore",
    "key_value_line",
    "load_table",
    "parse_matrix",
    "parse_pairs",
    "read_lines",
    "read_lines_with_offset",
    "read_matrix",
    "read_pairs",
    "read_tagged",
    "six_decimals",
    "with_dataset",
    "write_key_value",
    "write_lines",
    "write_matrix",
    "write_ranks",
    "write_values",
]
