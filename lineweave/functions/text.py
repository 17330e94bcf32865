"""SQL expressions for paths, ids, templates and CSV text."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase


def first_segment(path: str) -> str:
    """Extract the text before the first ``/``, which is the resource of a path or scope."""
    return f"substring_index({path}, '/', 1)"


def last_segment(path: str) -> str:
    """Extract the text after the last ``/``."""
    return f"substring_index({path}, '/', -1)"


def parent_path(path: str) -> str:
    """Extract the text before the last ``/``, or ``''`` if there is none."""
    return f"left({path}, length({path}) - length({last_segment(path)}) - 1)"


def folder_of(path: str) -> str:
    """Extract the prefix up to and including the last ``/``, which matches the same scopes as the full path."""
    return f"left({path}, length({path}) - length({last_segment(path)}))"


def slash_count(path: str) -> str:
    """Count the ``/`` characters in a path."""
    return f"(octet_length({path}) - octet_length(replace({path}, '/', '')))"


def slug(text: str) -> str:
    """Build a lowercase slug, replacing each code point other than an ASCII letter or digit with ``_``."""
    return f"lower(regexp_replace({text}, '[^a-zA-Z0-9]', '_'))"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    translated = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(octet_length({text}) = length({text}), lower({text}), {translated})"


def trim_space(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, r'(?U)\A\s+|\s+\z', '')"


def words(name: str) -> str:
    """Tokenize a name into lowercase words, splitting on separators and camelCase boundaries."""
    return f"transform(regexp_extract_all({name}, '[A-Z]+[a-z0-9]*|[a-z0-9]+', 0), word -> lower(word))"


def normalize_name(name: str) -> str:
    """Lowercase a name and remove separators, so that different naming conventions compare equal."""
    return rf"lower(regexp_replace({name}, r'[^\p{{L}}\p{{N}}]', ''))"


def render_template(template: str, bindings: Mapping[str, str]) -> str:
    """Replace literal tokens sequentially, in the order of ``bindings``."""
    for token, value in bindings.items():
        template = f"replace({template}, '{token}', {value})"
    return template


def deduplicate_by_key(entries: str, key: str) -> str:
    """Deduplicate an array of structs by the field ``key``, keeping the last occurrence."""
    subsequent_keys = f"slice({entries}.{key}, at + 2, size({entries}))"
    return f"filter({entries}, (entry, at) -> NOT array_contains({subsequent_keys}, entry.{key}))"


def csv_cell(text: str) -> str:
    """Format a string as an RFC 4180 field. Null is written as an empty string."""
    quoted = f"""concat('"', replace({text}, '"', '""'), '"')"""
    needs_quoting = " OR ".join(
        f"contains({text}, {char})" for char in ("','", "'\"'", "chr(10)", "chr(13)")
    )
    return f"IF({needs_quoting}, {quoted}, coalesce({text}, ''))"


def csv_line(cells: str) -> str:
    """Format an array of strings as a CSV record, without a line terminator."""
    return f"array_join(transform({cells}, cell_text -> {csv_cell('cell_text')}), ',')"


def set_digest(member: str) -> str:
    """Aggregate any number of distinct values into a fingerprint: 180 bits of the XOR of their SHA-256 hashes."""
    parts = (
        f"bit_xor(bigint(conv(substr(sha2(string({member}), 256), {offset}, 15), 16, 10)))"
        for offset in (1, 16, 31)
    )
    return f"concat_ws(' ', {', '.join(parts)})"


def text_digest(text: str) -> str:
    """Compute a SHA-256 hash truncated to 128 bits, as a compact key for long ids that are only compared or counted."""
    return f"substr(unhex(sha2(string({text}), 256)), 1, 16)"


def format_cells(cells: str) -> str:
    """Format an array of ``key``, ``value`` structs as ``key=value`` pairs delimited by ``|``."""
    return f"array_join(transform({cells}, cell -> concat(cell.key, '=', cell.value)), '|')"
