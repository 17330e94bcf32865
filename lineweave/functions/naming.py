"""Naming helpers for lineage resources, bundles and output folders."""

from __future__ import annotations

from datetime import datetime, timezone

from lineweave.functions.text import last_segment, trim_space

# Characters that common file systems forbid in a file name.
FORBIDDEN_IN_FILE_NAMES = r'[<>:"/\\|?*\x00-\x1F]'
# Matches the keyword that identifies a rule file, plus any trailing separators.
RULE_FILE_MARKER = "(?iu)config[-_ ]*"
MAX_FILE_NAME_BYTES = 240


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def run_stamp(run_time: datetime) -> str:
    """Return the 14-digit UTC timestamp that identifies a run's files."""
    return as_utc(run_time).strftime("%Y%m%d%H%M%S")


def timestamp_literal(timestamp: datetime) -> str:
    """Return a SQL timestamp literal that is independent of the session time zone."""
    return f"TIMESTAMP '{as_utc(timestamp).isoformat()}'"


def lineage_name(file_name: str, run_time: datetime) -> str:
    """Derive the lineage resource name from a rule file name, e.g. ``config - Sales.csv`` becomes ``Sales``."""
    stem = rf"regexp_replace({last_segment(file_name)}, r'(?s)\A(\.*[^.].*)\.[^.]*\z', '$1')"
    name = trim_space(f"regexp_replace({stem}, '{RULE_FILE_MARKER}', '')")
    return f"IF(length({name}) < 2, 'Lineage ({run_stamp(run_time)})', {name})"


def sanitize_name(name: str) -> str:
    """Replace characters that are invalid in file names with ``_``."""
    return f"regexp_replace({name}, r'{FORBIDDEN_IN_FILE_NAMES}', '_')"


def bundle_name(resource_name: str, run_time: datetime) -> str:
    """Build the file name of a resource's import ZIP."""
    return f"concat({sanitize_name(resource_name)}, '_{run_stamp(run_time)}.zip')"


def safe_folder_name(name: str, unique_key: str | None = None) -> str:
    """Build a short ASCII folder name from a slug of ``name`` and a hash of ``unique_key`` (default: ``name``)."""
    slug = f"regexp_replace(left({name}, 60), '[^A-Za-z0-9]+', '-')"
    return f"concat({slug}, '-', left(sha2({unique_key or name}, 256), 20))"


def file_name(name: str, extension: str) -> str:
    """Return ``name`` if it is a portable file name, otherwise a generated fallback with the given ``extension``."""
    is_portable = f"{name} = {sanitize_name(name)} AND octet_length({name}) <= {MAX_FILE_NAME_BYTES}"
    return f"IF({is_portable}, {name}, concat({safe_folder_name(name)}, '{extension}'))"
