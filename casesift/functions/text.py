"""Normalization and matching of free-text names."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    lit,
    regexp_replace,
    replace,
    substring_index,
    trim,
    upper,
    when,
)


def normalize_name(name: Column) -> Column:
    """Trim and uppercase a drug or reaction name for use as a grouping key."""
    return upper(trim(name))


def normalized_name(name: Column) -> Column:
    """Uppercase a name, collapse each run of non-alphanumeric characters to one space, and trim the result."""
    return trim(regexp_replace(upper(name), r"[^\p{L}\p{N}]+", " "))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether `text` contains any of the literal substrings. Return false for null text or an empty list."""
    return coalesce(
        reduce(or_, [text.contains(substring) for substring in substrings], lit(False)),
        lit(False),
    )


def matching_substrings(text: Column, substrings: Iterable[str]) -> Column:
    """Return an array of the substrings that occur in `text`."""
    matches = [
        when(text.contains(substring), substring).otherwise("")
        for substring in substrings
    ]
    return array_remove(array(lit(""), *matches), "")


def normalize_watchlist(watchlist: Iterable[str]) -> list[str]:
    """Uppercase, deduplicate and sort watchlist terms, dropping empty ones."""
    return sorted({term.upper() for term in watchlist if term})


def on_watchlist(name: Column, watchlist: Iterable[str]) -> Column:
    """Check whether a drug name contains a watchlist term, ignoring case and word boundaries."""
    return contains_any(upper(name), normalize_watchlist(watchlist))


def concat_names(names: Column) -> Column:
    """Join an array of names into one searchable string. The NUL separator prevents matches across names."""
    return array_join(names, "\0")


def extracted_file_name(url: Column) -> Column:
    """Return the expected file name inside an archive: the last URL segment with every '.zip' removed."""
    return replace(substring_index(url, "/", -1), lit(".zip"), lit(""))
