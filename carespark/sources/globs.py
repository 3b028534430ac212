"""Spark-style glob patterns, matched one path segment at a time so that traversal can prune non-matching folders.

Patterns support ``*``, ``?``, ``[a-z]``, ``[^a]``, ``{one,other/path}`` and backslash escapes. Each brace
alternative is parsed into a *route*: a tuple of the glob segments left to match below the base folder.
"""

from __future__ import annotations

import fnmatch
import re
from functools import lru_cache

GlobSegments = tuple[str, ...]

_INNERMOST_BRACE_PATTERN = re.compile(r"(?<!\\)\{((?:\\.|[^{}\\])*)\}")


def expand_braces(pattern: str) -> list[str]:
    """Expand brace alternatives into a deduplicated list of brace-free patterns."""
    match = _INNERMOST_BRACE_PATTERN.search(pattern)
    if match is None:
        return [pattern]
    variants = (
        pattern[: match.start()] + alt + pattern[match.end() :]
        for alt in re.split(r"(?<!\\),", match[1])
    )
    return list(
        dict.fromkeys(
            expanded for variant in variants for expanded in expand_braces(variant)
        )
    )


def split(location: str) -> tuple[str, list[GlobSegments]]:
    """Split a location into the base folder before its first wildcard and its routes (empty without a wildcard)."""
    match = re.search(r"[^/]*[*?\[{].*", location, re.DOTALL)
    if match is None:
        return location, []
    return location[: match.start()] or ".", [
        tuple(filter(None, glob.split("/"))) for glob in expand_braces(match[0])
    ]


def is_literal(segment: str) -> bool:
    return not re.search(r"[*?\[\\]", segment)


@lru_cache(maxsize=1024)
def matcher(segment: str) -> re.Pattern:
    """Compile a single glob segment into a regular expression."""

    def to_regex(glob: str) -> str:
        fnmatch_glob = re.sub(
            r"\\(.)",
            lambda m: f"[{m[1]}]" if m[1] in "*?[" else m[1],
            glob.replace("[^", "[!"),
        )
        return fnmatch.translate(fnmatch_glob)

    return re.compile("|".join(map(to_regex, expand_braces(segment))))
