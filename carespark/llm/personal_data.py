"""PII detection: a single Aho-Corasick pass finds anchors, then per-type parsers expand and validate each match."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from string import ascii_letters, digits
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from carespark.llm.corpus import map_texts

_EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
_KEYWORD_SUFFIX_PATTERN = r"(?: (?:number|no\.?|id))?(?: is)?[ :=#]{1,4}"
_WORD_END_PATTERN = "(?![a-z0-9])"


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in digits]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    reversed_digits = _extract_digits(value)[::-1]
    return (
        14 <= len(reversed_digits) <= 19
        and (
            sum(reversed_digits[::2])
            + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
        )
        % 10
        == 0
    )


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def _is_personal_url(url: str) -> bool:
    return bool(
        re.search(
            r"^\w+://[^/@]+@|/(?:~|@|users?/|profiles?/)\w|[?&](?:e?mail|user(?:name|_?id)?)=.",
            url,
        )
    )


class _PiiParser(NamedTuple):
    """Rules for matching one PII type in lowercased text.

    ``pattern`` must match starting at the anchor. If ``left`` is set, the match is extended backwards over those
    characters, and at least one must precede the anchor. A capture group, if present, selects the value that
    follows a keyword.
    """

    anchors: list[str]
    pattern: re.Pattern
    is_valid: Callable[[str], bool] = bool
    left: str = ""


def _make_keyword_parser(
    keywords: list[str], value: str, is_valid: Callable[[str], bool] = bool
) -> _PiiParser:
    return _PiiParser(
        keywords,
        re.compile(
            f"(?<![a-z0-9])(?:{'|'.join(keywords)}){_KEYWORD_SUFFIX_PATTERN}({value}){_WORD_END_PATTERN}"
        ),
        is_valid,
    )


_PARSERS = {
    "email": _PiiParser(
        ["@"], re.compile(r"@[a-z0-9-]+(?:\.[a-z0-9-]+)+"), left=_EMAIL_LOCAL_CHARS
    ),
    "ip": _PiiParser(
        [f".{digit}" for digit in digits],
        re.compile(r"(?:\.[0-9]+){3}"),
        _is_ip,
        digits,
    ),
    "card": _PiiParser(list(digits), re.compile("[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": _PiiParser(
        ["+"],
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
    "masked_email": _PiiParser(
        ["[at]", "(at)", " [at] ", " (at) "],
        re.compile(
            r" ?[\[(]at[\])] ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+"
        ),
        left=_EMAIL_LOCAL_CHARS,
    ),
    "url": _PiiParser(
        ["http://", "https://", "ftp://", "ssh://"],
        re.compile(r"[^\s<>\"']+[\w/=]"),
        _is_personal_url,
    ),
    "dialled": _PiiParser(
        ["tel:", "sms:"],
        re.compile(
            rf"(?<![a-z0-9])...:([0-9](?:[.-]?[0-9]){{6,14}}){_WORD_END_PATTERN}"
        ),
    ),
    "address": _make_keyword_parser(
        ["address", "lives at"],
        r"[0-9]{1,5}(?: [\w.'-]{1,30}){1,4}? (?:street|st|avenue|ave|road|rd|lane|drive)",
    ),
    "iban": _make_keyword_parser(
        ["iban"],
        "[a-z]{2}[0-9]{2}(?:[a-z0-9]{11,30}| [a-z0-9]{4}(?: (?=[a-z]{0,3}[0-9])[a-z0-9]{1,4}){2,7})",
        _is_iban,
    ),
    "ssn": _make_keyword_parser(
        ["ssn", "social security"],
        "(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    ),
    "account": _make_keyword_parser(
        ["account", "acct", "passport", "mrn"], "[a-z]{0,3}[0-9](?:-?[0-9]){5,19}"
    ),
}
PII_TYPES = tuple(_PARSERS)
# PII types that are detected by format alone, without a keyword or URI scheme.
BASE_PII_TYPES = PII_TYPES[:4]


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for type_index, parser in enumerate(_PARSERS.values()):
        for anchor in parser.anchors:
            automaton.add_word(anchor, (type_index, len(anchor), parser))
    automaton.make_automaton()
    return automaton


def spans_in(text: str) -> list[tuple[str, int, int]]:
    """Return the ``(kind, start, end)`` PII spans in a text. Matches of each type are leftmost and non-overlapping.

    A match that fails validation is discarded, and its substrings are not retried.
    """
    # Lowercase only ASCII characters so that offsets are preserved.
    text = text.encode().lower().decode()
    spans, cursors = [], [0] * len(PII_TYPES)
    for anchor_end, (type_index, anchor_length, parser) in _build_automaton().iter(
        text
    ):
        start = anchor_start = anchor_end + 1 - anchor_length
        if anchor_start < cursors[type_index] or not (
            match := parser.pattern.match(text, anchor_start)
        ):
            continue
        while start > cursors[type_index] and text[start - 1] in parser.left:
            start -= 1
        if parser.left and start == anchor_start:
            continue
        start = match.start(1) if match.lastindex else start
        cursors[type_index] = match.end()
        if parser.is_valid(text[start : match.end()]):
            spans.append((start, type_index, match.end()))
    return [
        (PII_TYPES[type_index], start, end) for start, type_index, end in sorted(spans)
    ]


def with_pii_spans(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add a ``spans`` column of PII matches with code point offsets, ordered by start and then by PII type.

    Null and empty texts have no spans. Duplicate rows are preserved.
    """
    schema = "spans array<struct<kind:string,start:int,end:int>>"
    return map_texts(
        docs,
        lambda texts: [list(map(spans_in, texts.to_pylist()))],
        schema,
        keep_text=keep_text,
    )
