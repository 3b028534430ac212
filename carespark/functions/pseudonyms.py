"""Keyed, reversible, format-preserving pseudonymization of identifiers, so that records can still be joined.

Values are encrypted with a ten-round Feistel network over their alphabet, the construction behind
the FFX modes (Bellare, Rogaway and Spies, 2010), with keyed SHAKE-256 as its pseudorandom function. It
is not a certified FF1 or FF3 cipher. It runs in Python on purpose: as a literal in a Spark expression,
the key would leak into query plans and event logs.
"""

from __future__ import annotations

import hashlib
import re
import string
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carespark.session import ship_package

# Characters allowed in non-UID identifiers, and the minimum length worth encrypting.
ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase + ".,^_-"
MIN_CIPHER_LENGTH = 6
_FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class PseudonymKey:
    """A 128-, 192- or 256-bit secret and a 64-bit tweak, both hex-encoded."""

    secret: str = field(repr=False)
    tweak: str = field(repr=False)

    def __post_init__(self):
        if not re.fullmatch(r"([0-9a-fA-F]{16}){2,4}", self.secret):
            raise ValueError("The key must be 128, 192 or 256 bits of hex")
        if not re.fullmatch(r"[0-9a-fA-F]{16}", self.tweak):
            raise ValueError("The tweak must be 64 bits of hex")

    @cached_property
    def material(self) -> bytes:
        return bytes([len(self.secret)]) + bytes.fromhex(self.secret + self.tweak)


def _to_number(text: str, alphabet: str) -> int:
    """Parse ``text`` as an integer in base ``len(alphabet)``, least significant digit first."""
    number = 0
    for character in reversed(text):
        number = number * len(alphabet) + alphabet.index(character)
    return number


def _to_text(number: int, width: int, alphabet: str) -> str:
    characters = []
    for _ in range(width):
        number, digit = divmod(number, len(alphabet))
        characters.append(alphabet[digit])
    return "".join(characters)


@lru_cache(maxsize=1 << 14)
def _feistel_cipher(material: bytes, text: str, alphabet: str, backwards: bool) -> str:
    """Encrypt ``text``, or decrypt it if ``backwards``. Each round adds a keyed hash of one half to the other half."""
    radix, middle = len(alphabet), len(text) // 2
    widths = (middle, len(text) - middle)
    halves = [_to_number(text[:middle], alphabet), _to_number(text[middle:], alphabet)]
    for round_index in (
        reversed(range(_FEISTEL_ROUNDS)) if backwards else range(_FEISTEL_ROUNDS)
    ):
        side = round_index % 2
        message = material + b"%d:%d:%d:%x" % (
            radix,
            len(text),
            round_index,
            halves[1 - side],
        )
        round_hash = int.from_bytes(
            hashlib.shake_256(message).digest(widths[side] + 16), "big"
        )
        halves[side] = (
            halves[side] + (-round_hash if backwards else round_hash)
        ) % radix ** widths[side]
    return _to_text(halves[0], widths[0], alphabet) + _to_text(
        halves[1], widths[1], alphabet
    )


def cipher_value(
    key: PseudonymKey, value: str, is_uid: bool, backwards: bool = False
) -> str:
    """Encrypt a value to its pseudonym, or decrypt a pseudonym if ``backwards`` is set.

    A UID keeps its dots and short components, and each long component maps to the same number of digits.
    Any other value maps to a string of the same length over ``ALPHABET``. Returns ``''`` for a non-UID value
    shorter than ``MIN_CIPHER_LENGTH``, and for any value with a character outside its alphabet.
    """
    if value.strip(string.digits + "." if is_uid else ALPHABET):
        return ""
    if not is_uid:
        return (
            _feistel_cipher(key.material, value, ALPHABET, backwards)
            if len(value) >= MIN_CIPHER_LENGTH
            else ""
        )
    parts = value.split(".")
    return ".".join(
        (
            _feistel_cipher(key.material, p, string.digits, backwards)
            if len(p) >= MIN_CIPHER_LENGTH
            else p
        )
        for p in parts
    )


def _cipher_column(
    key: PseudonymKey, value: Column | str, is_uid: Column | bool, backwards: bool
) -> Column:
    ship_package(SparkSession.active())

    @F.arrow_udf(StringType())
    def cipher(values: pa.Array, uid_flags: pa.Array) -> pa.Array:
        pairs = zip(values.to_pylist(), uid_flags.to_pylist())
        return pa.array(
            [
                text and cipher_value(key, text, uid_flag, backwards)
                for text, uid_flag in pairs
            ],
            pa.string(),
        )

    return cipher(value, F.lit(is_uid))


def pseudonymize(
    key: PseudonymKey, value: Column | str, is_uid: Column | bool = False
) -> Column:
    """Return the pseudonym of each value, preserving nulls."""
    return _cipher_column(key, value, is_uid, backwards=False)


def restored(
    key: PseudonymKey, value: Column | str, is_uid: Column | bool = False
) -> Column:
    """Decrypt each pseudonym to its original value. Empty pseudonyms become null."""
    return _cipher_column(key, F.nullif(value, F.lit("")), is_uid, backwards=True)
