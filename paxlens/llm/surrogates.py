"""Keyed surrogate values that preserve an entity's kind, gender, script and format."""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
import string
import unicodedata
from collections.abc import Sequence

from paxlens.llm import entities
from paxlens.llm.entities import FAMILY_NAME, FEMALE, GIVEN_NAME, MALE

# After this many collisions, allow a longer surrogate to enlarge the format's value space.
ATTEMPTS_PER_FORMAT = 3

# Synthetic name parts by script: consonants, vowels and suffixes by gender (None for family names).
_PHONEMES_BY_SCRIPT = {
    "LATIN": ("bdfgklmnprstv", "aeiou", {FEMALE: "na", MALE: "ro", None: "son"}),
    "CYRILLIC": ("бвгдклмнпрст", "аеиоу", {FEMALE: "на", MALE: "мир", None: "нов"}),
    "GREEK": ("βγδκλμνπρστ", "αειο", {FEMALE: "νία", MALE: "νος", None: "ρου"}),
}


class _KeyedRandom:
    """Deterministic RNG seeded from a secret key and seed values; unpredictable without the key."""

    def __init__(self, key: bytes, *seed_parts: object):
        self._state = hmac.digest(
            key, "\0".join(map(str, seed_parts)).encode(), "sha256"
        )

    def choice(self, options: Sequence):
        self._state = hashlib.sha256(self._state).digest()
        return options[int.from_bytes(self._state[:8]) % len(options)]

    def like(self, text: str) -> str:
        """Randomize digits and letters, preserving character class, script and case."""
        return "".join(self.choice(_get_same_class_chars(char)) for char in text)


def _get_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _get_same_class_chars(char: str) -> Sequence[str]:
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if char in alphabet:
            return alphabet
    if not char.isalnum():
        return char
    block_start = ord(char) // 32 * 32
    char_class = (_get_script(char), unicodedata.category(char))
    candidates = map(chr, range(block_start, block_start + 32))
    return [
        c for c in candidates if (_get_script(c), unicodedata.category(c)) == char_class
    ]


def generate_surrogate(
    key: bytes, kind: str, value: str, gender: str | None, attempt: int
) -> str:
    """Generate an entity's surrogate for ``attempt``, in the same normalized form as ``value``."""
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_FORMAT
    match kind:
        case "email":
            # Addresses that share a domain map to the same surrogate domain.
            local_part, _, domain = value.partition("@")
            host, _, tld = domain.rpartition(".")
            return f"{rng.like(local_part + '0' * extra_length)}@{_KeyedRandom(key, host).like(host)}.{tld}"
        case "phone":
            return ("0" if value[0] == "0" else rng.choice("23456789")) + rng.like(
                value[1:]
            )
        case "ssn":
            parts = (rng.choice(range(1, end)) for end in (666, 100, 10_000))
            return "{:03}{:02}{:04}".format(*parts)
        case "card":
            payload = value[0] + rng.like(value[1:-1])
            return f"{payload}{-entities.luhn_remainder(payload + '0') % 10}"
        case "iban":
            country, account = value[:2], rng.like(value[4:])
            return f"{country}{98 - entities.iban_remainder(f'{country}00{account}'):02}{account}"
        case "ipv4":
            ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
            octet_ranges = (
                range(1, 255) if extra_length else ranges[len(octet)]
                for octet in value.split(".")
            )
            return ".".join(str(rng.choice(options)) for options in octet_ranges)
        case "ipv6":
            suffix = re.sub(r"\w", lambda _: rng.choice("123456789abcdef"), value[1:])
            return str(ipaddress.ip_address(value[0] + suffix))
        case "street":
            number, *words = value.split()
            house_number = rng.choice("123456789") + rng.like(number[1:])
            return " ".join(
                [
                    house_number,
                    *(_generate_name(key, rng, word, None, attempt) for word in words),
                ]
            )
    return _generate_name(
        key, rng, value, gender if kind == GIVEN_NAME else None, attempt
    )


def _generate_name(
    key: bytes, rng: _KeyedRandom, name: str, gender: str | None, attempt: int
) -> str:
    """Map a known name through a keyed permutation; synthesize a name if unknown or on retry."""
    script = _get_script(name[0])
    known_names = entities.GIVEN_NAMES.get((gender, script), "").split()
    if name in known_names and not attempt:
        known_names.sort(
            key=lambda candidate: hmac.digest(key, candidate.encode(), "sha256")
        )
        return known_names[known_names.index(name) - 1]
    if script not in _PHONEMES_BY_SCRIPT:
        return rng.like(name + name[-1] * attempt)
    consonants, vowels, suffixes = _PHONEMES_BY_SCRIPT[script]
    syllables = range(2 + attempt // 2)
    stem = "".join(rng.choice(consonants) + rng.choice(vowels) for _ in syllables)
    return (stem + suffixes[gender]).capitalize()


def in_format(mention: str, kind: str, value: str, surrogate: str) -> str:
    """Format a surrogate to match ``mention``, the original text of the entity ``value``."""
    if kind in ("phone", "ssn", "card", "iban"):
        remaining = list(surrogate)
        formatted = [
            remaining.pop() if char.isalnum() and remaining else char
            for char in reversed(mention)
        ]
        return "".join(reversed(formatted))
    if kind == "email":
        case_template = mention.rjust(len(surrogate))
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(case_template, surrogate)
        )
    if mention.isupper():
        value, surrogate = value.upper(), surrogate.upper()
    return surrogate + mention.removeprefix(value) if kind == FAMILY_NAME else surrogate
