"""PII detection in a single text. Each mention is resolved to a normalized entity value."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

FEMALE, MALE = "female", "male"
GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

# Common given names by gender and script.
GIVEN_NAMES = {
    (
        FEMALE,
        "LATIN",
    ): "Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth "
    "Emily Emma Fatima Hannah Isabel Jane Jennifer Julia Laura Linda Lucia Maria Marie Mary "
    "Monika Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula",
    (
        MALE,
        "LATIN",
    ): "Ahmed Andreas Antonio Carlos Charles Daniel David Diego François George Hans "
    "Jacques James Javier John Joseph José Juan Klaus Luis Michael Miguel Mohammed Pablo Paul "
    "Peter Pierre Rahul Richard Robert Stefan Thomas William",
    (
        FEMALE,
        "CYRILLIC",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        MALE,
        "CYRILLIC",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    (FEMALE, "GREEK"): "Άννα Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία",
    (MALE, "GREEK"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
# Honorifics by gender; gender-neutral ones are keyed by None.
TITLES = {
    FEMALE: "Frau Madame Miss Mme Mrs Mrs. Ms Ms. Señora Sra. Госпожа Κυρία",
    MALE: "Herr Monsieur Mr Mr. Señor Господин Κύριος",
    None: "Doctor Dr Dr. Mx Mx. Prof Prof. Professor",
}
# Street name suffixes.
STREET_TYPES = "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street"
# Number of trailing digits that identify a phone number, with or without its country code.
PHONE_DIGITS = 10

_NAME_GENDERS = {
    name: key[0] for key, names in GIVEN_NAMES.items() for name in names.split()
}
_TITLE_GENDERS = {
    title: gender for gender, titles in TITLES.items() for title in titles.split()
}
_NAME_PATTERN = r"(?:\p{Lu}')?\p{Lu}\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?(?!\w)"
_UPPERCASE_NAME_PATTERN = r"(?:\p{Lu}')?\p{Lu}{3,61}(?:-\p{Lu}{2,31})?(?!\w)"
_CAPITALIZED = regex.compile(rf"(?<!\w)(?:{_NAME_PATTERN}|{_UPPERCASE_NAME_PATTERN})")
_NAME_START = regex.compile(
    rf"(?<!\w)(\p{{Lu}}\p{{Ll}}{{1,30}}+\.?)(?= ({_NAME_PATTERN})(?: ({_NAME_PATTERN}))?)"
)
_FEMININE_ENDING = re.compile("(?<=ов|ев|ин)а$")


class Mention(NamedTuple):
    """A span in code points. Mentions of equal ``kind`` and ``value`` refer to the same entity."""

    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


def luhn_remainder(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _strip_non_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _normalize_card(text: str) -> str | None:
    return (
        _strip_non_alphanumeric(text)
        if luhn_remainder(_strip_non_alphanumeric(text)) == 0
        else None
    )


def _normalize_iban(text: str) -> str | None:
    return (
        _strip_non_alphanumeric(text)
        if iban_remainder(_strip_non_alphanumeric(text)) == 1
        else None
    )


def _normalize_phone(text: str) -> str | None:
    return (
        _strip_non_alphanumeric(text)[-PHONE_DIGITS:]
        if PHONE_DIGITS <= len(_strip_non_alphanumeric(text)) <= 15
        else None
    )


def _normalize_ip_address(text: str) -> str | None:
    try:
        return str(ipaddress.ip_address(text))
    except ValueError:
        return None


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<!\w)(?<!\d[.,-])(?:{pattern})(?!\w|[.-]\d)", re.ASCII)


_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}")
_DIGIT = re.compile("[0-9]")
_STREET_TYPE = "|".join(STREET_TYPES.split())
# Entity kind -> (pattern, normalizer). A normalizer returns the entity value, or None if invalid.
_NUMERIC_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], str | None]]] = {
    "iban": (
        _compile_with_boundaries(r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?"),
        _normalize_iban,
    ),
    "card": (
        _compile_with_boundaries(
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
        ),
        _normalize_card,
    ),
    "ssn": (
        _compile_with_boundaries(r"(?!000|666|9)\d{3}-\d{2}-\d{4}"),
        _strip_non_alphanumeric,
    ),
    "ipv4": (
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _normalize_ip_address,
    ),
    "ipv6": (
        _compile_with_boundaries(
            r"[\da-fA-F]{4}(?::[\da-fA-F]{0,4}){1,6}:[\da-fA-F]{1,4}"
        ),
        _normalize_ip_address,
    ),
    "phone": (
        _compile_with_boundaries(
            r"(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
            r"|\+\d(?:[ .-]?\(?\d\)?){9,14}"
        ),
        _normalize_phone,
    ),
    "street": (
        _compile_with_boundaries(
            rf"\d{{1,5}}(?: [A-Z][a-z]{{1,30}}){{1,3}}(?= (?:{_STREET_TYPE})\b)"
        ),
        str,
    ),
}


def find_mentions(text: str) -> list[Mention]:
    """Return mentions in text order. On overlap, keep the earliest, then the longest."""
    mentions: list[Mention] = []
    for mention in sorted(
        [*_find_identifiers(text), *_find_names(text)], key=lambda m: (m.start, -m.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def _find_identifiers(text: str) -> Iterator[Mention]:
    if "@" in text:
        yield from (
            Mention(*m.span(), "email", m[0].lower()) for m in _EMAIL.finditer(text)
        )
    if _DIGIT.search(text):
        for kind, (pattern, normalize) in _NUMERIC_DETECTORS.items():
            for match in pattern.finditer(text):
                if value := normalize(match[0]):
                    yield Mention(*match.span(), kind, value)


def _find_names(text: str) -> Iterator[Mention]:
    """Detect person names, then yield every occurrence of them, including uppercase forms."""
    detected_names: dict[str, tuple[str, str, str | None]] = {}
    for words in _NAME_START.findall(text):
        for name, kind, gender in _parse_person_name(*words):
            value = _FEMININE_ENDING.sub("", name) if kind == FAMILY_NAME else name
            for variant in (name, name.upper()):
                detected_names.setdefault(variant, (kind, value, gender))
    for match in _CAPITALIZED.finditer(text) if detected_names else ():
        if match[0] in detected_names:
            yield Mention(*match.span(), *detected_names[match[0]])


def _parse_person_name(
    first: str, second: str, third: str
) -> Iterator[tuple[str, str, str | None]]:
    """Yield (name, kind, gender) for each name part if ``first`` is a title or known given name."""
    is_title = first in _TITLE_GENDERS
    if (
        not (is_title or first in _NAME_GENDERS)
        or second == first
        or second in _TITLE_GENDERS
    ):
        return
    gender = _TITLE_GENDERS[first] if is_title else _NAME_GENDERS[first]
    *given_names, last = filter(
        None, (second, third) if is_title else (first, second, third)
    )
    yield from (
        (name, GIVEN_NAME, _NAME_GENDERS.get(name, gender)) for name in given_names
    )
    if (
        not given_names
        and last in _NAME_GENDERS
        and gender in (None, _NAME_GENDERS[last])
    ):
        yield last, GIVEN_NAME, _NAME_GENDERS[last]
    else:
        yield last, FAMILY_NAME, None
