"""Replace personal data (PII) with keyed, format-preserving pseudonyms.

Each value is validated, ranked among all valid values of its format, mapped through a Feistel
permutation and rendered in its original format. Equal values therefore get equal pseudonyms in
every document and distinct values never collide, with no lookup table and no shuffle. Anyone with
the key can reverse the mapping.
"""

import re
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from ipaddress import IPv6Address
from math import prod
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tierwise.llm.feistel import FeistelPermutation
from tierwise.llm.written_dates import (
    ENGLISH_MONTHS,
    FRENCH_MONTHS,
    GERMAN_MONTHS,
    SPANISH_MONTHS,
    DateFormat,
)

# Dates outside this range are not treated as PII.
FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

# Maps (tweak, domain size, rank) to the permuted rank; the tweak identifies the format.
PermuteFn = Callable[[str, int, int], int]

_ALPHABETS = {
    char: alphabet
    for alphabet in (digits, ascii_lowercase, ascii_uppercase)
    for char in alphabet
}
# Longer values are permuted in chunks of this many characters.
_PART_CHARS = 256


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_digits(value: str, new_digits: str) -> str:
    replacements = iter(new_digits)
    return re.sub(r"\d", lambda _: next(replacements), value)


def _match_case(value: str, permuted: str) -> str:
    return "".join(
        new.upper() if old in ascii_uppercase else new
        for old, new in zip(value, permuted)
    )


def _permute_string(
    move: PermuteFn, tweak: str, value: str, alphabets: Sequence[str] = ()
) -> str:
    """Permute a string over per-position alphabets, defaulting to each character's own class."""
    alphabets = [
        *alphabets,
        *(_ALPHABETS.get(char, char) for char in value[len(alphabets) :]),
    ]
    rank = 0
    for char, alphabet in zip(value, alphabets):
        rank = rank * len(alphabet) + alphabet.index(char)
    rank = move(tweak, prod(map(len, alphabets)), rank)
    chars = []
    for alphabet in reversed(alphabets):
        rank, index = divmod(rank, len(alphabet))
        chars.append(alphabet[index])
    return "".join(reversed(chars))


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    digit_sums = (
        sum(divmod(int(digit) * (2 - index % 2), 10))
        for index, digit in enumerate(payload[::-1])
    )
    return str(-sum(digit_sums) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    number = "".join(str(int(char, 36)) for char in f"{account}{country}00")
    return f"{98 - int(number) % 97:02}"


def _permute_card_number(move: PermuteFn, value: str) -> str | None:
    number = _extract_digits(value)
    if not 13 <= len(number) <= 19 or luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = _permute_string(move, "card", number[:-1], [number[0]])
    return _replace_digits(value, payload + luhn_check_digit(payload))


def _permute_iban(move: PermuteFn, value: str) -> str | None:
    compact = value.replace(" ", "")
    country, account = compact[:2], compact[4:]
    if iban_check_digits(country, account) != compact[2:4]:
        return None
    account = _permute_string(move, f"iban {country}", account)
    replacements = iter(country + iban_check_digits(country, account) + account)
    return re.sub(r"\S", lambda _: next(replacements), value)


def _permute_phone_number(move: PermuteFn, value: str) -> str | None:
    """Permute at most the last ten digits, so results match with or without a country code."""
    number = _extract_digits(value)
    if not 8 <= len(number) <= 15:
        return None
    country_match = re.match(r"\+(\d{1,3})\D|\+(\d)|", value)
    prefix_length = max(
        len(country_match[1] or country_match[2] or ""), len(number) - 10
    )
    first_alphabet = (
        digits[2:] if number[prefix_length] in digits[2:] else number[prefix_length]
    )
    return _replace_digits(
        value,
        number[:prefix_length]
        + _permute_string(move, "phone", number[prefix_length:], [first_alphabet]),
    )


def _permute_ssn(move: PermuteFn, value: str) -> str | None:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = map(int, re.split("[ -]", value))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    rank = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    area_group_rank, serial = divmod(move("ssn", 898 * 99 * 9999, rank), 9999)
    area, group = divmod(area_group_rank, 99)
    return _replace_digits(
        value, f"{area + 1 + (area >= 665):03}{group + 1:02}{serial + 1:04}"
    )


def _permute_ipv4_address(move: PermuteFn, value: str) -> str | None:
    """Permute an IPv4 address, preserving each octet's digit count and thus the text length."""
    octets = value.split(".")
    octet_ranges = [
        (range(10), range(10, 100), range(100, 256))[len(octet) - 1] for octet in octets
    ]
    if any(
        int(octet) not in octet_range
        for octet, octet_range in zip(octets, octet_ranges)
    ):
        return None
    alphabets = ["".join(map(chr, octet_range)) for octet_range in octet_ranges]
    permuted = _permute_string(
        move, "ip", "".join(chr(int(octet)) for octet in octets), alphabets
    )
    return ".".join(str(ord(octet)) for octet in permuted)


def _permute_hex(move: PermuteFn, value: str) -> str | None:
    """Permute a hex string, mapping digits to digits and letters to letters.

    Returns None for values with no digits, which are treated as words, such as identifiers in code.
    """
    if not _extract_digits(value):
        return None
    lowercased = value.lower()
    alphabets = [
        "abcdef" if char.isalpha() else _ALPHABETS.get(char, char)
        for char in lowercased
    ]
    return _match_case(
        value, _permute_string(move, "hexadecimal", lowercased, alphabets)
    )


def _permute_ipv6_address(move: PermuteFn, value: str) -> str | None:
    try:
        IPv6Address(value)
    except ValueError:
        return None
    return _permute_hex(move, value)


def _make_date_permuter(
    field_order: str, months: Sequence[str] = (), first_day: int = 1
) -> Callable[[PermuteFn, str], str | None]:
    """Build a date permuter that cycle-walks until the result fits the original value's format.

    Fixed-width formats that can represent any date need only one step.
    """
    date_format = DateFormat(field_order, months, first_day)

    def permute_date(move: PermuteFn, value: str) -> str | None:
        parsed_date = date_format.read(value)
        if parsed_date is None or not FIRST_DATE <= parsed_date <= LAST_DATE:
            return None
        rank = (parsed_date - FIRST_DATE).days
        while True:
            rank = move("date", (LAST_DATE - FIRST_DATE).days + 1, rank)
            if permuted := date_format.write_like(value, FIRST_DATE + timedelta(rank)):
                return permuted

    return permute_date


def _permute_email(move: PermuteFn, value: str) -> str:
    """Permute an email address case-insensitively, preserving its casing and top-level domain."""
    address, dot, tld = value.rpartition(".")
    permuted = _permute_string(
        move, f"email {tld.lower()}", address.encode().lower().decode()
    )
    return _match_case(address, permuted) + dot + tld


def _permute_access_key(move: PermuteFn, value: str) -> str:
    return value[:4] + _permute_string(move, "access key", value[4:])


def _permute_secret(move: PermuteFn, value: str) -> str:
    chunks = (
        value[start : start + _PART_CHARS]
        for start in range(0, len(value), _PART_CHARS)
    )
    return "".join(_permute_string(move, "secret", chunk) for chunk in chunks)


_NUMERIC_DATE_PATTERN = r"\d\d?(?:/\d\d?/|-\d\d?-)\d{4}"
_ENGLISH_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"
_ENGLISH, _GERMAN, _FRENCH, _SPANISH = (
    f"(?:{'|'.join(months)})"
    for months in (ENGLISH_MONTHS, GERMAN_MONTHS, FRENCH_MONTHS, SPANISH_MONTHS)
)
# Maps each PII kind to its regex and its permuter, which returns None if validation fails.
# If several patterns match at the same position, the first valid match is used.
PII_FORMATS = {
    "email": (
        r"(?u:\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8})[A-Za-z]{2,24}",
        _permute_email,
    ),
    "access_key": (
        r"A[KS]IA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}",
        _permute_access_key,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){3,7}(?: \d{1,3})?)",
        _permute_iban,
    ),
    "ip_address": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _permute_ipv4_address),
    "ipv6_address": (
        r"[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7}",
        _permute_ipv6_address,
    ),
    "mac_address": (r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}", _permute_hex),
    "iso_date": (r"\d{4}(?:-\d\d-|/\d\d/)\d\d", _make_date_permuter("ymd")),
    "dotted_date": (r"(?<!\d\.)\d\d?\.\d\d?\.\d{4}", _make_date_permuter("dmy")),
    "slashed_date": (_NUMERIC_DATE_PATTERN, _make_date_permuter("mdy")),
    "day_first_date": (_NUMERIC_DATE_PATTERN, _make_date_permuter("dmy", first_day=13)),
    "day_month_date": (
        rf"{_ENGLISH_DAY_PATTERN}[ -]{_ENGLISH}[ -]\d{{4}}",
        _make_date_permuter("dmy", ENGLISH_MONTHS),
    ),
    "month_day_date": (
        rf"{_ENGLISH}\.? {_ENGLISH_DAY_PATTERN},? \d{{4}}",
        _make_date_permuter("mdy", ENGLISH_MONTHS),
    ),
    "german_date": (
        rf"\d\d?\. {_GERMAN} \d{{4}}",
        _make_date_permuter("dmy", GERMAN_MONTHS),
    ),
    "french_date": (
        rf"(?:1er|\d\d?) {_FRENCH} \d{{4}}",
        _make_date_permuter("dmy", FRENCH_MONTHS),
    ),
    "spanish_date": (
        rf"\d\d? de {_SPANISH} de \d{{4}}",
        _make_date_permuter("dmy", SPANISH_MONTHS),
    ),
    "ssn": (r"\d{3}(?:-\d\d-| \d\d )\d{4}", _permute_ssn),
    "card": (
        r"\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{4,5}",
        _permute_card_number,
    ),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{8,15}|\+\d{1,3}(?:[ -]\d{1,8}){1,5}",
        _permute_phone_number,
    ),
}
# A match must end at a word boundary, unless it is the date part of a timestamp.
_END_BOUNDARY_PATTERN = r"(?:(?!\w)|(?=T\d\d:))"
_PATTERNS = {
    kind: re.compile(f"(?:{pattern}){_END_BOUNDARY_PATTERN}", re.ASCII)
    for kind, (pattern, _) in PII_FORMATS.items()
}
# Secrets are detected only by the name they are assigned to.
_SECRET_NAME_PATTERN = "password|passwd|secret|token|api[_-]?key"
_SECRET_VALUE_PATTERN = r"[\w+/=!@#$%^*~-]{7,}[\w+/=-]"
_CANDIDATE_PATTERN = re.compile(
    rf"""(?<![0-9A-Za-z])(?:(?i:{_SECRET_NAME_PATTERN})["']? ?[=:] ?["']?(?P<secret>{_SECRET_VALUE_PATTERN})|"""
    + "|".join(pattern.pattern for pattern in _PATTERNS.values())
    + ")",
    re.ASCII,
)
# Every candidate contains a match for this pattern, while most texts do not and can be skipped.
_PREFILTER_PATTERN = f"[0-9@]|A[KS]IA|gh[pousr]_|(?i:{_SECRET_NAME_PATTERN})"
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def replace_pii(
    text: str, key: bytes, steps: int = 1
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymised text and its (kind, start, end) spans. ``steps=-1`` reverses it."""

    def permute_rank(tweak: str, domain_size: int, rank: int) -> int:
        return FeistelPermutation(key, tweak, domain_size).step(rank, steps)

    def find_replacement(candidate: re.Match) -> tuple[str, int, str] | None:
        if candidate["secret"]:
            return (
                "secret",
                candidate.start("secret"),
                _permute_secret(permute_rank, candidate["secret"]),
            )
        for kind, pattern in _PATTERNS.items():
            match = pattern.match(text, candidate.start())
            if match and (pseudonym := PII_FORMATS[kind][1](permute_rank, match[0])):
                return kind, match.start(), pseudonym
        return None

    parts, spans, last_end, position = [], [], 0, 0
    while candidate := _CANDIDATE_PATTERN.search(text, position):
        position = candidate.start() + 1
        if replacement := find_replacement(candidate):
            kind, start, pseudonym = replacement
            parts += text[last_end:start], pseudonym
            position = last_end = start + len(pseudonym)
            spans.append((kind, start, last_end))
    return "".join(parts) + text[last_end:], spans


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, recording their kind, start and end in ``spans``.

    Pseudonyms have the same length as the values they replace, so the spans, in code points, apply
    to both the input and output text. As a result, a date maps consistently wherever it has the
    same format, and across fixed-width formats that can represent any date. Values that fail
    validation are left unchanged.

    Rows are processed independently, so duplicate rows and null ids are preserved. A null text
    stays null and has no spans. An existing ``spans`` column is overwritten.
    """
    return _replace_document_pii(docs, key, 1)


def depseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymise` using the same key."""
    return _replace_document_pii(docs, key, -1)


def _replace_document_pii(docs: DataFrame, key: bytes, steps: int) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a key.")

    @arrow_udf("text string, spans array<struct<kind string, start long, end long>>")
    def replace_pii_udf(texts: pa.Array) -> pa.Array:
        may_contain_pii = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
            False
        )
        updated_texts = []
        spans = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(may_contain_pii):
            text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
            text, spans[row] = replace_pii(text, key, steps)
            updated_texts.append(text)
        texts = pc.replace_with_mask(
            texts, may_contain_pii, pa.array(updated_texts, texts.type)
        )
        return pa.StructArray.from_arrays(
            [texts, pa.array(spans, _SPANS_TYPE)], ["text", "spans"]
        )

    result = docs.withColumn("spans", replace_pii_udf(col("text").cast("string")))
    return result.withColumns(
        {"text": result["spans"]["text"], "spans": result["spans"]["spans"]}
    )
