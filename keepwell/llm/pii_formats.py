"""Supported PII formats, with their detection patterns, validators and format-preserving permutations."""

import re
import unicodedata
from collections.abc import Callable, Hashable, Sequence
from datetime import date
from ipaddress import IPv6Address
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

# Maps (value, domain size) to the permuted value in the same domain.
PermuteFn = Callable[[int, int], int]

MONTHS = "January February March April May June July August September October November December".split()
MONTH_NUMBERS = {
    name: number
    for number, month in enumerate(MONTHS, 1)
    for name in (month, month[:3])
}
FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()
# Valid IPv4 octets, keyed by digit count.
OCTETS = {
    width: [str(octet) for octet in range(256) if len(str(octet)) == width]
    for width in (1, 2, 3)
}
# Access key prefixes of widely used services.
KEY_PREFIXES = r"AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|[sr]k_(?:live|test)_|sk-"
# Variable names whose assigned value is treated as a credential.
SECRET_NAMES = r"token|secret|password|passwd|pwd|(?:api|access|private|secret)[_-]?key"
# Maximum number of parts permuted together. Longer values are split into blocks.
BLOCK = 128


class PiiFormat(NamedTuple):
    """A PII format. ``shape`` returns the properties a pseudonym must preserve, or a falsy value for invalid input.

    ``after`` is an optional pattern that must precede the value. ``linked_with`` optionally names another format
    whose pseudonym mapping this one shares.
    """

    pattern: str
    shape: Callable[[str], Hashable]
    permute: Callable[[str, PermuteFn], str]
    after: str = ""
    linked_with: str = ""


def _permute_parts(
    parts: Sequence[str], get_alphabet: Callable[[str], Sequence[str]], step: PermuteFn
) -> list[str]:
    """Permute parts as the digits of a mixed-radix number, leaving those with an empty alphabet unchanged."""
    alphabets = {part: get_alphabet(part) for part in set(parts)}
    permuted = list(parts)
    positions = [pos for pos, part in enumerate(parts) if alphabets[part]]
    for start in range(0, len(positions), BLOCK):
        block = [
            (pos, alphabets[parts[pos]]) for pos in positions[start : start + BLOCK]
        ]
        value = 0
        domain_size = 1
        for pos, alphabet in block:
            value = value * len(alphabet) + alphabet.index(parts[pos])
            domain_size = domain_size * len(alphabet)
        value = step(value, domain_size)
        for pos, alphabet in reversed(block):
            value, digit = divmod(value, len(alphabet))
            permuted[pos] = alphabet[digit]
    return permuted


def _substitution_alphabet(character: str) -> str:
    """Return the substitutes for a letter or digit: those in the same Unicode category and 128-code-point range."""
    if character.isascii():
        return next(
            (
                alphabet
                for alphabet in (digits, ascii_lowercase, ascii_uppercase)
                if character in alphabet
            ),
            "",
        )
    if not character.isalnum():
        return ""
    category = unicodedata.category(character)
    start = ord(character) & ~0x7F
    return "".join(
        char
        for char in map(chr, range(start, start + 0x80))
        if unicodedata.category(char) == category
    )


def _permute_characters(text: str, step: PermuteFn) -> str:
    return "".join(_permute_parts(text, _substitution_alphabet, step))


def _luhn_remainder(number: str) -> int:
    reversed_digits = [
        int(character) for character in reversed(number) if character in digits
    ]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10


def _permute_card(card: str, step: PermuteFn) -> str:
    payload = card[0] + _permute_characters(card[1:-1], step)
    return payload + str(-_luhn_remainder(payload + "0") % 10)


def _iban_check_digits(iban: str) -> str:
    rearranged = iban[4:].replace(" ", "") + iban[:2] + "00"
    return f"{98 - int(''.join(str(int(character, 36)) for character in rearranged)) % 97:02d}"


def _permute_iban(iban: str, step: PermuteFn) -> str:
    account = _permute_characters(iban[4:], step)
    return iban[:2] + _iban_check_digits(iban[:4] + account) + account


def _is_ssn(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _permute_phone(phone: str, step: PermuteFn) -> str:
    """Permute all but the dialling prefix, so a North American number gets the same pseudonym with or without +1."""
    prefix = re.match(r"(?:\+(?:[17]|[0-9][^0-9]*[0-9]))?", phone)[0]
    return prefix + _permute_characters(phone[len(prefix) :], step)


def _permute_ipv4(address: str, step: PermuteFn) -> str:
    return ".".join(
        _permute_parts(address.split("."), lambda octet: OCTETS[len(octet)], step)
    )


def _hex_substitution_alphabet(character: str) -> str:
    return next(
        (
            alphabet
            for alphabet in (digits, "abcdef", "ABCDEF")
            if character in alphabet
        ),
        "",
    )


def _is_ipv6(address: str) -> bool:
    """Return whether the address is valid IPv6 and has a nonzero byte after its first group."""
    try:
        return any(IPv6Address(address).packed[2:])
    except ValueError:
        return False


def _permute_ipv6(address: str, step: PermuteFn) -> str:
    """Permute all but the first group and leading zeros, so compressed and expanded forms map to the same address."""

    def get_alphabet(part: str) -> Sequence[str]:
        if re.fullmatch(":0*[1-9]", part):
            return [part[:-1] + digit for digit in digits[1:]]
        return _hex_substitution_alphabet(part)

    return address[:4] + "".join(
        _permute_parts(re.findall(":0*[1-9]?|.", address[4:]), get_alphabet, step)
    )


def _is_mac_address(address: str) -> bool:
    """Reject likely false positives: hyphenated decimal pairs (timestamps) and all-letter pairs (placeholders)."""
    return any(map(str.isdigit, address)) and not address.replace("-", "").isdigit()


def _permute_mac_address(address: str, step: PermuteFn) -> str:
    return "".join(_permute_parts(address, _hex_substitution_alphabet, step))


def _permute_email(email: str, step: PermuteFn) -> str:
    name, dot, tld = email.rpartition(".")
    return _permute_characters(name, step) + dot + tld


def _parse_date(text: str) -> tuple[date, tuple[str, ...]] | None:
    """Return the date and its three field formats, or None if invalid. Ambiguous dates with slashes are month-first."""
    fields = re.findall(r"\w+", text)
    if len(fields[0]) == 4 and fields[0].isdigit():
        order = ("year", "month", "day")
    elif fields[0] in MONTH_NUMBERS or ("/" in text and int(fields[0]) <= 12):
        order = ("month", "day", "year")
    else:
        order = ("day", "month", "year")
    formats = tuple(
        (
            f"{{{name}:0{len(field)}d}}"
            if field.isdigit()
            else "{name:.3}" if len(field) == 3 else "{name}"
        )
        for name, field in zip(order, fields)
    )
    try:
        return (
            date(
                **{
                    name: MONTH_NUMBERS.get(field) or int(field)
                    for name, field in zip(order, fields)
                }
            ),
            formats,
        )
    except ValueError:
        return None


def _permute_date(text: str, step: PermuteFn) -> str:
    """Permute a date, cycle-walking until the result round-trips through the original format."""
    day, formats = _parse_date(text)
    template = re.sub(r"\w+", "%s", text) % formats
    while True:
        day = date.fromordinal(
            FIRST_DAY + step(day.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1)
        )
        formatted = template.format(
            year=day.year, month=day.month, day=day.day, name=MONTHS[day.month - 1]
        )
        if _parse_date(formatted) == (day, formats):
            return formatted


def _secret_shape(secret: str) -> tuple[str, str | None] | None:
    """Return the known prefix and hex alphabet, if any, or None for a digit-free value that may be a word or name."""
    prefix = re.match(f"(?:{KEY_PREFIXES})?", secret)[0]
    hex_alphabets = (
        digits + letters
        for letters in ("abcdef", "ABCDEF")
        if set(secret) <= set(digits + letters)
    )
    looks_random = set(secret) & set(digits) or (prefix and not secret.islower())
    return (prefix, next(hex_alphabets, None)) if looks_random else None


def _permute_secret(secret: str, step: PermuteFn) -> str:
    prefix, alphabet = shape = _secret_shape(secret)
    while True:
        secret = prefix + "".join(
            _permute_parts(
                secret[len(prefix) :],
                lambda part: alphabet or _substitution_alphabet(part),
                step,
            )
        )
        if _secret_shape(secret) == shape:
            return secret


def _number_pattern(*patterns: str) -> str:
    """Build a regex that matches any of ``patterns`` with ASCII digits, except inside a longer number."""
    return rf"(?<!\d)(?<!\d\.)(?:{'|'.join(patterns)})(?!\.?\d)".replace(r"\d", "[0-9]")


_YEAR = r"(?:19|20)\d\d"
_MONTH = f"(?:{'|'.join(MONTH_NUMBERS)})"
_HEX = "[0-9A-Fa-f]"
# If two formats match at the same position, the first one listed takes precedence. Matches never span lines.
PII_FORMATS = {
    "email": PiiFormat(
        r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+[A-Za-z]{2,}", bool, _permute_email
    ),
    "secret": PiiFormat(
        r"[A-Za-z0-9_+/-]{8,}+(?![\w.%+-]*+@)",
        _secret_shape,
        _permute_secret,
        after=rf"""(?i:{SECRET_NAMES})["']?[ \t]*+[=:][ \t]*+["']?""",
    ),
    "access_key": PiiFormat(
        rf"\b(?:{KEY_PREFIXES})[A-Za-z0-9_-]{{16,}}",
        _secret_shape,
        _permute_secret,
        linked_with="secret",
    ),
    "iban": PiiFormat(
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        lambda iban: _iban_check_digits(iban) == iban[2:4],
        _permute_iban,
    ),
    "ipv6_address": PiiFormat(
        rf"\b(?:[23]{_HEX}{{3}}|(?i:fe80))(?:::?{_HEX}{{1,4}}){{2,7}}(?:::)?(?!:?\w|::)",
        _is_ipv6,
        _permute_ipv6,
    ),
    "mac_address": PiiFormat(
        rf"\b(?<!\b{_HEX}{{2}}[:-]){_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})(?![:-]?\w)",
        _is_mac_address,
        _permute_mac_address,
    ),
    "phone": PiiFormat(
        _number_pattern(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
            r"\+1(?:[ .-]?\d){10}",
            r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ -]?\d){6,12}",
        ),
        lambda phone: 8 <= sum(map(str.isdigit, phone)) <= 15,
        _permute_phone,
    ),
    "card": PiiFormat(
        _number_pattern(
            r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        lambda card: _luhn_remainder(card) == 0,
        _permute_card,
    ),
    "ssn": PiiFormat(
        _number_pattern(r"\d{3}-\d\d-\d{4}"), _is_ssn, _permute_characters
    ),
    "ip_address": PiiFormat(
        _number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        lambda address: all(
            octet in OCTETS[len(octet)] for octet in address.split(".")
        ),
        _permute_ipv4,
    ),
    "date": PiiFormat(
        _number_pattern(
            rf"{_YEAR}(?:-\d\d-|/\d\d/)\d\d",
            rf"\d\d?(?:/\d\d?/|\.\d\d?\.){_YEAR}",
            rf"\d\d? {_MONTH} {_YEAR}",
            rf"\b{_MONTH} \d\d?, {_YEAR}",
        ),
        lambda text: _parse_date(text) is not None,
        _permute_date,
    ),
}
# Every valid value of every format contains a match for this pattern.
PREFILTER_PATTERN = f"[0-9@]|{KEY_PREFIXES}"
