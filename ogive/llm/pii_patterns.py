"""High-precision PII detection using regex patterns and validators."""

import re

_NOT_DIGITS = re.compile("[^0-9]+")


def passes_luhn(number: str) -> bool:
    """Return whether the digits in ``number`` have a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(_NOT_DIGITS.sub("", number))]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


def _digit_count(text: str) -> int:
    return len(_NOT_DIGITS.sub("", text))


def _is_valid_octet(part: str) -> bool:
    significant_digits = part.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or "0") <= 255


# Regex and validator for each PII kind. The email and IP patterns also match incomplete prefixes, which their
# validators reject. This consumes the prefix in one pass instead of retrying the search from each of its characters.
_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda value: "@" in value,
    ),
    "ip": (
        r"[0-9]++(?:(?:\.[0-9]++){3})?",
        lambda value: "." in value and all(map(_is_valid_octet, value.split("."))),
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: 14 <= _digit_count(value) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= _digit_count(value) <= 15,
    ),
}

PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each kind's leftmost non-overlapping matches that pass validation.

    Runs in linear time.
    """
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
