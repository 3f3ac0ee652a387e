"""PII types, with their detection patterns, validation and format-preserving pseudonymisation.

Each ``rewrite`` function takes a string that matches its type's pattern. It returns another valid
value of that type with the same punctuation, or null if the input fails validation.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    date_format,
    floor,
    format_string,
    left,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    substr,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from assaykit.llm.feistel import FeistelCipher, let

# The 73,049 days from 1900 to 2099 are encoded as two-digit mixed-radix numbers.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Regex to date format. Slash-separated dates put the month before the day; dotted dates the reverse.
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"\d\d/\d\d/\d{4}": "MM/dd/yyyy",
    r"\d\d?/\d\d?/\d{4}": "M/d/yyyy",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
    r"\d\d?\.\d\d?\.\d{4}": "d.M.yyyy",
    rf"{_MONTH} \d\d?, \d{{4}}": "MMMM d, yyyy",
    rf"\d\d? {_MONTH} \d{{4}}": "d MMMM yyyy",
}
# One- and two-digit country calling codes are listed explicitly; all others have three digits.
_CALLING_CODE = (
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)
# Country codes by IBAN length, excluding spaces (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_IBAN_OF_KNOWN_LENGTH = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)


@dataclass(frozen=True)
class PiiType:
    """A PII type: a Java regex ``pattern`` without capture groups, and a ``rewrite`` for matches."""

    name: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = zip_with(
        split(text, pattern), replacements, lambda a, b: concat_ws("", a, b)
    )
    return array_join(segments, "")


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a Luhn-valid card number.

    The two-digit network prefix is preserved and the check digit is recomputed.
    """

    def append_check_digit(payload: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            doubled = 2 * digit - when(digit > 4, 9).otherwise(0)
            return when(index % 2 == 0, doubled).otherwise(digit)

        total = aggregate(
            transform(reverse(payload), luhn_term), lit(0), lambda acc, x: acc + x
        )
        return array_append(payload, pmod(-total, lit(10)))

    def rewrite(digits: Column) -> Column:
        is_valid = append_check_digit(F.slice(digits, 1, size(digits) - 1)) == digits
        account = _permute_decimal(F.slice(digits, 3, size(digits) - 3), cipher)
        pseudonym = let(concat(F.slice(digits, 1, 2), account), append_check_digit)
        return when(is_valid, _replace_digits(value, pseudonym))

    return let(_extract_digits(value), rewrite)


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN that passes the mod-97 check.

    Letters are preserved and the check digits are recomputed.
    """
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def build_iban(account: Column) -> Column:
        def mod97_step(remainder: Column, char: Column) -> Column:
            number = conv(char, 36, 10).cast("int")
            return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

        chars = _extract_matches(concat(account, country, lit("00")), "[0-9A-Z]")
        check_digits = 98 - aggregate(chars, lit(0), mod97_step)
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)

    permuted = _replace_digits(
        account, _permute_decimal(_extract_digits(account), cipher)
    )
    return when(build_iban(account) == value, let(permuted, build_iban))


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an SSN with an area of 001 to 899 (except 666) and a non-zero group and serial."""

    def rewrite(parts: Column) -> Column:
        area = parts[0]
        is_valid = (array_min(parts) > 0) & (area < 900) & (area != 666)
        ranks = array(
            area - when(area > 666, 2).otherwise(1), parts[1] - 1, parts[2] - 1
        )
        return when(
            is_valid, let(cipher.permute(ranks, lit([898, 99, 9999])), format_ssn)
        )

    def format_ssn(ranks: Column) -> Column:
        area = ranks[0] + when(ranks[0] >= 665, 2).otherwise(1)
        return format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    return let(split(value, "-").cast("array<int>"), rewrite)


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address, preserving each octet's digit count.

    Valid octets are at most 255 and have no leading zeros.
    """

    def rewrite(octets: Column) -> Column:
        def lookup_by_width(values: list[int]) -> Column:
            return transform(
                octets, lambda octet: lit(values)[F.length(octet.cast("string")) - 1]
            )

        lower_bounds = lookup_by_width([0, 10, 100])
        ranks = zip_with(octets, lower_bounds, lambda octet, low: octet - low)
        permuted = cipher.permute(ranks, lookup_by_width([10, 90, 156]))
        is_valid = (array_max(octets) <= 255) & (format_ip(octets) == value)
        return when(
            is_valid,
            format_ip(zip_with(permuted, lower_bounds, lambda rank, low: rank + low)),
        )

    def format_ip(octets: Column) -> Column:
        return array_join(octets.cast("array<string>"), ".")

    return let(split(value, r"\.").cast("array<int>"), rewrite)


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a valid calendar date in the years 1900 to 2099."""

    def apply_matching_format(
        convert: Callable[[Column, str], Column], source: Column
    ) -> Column:
        formats = _DATE_FORMATS.items()
        return coalesce(
            *[when(value.rlike(f"^{p}$"), convert(source, f)) for p, f in formats]
        )

    def rewrite(day_offset: Column) -> Column:
        high, low = _DAY_RADICES
        ranks = cipher.permute(
            array(floor(day_offset / low), day_offset % low), lit([high, low])
        )
        new_date = let(
            ranks, lambda digits: date_add(lit(_FIRST_DAY), digits[0] * low + digits[1])
        )
        formatted = let(
            new_date, lambda date_col: apply_matching_format(date_format, date_col)
        )
        return when(day_offset.between(0, high * low - 1), formatted)

    return let(
        date_diff(apply_matching_format(try_to_date, value), lit(_FIRST_DAY)), rewrite
    )


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a phone number of 8 to 15 digits.

    The calling code is preserved, so the national number maps the same way with or without it.
    """

    def rewrite(calling_code: Column) -> Column:
        national = substr(value, F.length(calling_code) + 1)
        return concat(
            calling_code,
            _replace_digits(
                national, _permute_decimal(_extract_digits(national), cipher)
            ),
        )

    is_valid = size(_extract_digits(value)).between(8, 15)
    return when(is_valid, let(regexp_extract(value, _CALLING_CODE, 0), rewrite))


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise the local part, mapping ASCII letters to same-case letters and digits to digits."""
    local_part = substring_index(value, "@", 1)
    char_pattern = "[0-9A-Za-z]"

    def get_ascii_base(char: Column) -> Column:
        return (
            when(char >= "a", ord("a")).when(char >= "A", ord("A")).otherwise(ord("0"))
        )

    def rewrite(chars: Column) -> Column:
        ranks = transform(chars, lambda char: F.ascii(char) - get_ascii_base(char))
        n_letters = len(string.ascii_lowercase)
        n_digits = len(string.digits)
        radices = transform(
            chars, lambda char: when(char >= "A", n_letters).otherwise(n_digits)
        )
        permuted = cipher.permute(ranks, radices)
        return zip_with(
            chars, permuted, lambda char, rank: F.char(get_ascii_base(char) + rank)
        )

    pseudonym = replace_matches(
        local_part,
        char_pattern,
        let(_extract_matches(local_part, char_pattern), rewrite),
    )
    return concat(pseudonym, lit("@"), substring_index(value, "@", -1))


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _extract_matches(value, r"\d").cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return replace_matches(value, r"\d", digits.cast("array<string>"))


def _permute_decimal(digits: Column, cipher: FeistelCipher) -> Column:
    return let(
        digits, lambda arr: cipher.permute(arr, array_repeat(lit(10), size(arr)))
    )


# Order matters: if several patterns match at one position, the first takes precedence. A match that
# consumed an adjacent number would fail validation and leave the PII exposed. So IBANs stop at their
# country's length, cards exclude a preceding year, and phone numbers do not extend into a date.
KINDS = (
    PiiType(
        "email",
        r"[\p{L}\d_][\p{L}\d_.%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymise_email,
    ),
    PiiType(
        "iban",
        rf"(?=[A-Z]{{2}}\d\d)(?:{_IBAN_OF_KNOWN_LENGTH})"
        r"|[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}"
        r"(?: (?=[A-Z]{0,2}\d)[A-Z\d]{1,3})?)",
        _pseudonymise_iban,
    ),
    PiiType(
        "card",
        r"\d{13,19}|(?!(?:19|20)\d\d(?:[ -]\d{4}){4})\d{4}(?:[ -]\d{4}){3}"
        r"|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiType("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ip_address),
    PiiType("date", "|".join(_DATE_FORMATS), _pseudonymise_date),
    PiiType(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1 \d{3} \d{3} \d{4}"
        r"|\+[1-9]\d{7,14}|\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ -]?\d){6,12}(?!/\d\d?/\d)",
        _pseudonymise_phone,
    ),
)
