"""Replace PII with format-preserving pseudonyms.

The valid values of each format are mapped to integers, and a keyed permutation of those integers
selects the pseudonym. The mapping is one-to-one and consistent across documents, and requires no
lookup table or shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator, Sequence
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.corpus import unique_column_name, with_text_columns
from basketlab.llm.feistel import KeyedPermutation

_MONTHS = "January February March April May June July August September October November December".split()
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Valid area, group and serial numbers for US Social Security numbers.
_SSN_FIELD_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_MONTH_PATTERN = "|".join(_MONTHS)
_NUMBER_FORMATS = {
    "iban": r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)",
    "card": r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
    "ipv4": r"\d{1,3}(?:\.\d{1,3}){3}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "date": (
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}"
        rf"|\d\d? (?:{_MONTH_PATTERN}) \d{{4}}|(?:{_MONTH_PATTERN}) \d\d?, \d{{4}}"
    ),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"
    ),
}
_NUMBER_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in _NUMBER_FORMATS.items()
)
_PII_CANDIDATE = re.compile(
    r"(?<!\w)(?P<email>\w[\w.%+-]{0,63}@[\w-]{1,63}(?:\.[\w-]{1,63}){0,8}\.[A-Za-z]{2,24})"
    rf"|(?a:(?<![A-Za-z\d])(?<!\d\.)(?:{_NUMBER_PATTERN})(?!\.?\d))"
)
_COUNTRY_CODE = re.compile(r"\+\d{1,3}(?=\D)|\+\d|")


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize the PII in ``text`` and add or overwrite a ``pii`` column with its spans.

    Only valid candidates are replaced, and always with another valid value:

    - ``card``: passes the Luhn check; the first digit, which identifies the network, is preserved;
    - ``iban``: has correct check digits; the country code is preserved;
    - ``ssn`` and ``ipv4``: every field is in range;
    - ``phone``: North American, or international with 8 to 15 digits; keeps its country code;
    - ``date``: in the years 1900 to 2099, either numeric or with an English month name;
    - ``email``: ASCII letters and digits before the ``@`` are replaced; the domain is preserved.

    Separators, letter case and length are also preserved, so the ``pii`` spans (``kind``,
    ``start``, ``end`` in code points, end exclusive) apply to both the input and the output text.
    Texts are never truncated. Null and empty texts are returned unchanged with an empty list.
    Duplicate rows are retained, and empty input produces an empty result. Anyone with the ``key``
    can recover the original values with :func:`depseudonymize`.
    """
    return _apply_pseudonymizer(documents, Pseudonymizer(key, steps=1))


def depseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymize`, except where adjacent digits make a value ambiguous."""
    return _apply_pseudonymizer(documents, Pseudonymizer(key, steps=-1))


def _apply_pseudonymizer(
    documents: DataFrame, pseudonymizer: Pseudonymizer
) -> DataFrame:
    def rewrite_batch(strings: pa.Array) -> Iterator[tuple]:
        candidate_mask = pc.match_substring_regex(strings, "[0-9@]").to_pylist()
        texts = [
            text.as_py() if is_candidate else None
            for text, is_candidate in zip(strings, candidate_mask)
        ]
        return zip(
            *[pseudonymizer.rewrite(text) if text else (None, []) for text in texts]
        )

    rewritten_col = unique_column_name(documents, "rewritten")
    schema = f"{rewritten_col} string, pii array<struct<kind: string, start: long, end: long>>"
    return (
        with_text_columns(documents, F.make_valid_utf8("text"), schema, rewrite_batch)
        .withColumn("text", F.coalesce(rewritten_col, "text"))
        .drop(rewritten_col)
    )


class Pseudonymizer:
    """Shift each valid PII value ``steps`` positions along its format's keyed permutation cycle."""

    def __init__(self, key: bytes, steps: int) -> None:
        if not key:
            raise ValueError("the pseudonym key must not be empty")
        self._key, self._steps = key, steps

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the rewritten text and a (kind, start, end) span for each replaced value."""
        handlers = {
            "card": self._card,
            "date": self._date,
            "email": self._email,
            "iban": self._iban,
            "ipv4": self._ipv4,
            "phone": self._phone,
            "ssn": self._ssn,
        }
        parts, spans, last_end, pos = [], [], 0, 0
        while match := _PII_CANDIDATE.search(text, pos):
            if pseudonym := handlers[match.lastgroup](match[0]):
                parts += text[last_end : match.start()], pseudonym
                spans.append((match.lastgroup, *match.span()))
                last_end = pos = match.end()
            else:
                pos = match.start() + 1
        return "".join([*parts, text[last_end:]]), spans

    def _permute(
        self, tweak: str, fields: Sequence, alphabets: Sequence[Sequence]
    ) -> list:
        """Encode ``fields`` as a mixed-radix number over ``alphabets``, permute it and decode it."""
        number = 0
        for field, alphabet in zip(fields, alphabets):
            number = number * len(alphabet) + alphabet.index(field)
        domain_size = math.prod(map(len, alphabets))
        number = KeyedPermutation(self._key, tweak, domain_size).shift(
            number, self._steps
        )
        permuted = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]

    def _scramble(self, tweak: str, chars: str) -> str:
        alphabets = [
            string.digits if c.isdigit() else string.ascii_uppercase for c in chars
        ]
        return "".join(self._permute(tweak, chars, alphabets))

    def _email(self, value: str) -> str | None:
        local_part, _, domain = value.partition("@")
        if not _normalize_alphanumeric(local_part):
            return None
        return f"{_apply_original_format(local_part, self._scramble(domain.lower(), _normalize_alphanumeric(local_part)))}@{domain}"

    def _phone(self, value: str) -> str:
        country_code = _COUNTRY_CODE.match(value)[0]
        number = value.removeprefix(country_code)
        return country_code + _apply_original_format(
            number, self._scramble("phone", _normalize_alphanumeric(number))
        )

    def _card(self, value: str) -> str | None:
        digits = _normalize_alphanumeric(value)
        if digits[-1] != luhn_check_digit(digits[:-1]):
            return None
        payload = digits[0] + self._scramble(f"card {digits[0]}", digits[1:-1])
        return _apply_original_format(value, payload + luhn_check_digit(payload))

    def _iban(self, value: str) -> str | None:
        country = value[:2]
        account = _normalize_alphanumeric(value[4:])
        if value[2:4] != _iban_check_digits(country, account):
            return None
        account = self._scramble(f"iban {country}", account)
        return _apply_original_format(
            value, country + _iban_check_digits(country, account) + account
        )

    def _ssn(self, value: str) -> str | None:
        fields = [int(field) for field in value.split("-")]
        if not all(
            field in valid_range
            for field, valid_range in zip(fields, _SSN_FIELD_RANGES)
        ):
            return None
        return "{:03}-{:02}-{:04}".format(
            *self._permute("ssn", fields, _SSN_FIELD_RANGES)
        )

    def _ipv4(self, value: str) -> str | None:
        octet_ranges = [_OCTETS_BY_WIDTH[len(octet)] for octet in value.split(".")]
        octets = [int(octet) for octet in value.split(".")]
        if not all(
            octet in valid_range for octet, valid_range in zip(octets, octet_ranges)
        ):
            return None
        return "{}.{}.{}.{}".format(*self._permute("ipv4", octets, octet_ranges))

    def _date(self, value: str) -> str | None:
        """Cycle-walk the date permutation until the result has the same format as the input."""
        date_format = _infer_date_format(value)
        fields = dict(zip(date_format, re.findall(r"\w+", value)))
        has_month_name = fields["month"] in _MONTHS
        month = (
            _MONTHS.index(fields["month"]) + 1
            if has_month_name
            else int(fields["month"])
        )
        try:
            day = date(int(fields["year"]), month, int(fields["day"]))
        except ValueError:
            return None
        if day.toordinal() not in _DATE_ORDINALS:
            return None
        template = re.sub(r"\w+", "{}", value)
        while True:
            day = date.fromordinal(
                *self._permute("date", [day.toordinal()], [_DATE_ORDINALS])
            )
            fields = {
                name: f"{getattr(day, name):0{width}}"
                for name, width in date_format.items()
            }
            if has_month_name:
                fields["month"] = _MONTHS[day.month - 1]
            pseudonym = template.format(*fields.values())
            if list(_infer_date_format(pseudonym).items()) == list(date_format.items()):
                return pseudonym


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit for a card number payload."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled + sum(map(int, payload[-2::-2]))) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _infer_date_format(value: str) -> dict[str, int]:
    """Return a date's field widths in order. Ambiguous slash dates are read as month-first."""
    fields = re.findall(r"\w+", value)
    if (
        fields[0] in _MONTHS
        or "/" in value
        and len(fields[0]) < 4
        and int(fields[0]) <= 12
    ):
        order = ("month", "day", "year")
    else:
        order = (
            ("year", "month", "day")
            if len(fields[0]) == 4
            else ("day", "month", "year")
        )
    return dict(zip(order, map(len, fields)))


def _normalize_alphanumeric(value: str) -> str:
    return re.sub("[^A-Za-z0-9]", "", value).upper()


def _apply_original_format(original: str, chars: str) -> str:
    """Replace the alphanumerics in ``original`` with ``chars``, preserving case and separators."""
    replacements = iter(chars)
    return re.sub(
        "[A-Za-z0-9]",
        lambda match: (
            next(replacements).lower() if match[0].islower() else next(replacements)
        ),
        original,
    )
