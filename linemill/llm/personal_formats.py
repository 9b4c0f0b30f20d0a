"""Supported PII formats and how each is detected, parsed and formatted for pseudonymisation."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    reverse,
    split,
    substr,
    substring,
    transform,
    translate,
    try_to_date,
    when,
    zip_with,
)

from linemill.llm.corpus import let
from linemill.llm.feistel import field


def interleave(segments: Column, replacements: Column) -> Column:
    """Rejoin the segments of a split string, substituting the next replacement for each separator."""
    return array_join(
        zip_with(segments, replacements, lambda x, y: concat_ws("", x, y)), ""
    )


@dataclass(frozen=True)
class PiiFormat:
    """A ``kind`` of PII matched by the regex ``pattern``, whose ``parts`` are permuted together.

    The base class treats each part as one character. Digits map to digits and letters keep their case.
    """

    kind: str
    pattern: str
    parts: str = r"\d+"

    def is_valid(self, value: Column) -> Column:
        """Return whether a regex match is a valid value of this format."""
        return lit(True)

    def read(self, value: Column) -> Column:
        """Parse the value into an array of `field`s."""
        parts = regexp_extract_all(value, lit(self.parts), 0)
        return transform(parts, lambda part, index: self._field(part, index))

    def write(self, value: Column, numbers: Column) -> Column:
        """Replace the value's fields with ``numbers``, preserving its formatting."""
        parts = transform(numbers, lambda number, index: self._part(number, index))
        return interleave(split(value, self.parts), parts)

    def _field(self, part: Column, index: Column) -> Column:
        base_char = when(part >= "a", "a").when(part >= "A", "A").otherwise("0")
        return field(
            F.ascii(part), F.ascii(base_char), when(part >= "A", 26).otherwise(10)
        )

    def _part(self, number: Column, index: Column) -> Column:
        return F.char(number)


class NorthAmericanPhone(PiiFormat):
    """North American phone format that keeps valid area codes and exchanges starting with 2 to 9."""

    def _field(self, part, index):
        code = F.ascii(part)
        leading = when(part >= "2", field(code, ord("2"), 8)).otherwise(
            field(code, ord("0"), 2)
        )
        return when(index.isin(0, 3), leading).otherwise(super()._field(part, index))


class PaymentCard(PiiFormat):
    """Card format that preserves the first (network) digit and recomputes the Luhn check digit."""

    def is_valid(self, value):
        return self._with_check_digit(value) == value

    def write(self, value, numbers):
        return let(super().write(value, numbers), self._with_check_digit)

    def _with_check_digit(self, value: Column) -> Column:
        def apply_luhn_weight(digit: Column, index: Column) -> Column:
            doubled = translate(digit, "0123456789", "0246813579")
            return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

        payload = left(value, length(value) - 1)
        digits = transform(
            reverse(regexp_extract_all(payload, lit(r"\d"), 0)), apply_luhn_weight
        )
        check_digit = aggregate(
            digits, lit(0), lambda acc, digit: pmod(acc - digit, 10)
        )
        return concat(payload, check_digit.cast("string"))


class BankAccount(PiiFormat):
    """IBAN format that preserves the country code and recomputes the two check digits."""

    def is_valid(self, value):
        return self._with_check_digits(value) == value

    def write(self, value, numbers):
        return let(super().write(value, numbers), self._with_check_digits)

    def _with_check_digits(self, value: Column) -> Column:
        def update_mod97(acc: Column, char: Column) -> Column:
            shifted = acc * when(char >= "A", 100).otherwise(10)
            return (shifted + conv(char, 36, 10).cast("int")) % 97

        country = substring(value, 1, 2)
        account = substr(value, lit(5))
        chars = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
        check_digits = format_string(
            "%02d", 98 - aggregate(chars, lit(0), update_mod97)
        )
        return concat(country, check_digits, account)


class IpAddress(PiiFormat):
    """IPv4 format that keeps each octet within 0 to 255 and preserves its number of digits."""

    def _field(self, part, index):
        extra_digits = length(part) - 1
        return field(
            part, lit([0, 10, 100])[extra_digits], lit([10, 90, 156])[extra_digits]
        )

    def _part(self, number, index):
        return number.cast("string")


class SocialSecurityNumber(PiiFormat):
    """SSN format that keeps every part non-zero and the area number below 900, excluding 666."""

    def _field(self, part, index):
        number = part.cast("int")
        dense_number = when((index == 0) & (number > 666), number - 1).otherwise(number)
        return field(dense_number, 1, lit([898, 99, 9999])[index])

    def _part(self, number, index):
        valid_number = when((index == 0) & (number >= 666), number + 1).otherwise(
            number
        )
        return lpad(valid_number.cast("string"), lit([3, 2, 4])[index], "0")


@dataclass(frozen=True)
class Date(PiiFormat):
    """A valid date from 1900 to 2099, mapped to the same replacement date in every ``layout``."""

    layout: str = "yyyy-MM-dd"

    FIRST_DAY = dt.date(1900, 1, 1)
    # The range 1900 to 2099 contains exactly 17 x 4297 days.
    PERIODS, PERIOD_DAYS = 17, 4297

    def is_valid(self, value):
        return try_to_date(value, self.layout).isNotNull()

    def read(self, value):
        day_offset = datediff(try_to_date(value, self.layout), lit(self.FIRST_DAY))
        period = field(floor(day_offset / self.PERIOD_DAYS), 0, self.PERIODS)
        return array(period, field(day_offset % self.PERIOD_DAYS, 0, self.PERIOD_DAYS))

    def write(self, value, numbers):
        new_date = date_add(
            lit(self.FIRST_DAY), numbers[0] * self.PERIOD_DAYS + numbers[1]
        )
        return date_format(new_date, self.layout)


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Order matters: a value uses the first format whose regex and validation it passes.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\w.%+-]{1,64}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        parts=r"[A-Za-z\d](?=.*@)",
    ),
    BankAccount(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{0,2}\d)?)(?![A-Za-z])",
        parts=r"(?<=.{4})\w",
    ),
    PaymentCard(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})(?![A-Za-z])",
        parts=r"(?<!^)\d(?!$)",
    ),
    IpAddress("ip", rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)"),
    SocialSecurityNumber("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    NorthAmericanPhone(
        "phone",
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        r"|(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[.-]\d{4}",
        parts=r"\d(?=(?:\D*\d){0,9}$)",
    ),
    PiiFormat(
        "phone",
        r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d",
        parts=r"(?<!^\+)(?<!^\+\d)\d",
    ),
    Date("date", rf"{_YEAR_PATTERN}-\d\d-\d\d", layout="yyyy-MM-dd"),
    Date("date", rf"{_YEAR_PATTERN}/\d\d/\d\d", layout="yyyy/MM/dd"),
    Date("date", rf"\d\d/\d\d/{_YEAR_PATTERN}", layout="MM/dd/yyyy"),
    Date("date", rf"\d\d/\d\d/{_YEAR_PATTERN}", layout="dd/MM/yyyy"),
    Date("date", rf"\d\d?/\d\d?/{_YEAR_PATTERN}", layout="M/d/yyyy"),
    Date("date", rf"\d\d\.\d\d\.{_YEAR_PATTERN}", layout="dd.MM.yyyy"),
    Date("date", rf"\d\d?\.\d\d?\.{_YEAR_PATTERN}", layout="d.M.yyyy"),
    Date("date", rf"{_MONTH_PATTERN} \d\d?, {_YEAR_PATTERN}", layout="MMMM d, yyyy"),
    Date("date", rf"\d\d? {_MONTH_PATTERN} {_YEAR_PATTERN}", layout="d MMMM yyyy"),
)
