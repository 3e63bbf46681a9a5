"""Replacing personal data by pseudonyms of the same format, in built-in functions and without a shuffle.

A pseudonym depends only on the value and a secret, so equal values stay linked across documents and runs. It passes
the same validation as the original, so the text remains realistic.
"""

import datetime
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.lookup import let
from namelink.functions.segment import scan_left
from namelink.llm.documents import unused_column_name, with_struct_fields
from namelink.llm.expressions import nested_literal, total
from namelink.llm.feistel import ALPHABETS, HAN, FeistelCipher

# Dates are permuted among the 20 x 10 years from 1900, and a 29th of February among the 7 x 7 leap years from 1904.
_FIRST_YEAR = 1900
_LAST_YEAR = 2099
_LEAP_DAY = 229

# The countries whose IBANs have each length (ISO 13616).
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# United States social security numbers have areas from 1 to 899, but for this one.
_UNUSED_SSN_AREA = 666

# A further digit of an international phone number. After a space, it must not be the start of another value.
_PHONE_DIGIT = (
    r"(?:(?:-| (?!\d{1,4}[./]\d{1,3}[./]\d|\d{4}-\d\d?-\d|\d{1,3}-\d{1,3}-\d{4}))?\d)"
)

# A value is no part of a longer word or number, but a date may be followed by its time.
_BEFORE = "(?<![A-Za-z0-9])"
_AFTER = r"(?:(?![A-Za-z0-9])|(?=T\d\d:))"

# No value reaches, or looks, further than this beyond another that starts at the same place and is listed before it.
_LOOKAHEAD_CHARS = 64


@dataclass(frozen=True)
class PiiKind:
    """One kind of personal data: the ways it is written, how a candidate is validated, and how it is replaced.

    Every value must contain a character of the class `sign`. Texts without any are not searched further.
    """

    name: str
    patterns: Sequence[str]
    is_valid: Callable[[Column], Column]
    replace: Callable[[Column, FeistelCipher], Column]
    sign: str = "0-9"


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _luhn_sum(value: Column) -> Column:
    def weighted(digit: Column, at: Column) -> Column:
        return (
            F.when(at % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return total(F.transform(F.reverse(_extract_digits(value)), weighted), "int")


def _replace_card(value: Column, cipher: FeistelCipher) -> Column:
    """The first digit or two, which name the card network, stay. The check digit is computed anew."""
    network, middle = (
        F.regexp_extract(value, r"([12]?\d)(.*).", group) for group in (1, 2)
    )
    body = F.concat(network, cipher.permute_characters(middle, "card"))
    return let(
        body,
        lambda new: F.concat(
            new, F.pmod(-_luhn_sum(F.concat(new, F.lit("0"))), 10).cast("string")
        ),
    )


def _iban_remainder(country: Column, check: Column, account: Column) -> Column:
    symbols = F.regexp_extract_all(
        F.concat(account, country, check), F.lit("[0-9A-Z]"), 0
    )
    values = F.transform(symbols, lambda symbol: F.conv(symbol, 36, 10).cast("int"))
    return F.aggregate(
        values,
        F.lit(0),
        lambda rest, add: (rest * F.when(add < 10, 10).otherwise(100) + add) % 97,
    )


def _is_iban(value: Column) -> Column:
    country = F.substring(value, 1, 2)
    check = F.substring(value, 3, 2)
    account = F.substr(value, F.lit(5))
    return check.between("02", "98") & (_iban_remainder(country, check, account) == 1)


def _replace_iban(value: Column, cipher: FeistelCipher) -> Column:
    country = F.substring(value, 1, 2)

    def completed(account: Column) -> Column:
        check = 98 - _iban_remainder(country, F.lit("00"), account)
        return F.format_string("%s%02d%s", country, check, account)

    return let(cipher.permute_characters(F.substr(value, F.lit(5)), "iban"), completed)


def _replace_phone(value: Column, cipher: FeistelCipher) -> Column:
    """The country code stays, or its first digit if nothing sets it apart from the number."""
    prefix = F.regexp_extract(value, r"^\+(?:\d{1,3}(?=\D)|\d)", 0)
    return F.concat(
        prefix,
        cipher.permute_characters(F.substr(value, F.length(prefix) + 1), "phone"),
    )


def _is_ssn(value: Column) -> Column:
    return ~value.rlike(f"^(?:000|{_UNUSED_SSN_AREA}|9)|-00-|-0000")


def _replace_ssn(value: Column, cipher: FeistelCipher) -> Column:
    area, group, serial = (F.split(value, "-")[at].cast("int") for at in range(3))
    digits = F.array(
        area - F.when(area > _UNUSED_SSN_AREA, 2).otherwise(1), group - 1, serial - 1
    )

    def written(new: Column) -> Column:
        new_area = new[0] + F.when(new[0] + 1 >= _UNUSED_SSN_AREA, 2).otherwise(1)
        return F.format_string("%03d-%02d-%04d", new_area, new[1] + 1, new[2] + 1)

    return let(cipher.permute(digits, F.lit([898, 99, 9999]), "ssn"), written)


def _parse_octets(value: Column) -> Column:
    return F.split(value, r"\.").cast("array<int>")


def _is_ipv4(value: Column) -> Column:
    return (F.array_max(_parse_octets(value)) <= 255) & ~value.rlike(r"\b0\d")


def _replace_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Each part keeps its number of digits."""
    floors = F.transform(
        _parse_octets(value),
        lambda part: F.when(part < 10, 0).when(part < 100, 10).otherwise(100),
    )
    radices = F.transform(
        _parse_octets(value),
        lambda part: F.when(part < 10, 10).when(part < 100, 90).otherwise(156),
    )
    permuted = cipher.permute(
        F.zip_with(_parse_octets(value), floors, lambda part, floor: part - floor),
        radices,
        "ipv4",
    )
    return F.array_join(
        F.zip_with(
            permuted, floors, lambda digit, floor: (digit + floor).cast("string")
        ),
        ".",
    )


def _date_field_order(value: Column) -> Column:
    """Which of a date's three numbers are its year, month and day. With slashes, the month leads if it can."""
    return (
        F.when(value.rlike(r"^\d{4}"), F.lit([0, 1, 2]))
        .when(value.rlike(r"^(?:0?\d|1[012])/"), F.lit([2, 0, 1]))
        .otherwise(F.lit([2, 1, 0]))
    )


def _parse_date_parts(value: Column) -> Column:
    return F.transform(
        _date_field_order(value),
        lambda place: F.get(F.split(value, r"\D"), place).cast("int"),
    )


def _is_date(value: Column) -> Column:
    date = F.array_join(_parse_date_parts(value).cast("array<string>"), "-").try_cast(
        "date"
    )
    return F.year(date).between(_FIRST_YEAR, _LAST_YEAR)


def _group_days_by_format() -> list[list[int]]:
    """The days of a year as month x 100 + day, grouped by how wide both are and whether the day could be a month."""
    groups = defaultdict(list)
    for day in (
        datetime.date(_FIRST_YEAR, 1, 1) + datetime.timedelta(number)
        for number in range(365)
    ):
        groups[day.month > 9, day.day > 9, day.day > 12].append(
            day.month * 100 + day.day
        )
    return [*groups.values(), [_LEAP_DAY]]


def _replace_date(value: Column, cipher: FeistelCipher) -> Column:
    """A date becomes one of its `_alike_days`, so that the pseudonym fits every layout that the date fits."""

    def permuted(date: Column) -> Column:
        day = date[1] * 100 + date[2]
        alike = F.filter(
            nested_literal(_group_days_by_format(), "array<array<int>>"),
            lambda days: F.array_contains(days, day),
        )[0]
        first, step, rows, width = (
            F.when(day == _LEAP_DAY, leap).otherwise(usual)
            for leap, usual in (
                (_FIRST_YEAR + 4, _FIRST_YEAR),
                (4, 1),
                (7, 20),
                (7, 10),
            )
        )
        year = ((date[0] - first) / step).cast("int")
        digits = F.array(
            year / width, F.array_position(alike, day) - 1, year % width
        ).cast("array<int>")

        def as_date(new: Column) -> Column:
            new_year = first + (new[0] * width + new[2]) * step
            new_day = F.get(alike, new[1])
            return F.array(new_year, (new_day / 100).cast("int"), new_day % 100).cast(
                "array<string>"
            )

        return let(
            cipher.permute(digits, F.array(rows, F.size(alike), width), "date"), as_date
        )

    def written(new: Column) -> Column:
        def number(old: Column, place: Column) -> Column:
            field = F.array_position(_date_field_order(value), place).cast("int")
            return F.lpad(F.element_at(new, field), F.length(old), "0")

        numbers = F.array_join(F.transform(F.split(value, r"\D"), number), "-")
        return F.replace(numbers, F.lit("-"), F.regexp_extract(value, r"\D", 0))

    return let(let(_parse_date_parts(value), permuted), written)


def _replace_email(value: Column, cipher: FeistelCipher) -> Column:
    """Mailbox and host are permuted separately, so addresses of one host still share it. The ending stays."""
    mailbox, host, ending = (
        F.regexp_extract(value, r"(.*@)(.*\.)(.*)", group) for group in (1, 2, 3)
    )
    return F.concat(
        cipher.permute_characters(mailbox, "mailbox", letters=True),
        cipher.permute_characters(host, "host", letters=True),
        ending,
    )


_MAILBOX_PATTERN = rf"(?:[{''.join(ALPHABETS)}\p{{M}}\d_.%+-]{{1,64}}+|[{HAN}]{{1,4}}+)"
_REGISTERED_IBAN_PATTERN = "|".join(
    rf"(?:{codes.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in _IBAN_LENGTHS.items()
)
_DATE_PATTERN = "|".join(
    rf"\d{{4}}{mark}\d\d?{mark}\d\d?|\d\d?{mark}\d\d?{mark}\d{{4}}"
    for mark in ("-", "/", r"\.")
)

PII_KINDS = (
    PiiKind(
        "email",
        [_MAILBOX_PATTERN + r"@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}+"],
        lambda _: F.lit(True),
        _replace_email,
        sign="@",
    ),
    PiiKind(
        "iban",
        [
            rf"(?=[A-Z]{{2}}\d)(?:{_REGISTERED_IBAN_PATTERN})",
            rf"[A-Z]{{2}}(?=\d)(?<!{'|'.join(' '.join(_IBAN_LENGTHS.values()).split())})\d\d"
            r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)",
        ],
        _is_iban,
        _replace_iban,
    ),
    PiiKind(
        "card",
        # What begins like a year is a year or a time, not a card.
        [
            r"(?=[1-9])(?!19|20)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
        ],
        lambda value: _luhn_sum(value) % 10 == 0,
        _replace_card,
    ),
    PiiKind(
        "phone",
        [
            r"(?:\+\d{1,3}[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
            rf"|\+\d{_PHONE_DIGIT}{{7,14}}|\+\d{{1,3}} \(\d{{1,4}}\){_PHONE_DIGIT}{{4,10}}",
        ],
        lambda value: F.size(_extract_digits(value)).between(8, 15),
        _replace_phone,
    ),
    PiiKind("ssn", [r"\d{3}-\d{2}-\d{4}"], _is_ssn, _replace_ssn),
    PiiKind(
        "ipv4",
        [r"(?=\d)(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)"],
        _is_ipv4,
        _replace_ipv4,
    ),
    PiiKind("date", [rf"(?=\d)(?:{_DATE_PATTERN})"], _is_date, _replace_date),
)


def pseudonymize(
    docs: DataFrame,
    secret: str,
    kinds: Sequence[PiiKind] = PII_KINDS,
    restore: bool = False,
) -> DataFrame:
    """Replace the personal data in `text`, and add `pii_kinds`: the kind of each replaced value, in text order.

    Every place at which a candidate starts is tried, even inside another candidate. From left to right, the longest
    valid one is replaced. What fails validation, such as a card number with a wrong check digit or the 30th of
    February, stays. A text keeps its length, and a null text stays null with no kinds.

    With `restore`, pseudonyms made with the same secret are turned back into the original values. They are found in
    the same way, so one that happens to form a valid value with a number right before it is not restored correctly.
    """
    cipher = FeistelCipher(secret, inverse=restore)
    work = unused_column_name(docs)
    found = docs.withColumn(work, F.explode(F.array(_split_at_candidates(kinds))))
    # For each piece, how many of its characters belong to a value that began before it.
    left_over = (
        "greatest(if(state > 0, state, length(item.value)) - length(item.piece), 0)"
    )

    def rewritten(candidate: Column, covered: Column) -> Column:
        kind = F.when(covered == 0, candidate["kind"])
        value = candidate["value"]
        pseudonym = F.coalesce(
            *(F.when(kind == each.name, each.replace(value, cipher)) for each in kinds)
        )
        rest = F.substr(
            candidate["piece"],
            F.when(covered > 0, covered).otherwise(F.length(value)) + 1,
        )
        return F.struct(
            kind.alias("kind"), F.concat_ws("", pseudonym, rest).alias("text")
        )

    def joined(pieces: Column) -> Column:
        kinds_found = F.array_compact(pieces["kind"])
        rebuilt = F.substr(F.array_join(pieces["text"], ""), F.lit(2))
        text = F.when(F.size(kinds_found) > 0, rebuilt).otherwise(F.col("text"))
        return F.struct(text.alias("text"), kinds_found.alias("pii_kinds"))

    result = let(
        F.zip_with(work, F.expr(scan_left(work, "0", left_over)), rewritten), joined
    )
    return with_struct_fields(found, result, ["text", "pii_kinds"]).drop(work)


def _split_at_candidates(kinds: Sequence[PiiKind]) -> Column:
    """The text after one space, cut wherever a candidate starts, as (piece, kind, value); empty if none does.

    The value is the longest valid one that begins with the piece, and may reach beyond it; '' if there is none.
    """
    any_pattern = "|".join(pattern for kind in kinds for pattern in kind.patterns)
    start = rf"{_BEFORE}(?=((?:{any_pattern}){_AFTER}(?s:.{{0,{_LOOKAHEAD_CHARS}}})))"
    padded = F.concat(F.lit(" "), "text")

    def valid_values(kind: PiiKind, window: Column) -> Column:
        values = F.array(
            *(
                F.regexp_extract(window, f"^(?:{pattern}){_AFTER}", 0)
                for pattern in kind.patterns
            )
        )
        valid = F.filter(F.array_remove(values, ""), kind.is_valid)
        return F.transform(
            valid,
            lambda value: F.struct(
                value.alias("value"), F.lit(kind.name).alias("kind")
            ),
        )

    def examined(piece: Column, window: Column) -> Column:
        def described(best: Column) -> Column:
            value = F.coalesce(best["value"], F.lit(""))
            return F.struct(
                piece.alias("piece"), best["kind"].alias("kind"), value.alias("value")
            )

        # All values are beginnings of the window, so the greatest is the longest.
        return let(
            F.array_max(F.concat(*(valid_values(kind, window) for kind in kinds))),
            described,
        )

    def cut(windows: Column) -> Column:
        pieces = F.zip_with(
            F.split(padded, start), F.concat(F.array(F.lit("")), windows), examined
        )
        return F.when(F.size(windows) > 0, pieces).otherwise(F.array())

    has_sign = F.col("text").rlike(
        f"[{''.join(sorted({kind.sign for kind in kinds}))}]"
    )
    return let(F.when(has_sign, F.regexp_extract_all(padded, F.lit(start), 1)), cut)
