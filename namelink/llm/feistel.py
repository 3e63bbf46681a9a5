"""Keyed permutation of mixed-radix numbers, implemented as a column expression."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from namelink.functions.lookup import let
from namelink.llm.expressions import nested_literal

ROUNDS = 10

# Code point ranges within which characters are substituted: digits, then Latin, Greek, Cyrillic and Han letters.
DIGITS = ("0-9",)
ALPHABETS = (
    "a-z",
    "A-Z",
    "À-Ö",
    "Ø-Þ",
    "ß-ö",
    "ø-ÿ",
    "Ā-ɏ",
    "Α-Ρ",
    "Σ-Ω",
    "ά-ώ",
    "Ѐ-Я",
    "а-џ",
    "Ḁ-ỿ",
)
HAN = "一-鿿"


class FeistelCipher:
    """An alternating Feistel network whose round function is keyed SHA-256.

    Each round adds a hash of one half of the digits to the other half, element-wise. Rounds are invertible, so
    pseudonyms never collide, and anyone with the secret can recover the original values with `inverse=True`.
    A key derived from the secret is part of the query plan, so treat plans and event logs as confidential.
    """

    def __init__(self, secret: str, inverse: bool = False):
        if not secret:
            raise ValueError("The secret must not be empty")
        self._key = hashlib.sha256(secret.encode()).hexdigest()
        self._direction = -1 if inverse else 1

    def permute(self, digits: Column, radices: Column, tweak: str) -> Column:
        """Map an int array with `0 <= digits[i] < radices[i]` to another. `tweak` selects the permutation."""
        rounds = F.lit(list(range(ROUNDS))[:: self._direction])

        def apply_rounds(bases: Column) -> Column:
            return F.aggregate(
                rounds,
                digits,
                lambda state, round_idx: self._round(state, bases, round_idx, tweak),
            )

        return let(radices, apply_rounds)

    def permute_characters(
        self, text: Column, tweak: str, letters: bool = False
    ) -> Column:
        """Encrypt the ASCII digits of a text, and optionally its letters, preserving the format.

        Each encrypted character stays within its code point range. All other characters are left unchanged and do
        not affect the encryption, so differently formatted versions of a value get the same pseudonym.
        """
        char_ranges = (*DIGITS, *ALPHABETS, HAN) if letters else DIGITS
        pattern = f"[{''.join(char_ranges)}]"
        bounds = nested_literal(
            [[ord(first), ord(last) + 1] for first, _, last in char_ranges],
            "array<array<int>>",
        )

        def find_range(code: Column) -> Column:
            return F.filter(
                bounds,
                lambda char_range: (char_range[0] <= code) & (code < char_range[1]),
            )[0]

        def digit_to_char(original_code: Column, digit: Column) -> Column:
            return F.decode(
                F.unhex(F.lpad(F.hex(find_range(original_code)[0] + digit), 4, "0")),
                "UTF-16BE",
            )

        def substitute_chars(code_points: Column) -> Column:
            digits = F.transform(code_points, lambda code: code - find_range(code)[0])
            radices = F.transform(
                F.transform(code_points, find_range),
                lambda char_range: char_range[1] - char_range[0],
            )
            return F.zip_with(
                code_points, self.permute(digits, radices, tweak), digit_to_char
            )

        code_points = F.transform(
            F.regexp_extract_all(text, F.lit(pattern), 0), lambda char: F.ascii(char)
        )
        return _interleave(F.split(text, pattern), let(code_points, substitute_chars))

    def _round(
        self, digits: Column, radices: Column, round_idx: Column, tweak: str
    ) -> Column:
        def in_target_half(i: Column) -> Column:
            return (i * 2 < F.size(digits)) == (round_idx % 2 == 0)

        def shift_digits(seed: Column) -> Column:
            def shift_digit(digit: Column, i: Column) -> Column:
                offset = (
                    F.pmod(F.xxhash64(seed, i), F.get(radices, i)).cast("int")
                    * self._direction
                )
                return F.when(
                    in_target_half(i), F.pmod(digit + offset, F.get(radices, i))
                ).otherwise(digit)

            return F.transform(digits, shift_digit)

        source_half = F.filter(digits, lambda _, i: ~in_target_half(i))
        hash_inputs = F.concat(
            F.array(round_idx, F.size(digits)), radices, source_half
        ).cast("array<string>")
        return let(
            F.sha2(F.concat_ws(",", F.lit(self._key), F.lit(tweak), hash_inputs), 256),
            shift_digits,
        )


def _interleave(parts: Column, separators: Column) -> Column:
    """Rejoin the parts of a split string, inserting the corresponding separator at each split point."""
    return F.array_join(
        F.zip_with(
            parts, separators, lambda part, separator: F.concat_ws("", part, separator)
        ),
        "",
    )
