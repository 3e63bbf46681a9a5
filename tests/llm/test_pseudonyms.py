"""Tests for reversible, format-preserving pseudonymization. All PII here is synthetic or a published example."""

import datetime
import hashlib
import ipaddress
import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from namelink.llm.feistel import FeistelCipher
from namelink.llm.pseudonyms import pseudonymize
from tests.llm.corpora import documents, make_edge_case_rows, get_physical_plan
from tests.support import assert_same_rows, create_df, rows

VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "BE68 5390 0754 7034": "iban",
    "ES91 2100 0418 4502 0005 1332": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "(202) 555 0143": "phone",
    "+44 20 7946 0958": "phone",
    "+44 (0) 20 7946 0958": "phone",
    "+442079460958": "phone",
    "078-05-1120": "ssn",
    "192.0.2.44": "ipv4",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "25/12/1990": "date",
    "1990/12/25": "date",
    "5.3.1990": "date",
    "1990-03-05": "date",
    "1900-01-01": "date",
    "2099-12-31": "date",
    "Jo.Doe+7@mail.example.com": "email",
    "jo.doe+7@MAIL.example.com": "email",
    "josé.núñez@example.com": "email",
    "иван@example.com": "email",
}
NON_PII_TEXT = (
    "4111111111111112, DE89370400440532013001, 666-05-1120, 300.0.2.44, 1.2.3.4.5, 01.2.3.4, 2023-02-29, 1899-12-31, "
    "x4111111111111111, version 2.0, +1 23, 12345, @ home, a@b"
)
CORPUS = [
    *((doc_id, f"«{value}», then {value}.") for doc_id, value in enumerate(VALUES)),
    (100, NON_PII_TEXT),
    *make_edge_case_rows("born 2024-02-29T10:00"),
]


@pytest.fixture(scope="module")
def scrubbed(spark):
    return pseudonymize(
        documents(spark, CORPUS, "pii_kinds"), "a test secret"
    ).collect()


@pytest.fixture(scope="module")
def pseudonyms(scrubbed) -> dict[str, str]:
    texts = {row.doc_id: row.text for row in scrubbed}
    return {
        value: re.fullmatch(r"«(.*)», then \1\.", texts[doc_id])[1]
        for doc_id, value in enumerate(VALUES)
    }


def digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def shape(value: str) -> str:
    for char_range in ("0-9", "a-z", "A-Z", "ß-ÿ", "а-џ"):
        value = re.sub(f"[{char_range}]", char_range[0], value)
    return value


def test_feistel_cipher_is_permutation_keyed_by_secret_and_tweak(spark):
    domain = [list(value) for value in itertools.product(range(3), range(7), range(5))]
    variants = [("one", "card"), ("two", "card"), ("one", "phone")]
    cols = [
        FeistelCipher(secret).permute(F.col("digits"), F.lit([3, 7, 5]), tweak)
        for secret, tweak in variants
    ]
    permutations = list(
        zip(*rows(create_df(spark, "digits array<int>", domain).select(*cols)))
    )
    assert all(sorted(permutation) == domain for permutation in permutations)
    assert permutations[0] != permutations[1] and permutations[0] != permutations[2]


def test_pseudonyms_change_values_and_preserve_format(scrubbed, pseudonyms):
    assert all(
        new != old and shape(new) == shape(old) for old, new in pseudonyms.items()
    )
    assert [row.pii_kinds for row in scrubbed[: len(VALUES)]] == [
        [kind, kind] for kind in VALUES.values()
    ]


def reference_pii_type(value: str) -> str | None:
    if re.fullmatch(r"[3-6]\d{3}( ?\d{4}){3}", value) and value.count(" ") in (0, 3):
        luhn_terms = (
            int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits(value)))
        )
        return (
            None if sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 else "card"
        )
    if re.fullmatch(r"BE\d\d( ?\w){12}|ES\d\d( ?\w){20}", value) and value.isupper():
        numeric_iban = int(
            "".join(
                str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        return "iban" if numeric_iban % 97 == 1 else None
    return "date" if re.fullmatch(r"\d\d?\.\d\d?\.\d{4}", value) else None


def reference_feistel(
    values: list[int], radices: list[int], secret: str, tweak: str
) -> list[int]:
    key, values = hashlib.sha256(secret.encode()).hexdigest(), list(values)
    for round_index in range(10):
        active_indices = [
            i
            for i in range(len(values))
            if (2 * i < len(values)) == (round_index % 2 == 0)
        ]
        fixed_half = [
            value for i, value in enumerate(values) if i not in active_indices
        ]
        message = ",".join(
            map(str, [key, tweak, round_index, len(values), *radices, *fixed_half])
        )
        seed = xxhash.xxh64_intdigest(
            hashlib.sha256(message.encode()).hexdigest().encode(), 42
        )
        for i in active_indices:
            offset = int.from_bytes(
                xxhash.xxh64_digest(i.to_bytes(4, "little"), seed), signed=True
            )
            values[i] = (values[i] + offset) % radices[i]
    return values


def test_feistel_cipher_matches_reference(spark):
    radices = [10, 26, 3, 9999, 10]
    domain = [
        [random.Random(seed).randrange(radix) for radix in radices]
        for seed in range(50)
    ]
    permuted_col = FeistelCipher("one").permute(F.col("digits"), F.lit(radices), "card")
    actual = rows(create_df(spark, "digits array<int>", domain).select(permuted_col))
    assert actual == [
        (reference_feistel(values, radices, "one", "card"),) for values in domain
    ]


def test_pii_detection_among_other_numbers_matches_brute_force(spark, pseudonyms):
    rng = random.Random(0)
    values = [
        "4111 1111 1111 1111",
        "4111111111111111",
        "BE68 5390 0754 7034",
        "5.3.1990",
    ]
    fillers = ["2024", "100", "0001", "EUR", "BANK", "order", "BE00", "4000", "5005"]
    texts = [
        " ".join(map(rng.choice, [fillers, values, fillers, ["and"]] * 12))
        for _ in range(40)
    ]
    for text, row in zip(
        texts,
        pseudonymize(documents(spark, enumerate(texts)), "a test secret").collect(),
    ):
        words, new_words, kinds, pos = text.split(), row.text.split(), [], 0
        while pos < len(words):
            match_len = max(
                (
                    n
                    for n in range(1, 8)
                    if reference_pii_type(" ".join(words[pos : pos + n]))
                ),
                default=0,
            )
            old, new = (
                " ".join(tokens[pos : pos + (match_len or 1)])
                for tokens in (words, new_words)
            )
            assert (
                (new != old and new == pseudonyms.get(old, new))
                if match_len
                else new == old
            )
            kinds += [reference_pii_type(old)] * bool(match_len)
            pos += match_len or 1
        assert row.pii_kinds == kinds


def test_pii_inside_invalid_candidate_is_replaced_and_restored(spark, pseudonyms):
    templates = {
        "order 2024 |": "4111 1111 1111 1111",
        "IBAN | 100 EUR": "BE68 5390 0754 7034",
    }
    templates |= {
        "IBAN | BANK": "ES91 2100 0418 4502 0005 1332",
        "请联系|。": "josé.núñez@example.com",
    }
    texts = [template.replace("|", value) for template, value in templates.items()]
    pseudonymized = [
        row.text
        for row in pseudonymize(
            documents(spark, enumerate(texts)), "a test secret"
        ).collect()
    ]
    assert pseudonymized == [
        template.replace("|", pseudonyms[value])
        for template, value in templates.items()
    ]
    assert not re.search("jos|núñ", pseudonymized[-1])
    restored_df = pseudonymize(
        documents(spark, enumerate(pseudonymized)), "a test secret", restore=True
    )
    assert [row.text for row in restored_df.collect()] == texts


def test_pseudonyms_are_valid(pseudonyms):
    for old, new in pseudonyms.items():
        if VALUES[old] == "card":
            luhn_terms = (
                int(digit) * (1 + i % 2)
                for i, digit in enumerate(reversed(digits(new)))
            )
            assert (
                sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
                and new[0] == old[0]
            )
        if VALUES[old] == "iban":
            assert (
                int(
                    "".join(
                        str(int(char, 36))
                        for char in (new[4:] + new[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )
    assert ipaddress.ip_address(pseudonyms["192.0.2.44"])
    assert all(
        1900 <= datetime.date.fromisoformat(pseudonyms[day]).year < 2100
        for day in ("1900-01-01", "2099-12-31")
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    day = datetime.date.fromisoformat(pseudonyms["2024-02-29"])
    assert (pseudonyms["29.02.2024"], pseudonyms["02/29/2024"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert (
        pseudonyms["25/12/1990"].split("/") == pseudonyms["1990/12/25"].split("/")[::-1]
    )
    assert [part.zfill(2) for part in pseudonyms["5.3.1990"].split(".")] == pseudonyms[
        "1990-03-05"
    ].split("-")[::-1]
    assert digits(pseudonyms["4111 1111 1111 1111"]) == pseudonyms["4111111111111111"]
    assert digits(pseudonyms["+1 (202) 555-0143"]) == "1" + digits(
        pseudonyms["202-555-0143"]
    )
    assert (
        pseudonyms["Jo.Doe+7@mail.example.com"].lower()
        == pseudonyms["jo.doe+7@MAIL.example.com"].lower()
    )


def test_phone_match_does_not_consume_next_value(spark, pseudonyms):
    pairs = list(itertools.product(["+44 20 7946 0958", "+442079460958"], VALUES))
    scrubbed = pseudonymize(
        documents(spark, enumerate(map(" ".join, pairs))), "a test secret"
    )
    expected = [f"{pseudonyms[phone]} {pseudonyms[value]}" for phone, value in pairs]
    assert_same_rows(scrubbed.select("doc_id", "text"), enumerate(expected))


def test_invalid_values_and_edge_case_rows(scrubbed, pseudonyms):
    expected = [
        (
            doc_id,
            text and text.replace("2024-02-29", pseudonyms["2024-02-29"]),
            ["date"] * ("born" in (text or "")),
        )
        for doc_id, text in CORPUS[len(VALUES) :]
    ]
    assert [
        (row.doc_id, row.text, row.pii_kinds) for row in scrubbed[len(VALUES) :]
    ] == expected


def test_restore_round_trips_without_python_udf_or_shuffle(spark, scrubbed):
    restored_df = pseudonymize(
        documents(spark, [row[:2] for row in scrubbed]), "a test secret", restore=True
    )
    assert_same_rows(restored_df.select("doc_id", "text"), CORPUS)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(restored_df))


def test_empty_input(spark):
    assert pseudonymize(documents(spark, []), "a test secret").collect() == []
