"""Synthetic labeled findings to bootstrap the secret classifier for teams with no triaged findings of their own.

All values come from a seeded generator and follow the public formats of credentials and common false positives.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from namelink.llm.secret_features import CONTEXT_CHARS, load_common_words

# Key names used for credentials, and key names used for non-secret values that look equally random.
_SECRET_NAMES = """
    password passwd pwd pass passphrase token secret api_key apikey apiKey access_token auth_token client_secret
    secret_key private_key access_key credentials db_password x-api-key signing_key
""".split()
_HARMLESS_NAMES = """
    commit sha sha256 sha1 md5 checksum digest hash etag integrity revision id uuid request_id trace_id build version
    name class file image color fingerprint public_key cache_key note title date
""".split()

# Published service token formats as (prefix, suffix alphabet, suffix length).
_ALPHANUMERIC = string.ascii_letters + string.digits
_TOKEN_FORMATS = [
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("xoxb-", _ALPHANUMERIC + "-", 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("sk-", _ALPHANUMERIC, 48),
    ("AIza", _ALPHANUMERIC + "-_", 35),
    ("npm_", _ALPHANUMERIC, 36),
    ("eyJhbGciOi", _ALPHANUMERIC + "-_.", 120),
]

_ASSIGNMENT_TEMPLATES = [
    "{}=|",
    '{} = "|"',
    "{} = '|'",
    "{}: |",
    '"{}": "|",',
    "export {}=|",
    "{} = |;",
    "?{}=|",
]

# Templates for ordinary code expressions and their enclosing statements. `a`, `b` and `c` are names; `n` is a number.
_EXPRESSION_TEMPLATES = r"""
    {a} {a} {a} {a} {a}) {a}: {a}): {a}() {a}({b}) {a}({b} {a}.{b} {a}.{b}() {a}.{b}({c}) {a}[{n}] {a}[{b}:{n}] {a}{n}
    {a}{n}({b}) {a}{n}{b} {a}_{n}{c} self.{a} self._{a}({n}) ({a}+{n})*{b} {a}-{n} {a}/{n} {a}({n} [{a}] <{a}> %({a})s
    {{{a}}} %s/{a}%d 0x{n}FFFF {n}.{n}e-{n} /{a}/{b}{n} {a}/{n}/{b}-{c} (?P<{a}>\w+)\s* --{a}-{b} {a}\n
""".split()
_STATEMENT_TEMPLATES = [
    "{} = |",
    "{}=|,",
    "{}: |",
    "{} == |",
    "({}=|",
    "{} |",
    "{}.|(",
    "{}(|)",
    '"|",',
    "{} = '|'",
    "|",
]

_SECRET_PATHS = [
    ".env",
    "config/production.yml",
    "deploy/secrets.json",
    "home/.credentials",
    "settings.py",
]
_HARMLESS_PATHS = [
    "docs/README.md",
    "tests/fixtures/sample.json",
    "package-lock.json",
    ".env.example",
    "CHANGELOG",
]
_NEUTRAL_PATHS = ["", "", "", "src/main.py", "web", "forum/thread", "notes.txt"]


def generate_synthetic_findings(
    spark: SparkSession, count: int = 9000, seed: int = 0
) -> DataFrame:
    """Generate `count` findings (value, before, after, path, is_secret), one third of which are secrets."""
    generator = _FindingGenerator(seed)
    rows = [generator.finding(is_secret=i % 3 == 0) for i in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _FindingGenerator(random.Random):
    """A seeded generator of synthetic findings. In context templates, `|` marks the position of the value."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self._words = load_common_words()

    def finding(self, is_secret: bool) -> dict:
        template, value = self.secret() if is_secret else self.look_alike()
        before, after = (
            f"{self.prose()}{self.choice(' \n')}{template}{self.choice(' \n')}{self.prose()}".split(
                "|"
            )
        )
        indicative_paths = (
            _SECRET_PATHS if is_secret == (self.random() < 0.85) else _HARMLESS_PATHS
        )
        return {
            "value": value,
            "before": before[-CONTEXT_CHARS:],
            "after": after[:CONTEXT_CHARS],
            "path": self.choice(
                indicative_paths if self.random() < 0.3 else _NEUTRAL_PATHS
            ),
            "is_secret": is_secret,
        }

    def secret(self) -> tuple[str, str]:
        prefix, alphabet, length = self.choice(_TOKEN_FORMATS)
        secret_template = self.assignment(_SECRET_NAMES)
        url_template = f"{self.choice(['postgres', 'mysql', 'mongodb', 'redis', 'https'])}://{self.word()}:|@{self.word()}"
        return self.choice(
            [
                (secret_template, self.hexadecimal()),
                (secret_template, self.hexadecimal()),
                (secret_template, self.encoded(12, 64)),
                (secret_template, self.password()),
                (
                    self.choice([secret_template, "|", "|"]),
                    prefix + self.text(alphabet, length),
                ),
                self.choice(
                    [
                        ("Authorization: Bearer |", self.encoded(24, 80)),
                        (url_template, self.password()),
                        (
                            "-----BEGIN RSA PRIVATE KEY-----\n|\n-----END RSA",
                            self.encoded(200, 600),
                        ),
                    ]
                ),
            ]
        )

    def look_alike(self) -> tuple[str, str]:
        secret_template = self.assignment(_SECRET_NAMES)
        harmless_template = self.assignment(_HARMLESS_NAMES)
        generic_template = self.choice(
            [
                "|",
                harmless_template,
                f"{self.choice(_HARMLESS_NAMES)} |",
                f"{self.word()}: |",
            ]
        )
        return self.choice(
            [
                (generic_template, self.hexadecimal()),
                (
                    generic_template,
                    self.choice(
                        [self.encoded(12, 300), self.identifier_code(), self.number()]
                    ),
                ),
                (
                    generic_template,
                    self.choice(
                        [
                            self.word() + self.word(),
                            self.word().title() + self.word(),
                            self.password(),
                        ]
                    ),
                ),
                (self.choice([secret_template, generic_template]), self.identifier()),
                (secret_template, self.placeholder()),
                (secret_template, self.expression()),
                *(
                    (
                        self.choice(_STATEMENT_TEMPLATES).format(self.name()),
                        self.expression(),
                    )
                    for _ in range(4)
                ),
            ]
        )

    def assignment(self, names: list[str]) -> str:
        name = self.choice(names)
        return self.choice(_ASSIGNMENT_TEMPLATES).format(
            name.upper() if self.random() < 0.25 else name
        )

    def text(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))

    def word(self) -> str:
        return "".join(
            self.choice("bcdfghklmnprstvz") + self.choice("aeiou")
            for _ in range(self.randint(2, 4))
        )

    def prose(self) -> str:
        stop_words = ["the", "of", "and", "in", "is"]
        return " ".join(
            self.choice([self.word(), self.name(), self.choice(stop_words)])
            for _ in range(4)
        )

    def hexadecimal(self) -> str:
        value = self.text(
            "0123456789abcdef", self.choice([self.randint(12, 64), 16, 32, 40, 64])
        )
        return value.upper() if self.random() < 0.2 else value

    def encoded(self, min_length: int, max_length: int) -> str:
        return self.text(
            _ALPHANUMERIC + self.choice(["", "+/", "-_"]),
            self.randint(min_length, max_length),
        )

    def password(self) -> str:
        human_password = (
            self.word().title()
            + self.word()
            + str(self.randint(1, 9999))
            + self.text("!#$%*", self.randint(0, 2))
        )
        return self.choice(
            [human_password, self.text(_ALPHANUMERIC + "!#$%*^", self.randint(8, 24))]
        )

    def identifier_code(self) -> str:
        return "-".join(
            self.text("0123456789abcdef", length) for length in (8, 4, 4, 4, 12)
        )

    def number(self) -> str:
        groups = (self.text(string.digits, self.randint(2, 5)) for _ in range(4))
        return self.choice(["", "-", ".", ":"]).join(groups)

    def identifier(self) -> str:
        words = self.sample(self._words, self.randint(2, 4))
        camel_case = words[0] + "".join(word.title() for word in words[1:])
        return self.choice(
            [camel_case, *(sep.join(words) for sep in "_./-")]
        ) + self.choice(["", "", "2", "_v1", "()"])

    def name(self) -> str:
        """Generate an identifier from words and abbreviations, using a random common naming convention."""
        words = [self.name_part() for _ in range(self.randint(1, 4))]
        pascal_case = "".join(
            word.upper() if len(word) < 4 and self.random() < 0.5 else word.title()
            for word in words
        )
        styles = [
            "_".join(words),
            "_".join(words).upper(),
            "".join(words),
            pascal_case,
            pascal_case[0].lower() + pascal_case[1:],
        ]
        return self.choice(["", "", "", "_"]) + self.choice(styles)

    def name_part(self) -> str:
        word = self.choice(self._words)
        abbreviations = [
            word[:3],
            word[:4],
            self.text(string.ascii_lowercase, self.randint(1, 4)),
            f"{word[:3]}2",
        ]
        return word if self.random() < 0.7 else self.choice(abbreviations)

    def expression(self) -> str:
        number = self.choice([1, 2, 8, 16, 32, 64, 256, self.randrange(10_000)])
        return self.choice(_EXPRESSION_TEMPLATES).format(
            a=self.name(), b=self.name(), c=self.name_part(), n=number
        )

    def placeholder(self) -> str:
        name = self.choice(_SECRET_NAMES)
        return self.choice(
            [
                f"your_{name}_here",
                f"<{name.upper()}>",
                f"${{{name.upper()}}}",
                f"{{{{{name}}}}}",
                self.choice(
                    [
                        "changeme",
                        "required",
                        "undefined",
                        "[REDACTED]",
                        "example123",
                        f"test_{name}",
                    ]
                ),
                self.choice("xX*0.") * self.randint(8, 40),
                self.choice(["1234567890" * 3, string.ascii_lowercase])[
                    : self.randint(8, 26)
                ],
                self.choice(_TOKEN_FORMATS)[0]
                + self.choice("xX0") * self.randint(16, 36),
            ]
        )
