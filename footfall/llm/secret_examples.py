"""Synthetic labelled findings for bootstrapping the secret scanner until reviewed ones exist.

They are generated from public credential formats and common false positives. Every value is
derived from a row number, so none is a real credential. Add reviewed findings with `unionByName`.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.secret_scan import DICTIONARY, ISSUER_PREFIXES

# Text that directly precedes a credential, a non-secret identifier, or any kind of value.
_CREDENTIAL_PREFIXES = (
    'token = "',
    "API_KEY=",
    '"client_secret": "',
    "password: ",
    "Authorization: Bearer ",
    "the password is ",
    "--access-key ",
    "postgres://admin:",
)
_IDENTIFIER_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    '"request_id": "',
    "integrity ",
)
_NEUTRAL_PREFIXES = ("", "see ", "(", "| ", "name = ", 'href="', "import ", "Note: ")
_CODE_TEMPLATES = (
    "%s.%s(%s)",
    "%s._%s[%s]",
    "%s.%s",
    "%s(%s",
    "%2$s[-%3$s]",
    "%3$s.1.%3$s.0",
)
_NAME_TEMPLATES = ("%s_%s%s", "%1$s%3$s_%2$s", "%2$s_%1$s_%3$s", "%2$s%3$s%1$s")
_SAMPLE_REMARKS = ("for example", "a sample")
_SAMPLE_PATHS = ("tests/data.py", "README.md")
_REMARKS = (
    "",
    "",
    "",
    "",
    "",
    "",
    "and then",
    "we found",
    "settings",
    *_SAMPLE_REMARKS,
)
_PRODUCTION_PATHS = ("", "", "crawl", "src/main.py", "config/app.yaml", ".env")


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate findings with columns `value`, `before`, `after`, `path` and `is_secret`.

    A credential without an issuer prefix is labelled non-secret if it is in a test or README and
    the surrounding text calls it a sample. With only one of these signals it is still a secret.
    """
    rng = _RandomColumns(seed)
    mixed_prefixes = _CREDENTIAL_PREFIXES[:3] + _NEUTRAL_PREFIXES
    benign_prefixes = _IDENTIFIER_PREFIXES + _NEUTRAL_PREFIXES
    issuer_token = F.concat(
        rng.pick(ISSUER_PREFIXES), rng.any_case(rng.letters_and_digits(16, 60))
    )
    # Short base32 keys often contain no digits, in which case only the prefix identifies them.
    key_id = F.concat(
        rng.pick(("AKIA", "ASIA")), F.upper(rng.base64(16, 16, without="=+/0189"))
    )
    private_key = F.format_string(
        "-----BEGIN PRIVATE KEY-----\n%s-----END PRIVATE KEY-----",
        F.repeat(F.concat(rng.base64(64, 64), F.lit("\n")), rng.number(1, 26)),
    )
    password = F.concat(
        F.initcap(rng.letters(3, 9)), rng.pick("!#_@7"), rng.digits(1, 4)
    )
    uuid = F.concat_ws("-", *(rng.hex(size, size) for size in (8, 4, 4, 4, 12)))
    masked = F.repeat(rng.pick("xX0*"), rng.number(8, 40))
    placeholder = F.printf(
        rng.pick(("${%s}", "<%s>", "{{%s}}", "os.environ[%s]")), rng.name(2)
    )
    code = F.printf(
        rng.pick(_CODE_TEMPLATES), rng.letters(3, 9), rng.name(1), rng.digits(1, 2)
    )
    identifier = F.printf(
        rng.pick(_NAME_TEMPLATES), rng.letters(4, 12), rng.name(2), rng.digits(1, 2)
    )
    generic_tokens = (
        rng.any_case(rng.hex(20, 64)),
        rng.letters_and_digits(10, 48),
        rng.base64(20, 86),
        password,
        uuid,
    )
    categories = (
        *((True, value, _CREDENTIAL_PREFIXES) for value in generic_tokens),
        (
            False,
            F.elt(rng.number(1, len(generic_tokens)), *generic_tokens),
            _CREDENTIAL_PREFIXES,
        ),
        (True, issuer_token, mixed_prefixes),
        (True, key_id, mixed_prefixes),
        (True, private_key, mixed_prefixes),
        (False, rng.any_case(rng.hex(16, 64)), benign_prefixes),
        (False, rng.base64(20, 86), benign_prefixes),
        (False, uuid, benign_prefixes),
        (False, rng.digits(16, 24), benign_prefixes),
        (False, rng.any_case(F.initcap(rng.letters(16, 28))), benign_prefixes),
        (False, rng.any_case(rng.letters(6, 24)), mixed_prefixes),
        (False, F.initcap(rng.letters(6, 12)), mixed_prefixes),
        (False, rng.name(4), mixed_prefixes),
        (False, rng.any_case(identifier), benign_prefixes),
        (False, rng.name(2), _CREDENTIAL_PREFIXES),
        (False, code, _CREDENTIAL_PREFIXES),
        (False, placeholder, _CREDENTIAL_PREFIXES),
        (
            False,
            F.concat(rng.pick(("",) * 8 + ISSUER_PREFIXES), masked),
            mixed_prefixes,
        ),
    )
    category = (F.col("id") % len(categories)).cast("int")
    labels, values, prefix_choices = zip(*categories)
    prefix = F.array(*map(rng.pick, prefix_choices))[category]
    is_generic = category < len(generic_tokens)
    is_sample = category == len(generic_tokens)
    remark_side = rng.number(0, 1)
    sample_remark = rng.pick(_SAMPLE_REMARKS)
    before, after = (
        F.when(is_sample & (remark_side == side), sample_remark).otherwise(
            rng.pick(_REMARKS)
        )
        for side in range(2)
    )
    has_sample_remark = before.isin(*_SAMPLE_REMARKS) | after.isin(*_SAMPLE_REMARKS)
    path = (
        F.when(is_sample, rng.pick(_SAMPLE_PATHS))
        .when(is_generic & has_sample_remark, rng.pick(_PRODUCTION_PATHS))
        .otherwise(rng.pick(_PRODUCTION_PATHS + _SAMPLE_PATHS))
    )
    return spark.range(n_findings, numPartitions=1).select(
        F.elt(category + 1, *values).alias("value"),
        F.concat_ws(" ", before, prefix).alias("before"),
        after.alias("after"),
        path.alias("path"),
        F.lit(list(labels))[category].alias("is_secret"),
    )


class _RandomColumns:
    """Generator of independent pseudo-random columns, each determined by the row's `id`."""

    def __init__(self, seed: int):
        self._salts = (F.lit(f"{seed}-{index}") for index in count())

    def number(self, low: int, high: int) -> Column:
        return low + F.pmod(F.hash("id", next(self._salts)), F.lit(high - low + 1))

    def pick(self, choices: Sequence[str]) -> Column:
        return F.split(F.lit("\n".join(choices)), "\n")[
            self.number(0, len(choices) - 1)
        ]

    def any_case(self, text: Column) -> Column:
        return F.when(self.number(0, 3) == 0, F.upper(text)).otherwise(text)

    def hex(self, min_length: int, max_length: int) -> Column:
        digest = F.sha2(F.concat_ws(":", "id", next(self._salts)), 512)
        return F.left(digest, self.number(min_length, max_length))

    def base64(self, min_length: int, max_length: int, without: str = "=") -> Column:
        encoded = F.regexp_replace(
            F.base64(F.unhex(self.hex(128, 128))), rf"[\s{without}]", ""
        )
        return F.left(encoded, self.number(min_length, max_length))

    def letters_and_digits(self, min_length: int, max_length: int) -> Column:
        return self.base64(min_length, max_length, without="=+/")

    def letters(self, min_length: int, max_length: int) -> Column:
        return F.lower(self.base64(min_length, max_length, without="=+/0-9"))

    def digits(self, min_length: int, max_length: int) -> Column:
        return F.translate(self.hex(min_length, max_length), "abcdef", "135790")

    def name(self, n_words: int) -> Column:
        """Join random dictionary words in the style of a variable name, constant or path."""
        spaced = F.concat_ws(" ", *(self.pick(DICTIONARY) for _ in range(n_words)))
        cased = F.when(self.number(0, 1) == 0, F.initcap(spaced)).otherwise(spaced)
        return self.any_case(
            F.replace(cased, F.lit(" "), self.pick(("", "_", "-", "/")))
        )
