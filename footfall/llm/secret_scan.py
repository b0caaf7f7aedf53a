"""Finding and redacting credentials, with built-in functions only.

A generous pattern proposes candidates, and a random forest trained on labelled findings removes
the false positives: checksums, ids, long words, numbers, paths and placeholders. Candidates are
found, scored and replaced within their own row, so texts are never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import let
from footfall.llm.columns import or_empty, with_struct_fields
from footfall.llm.forest import Forest

# Words that names and placeholders are made of, and random strings are not.
DICTIONARY = tuple("""
    access account action admin api app application auth base build cache change class client code
    config connection content context controller create data database default delete dummy element
    enter env error event example factory fake file filter format function get goes handler here
    http image index input insert instance key list local main manager message method model module
    name none null number object option output page password path placeholder private process
    project property provider public read redacted replace request resource response result sample
    secret server service session set settings source src static status storage string system table
    test text this token type update user util value version view with write your
    """.split())
# The prefixes by which public services mark their credentials.
ISSUER_PREFIXES = tuple(
    "AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ pypi- sk- sk_live_ xoxb- xoxp-".split()
)

_CREDENTIAL_NAME = (
    "pass|passwd|password|passphrase|pwd|secret|token|key|credential|auth|bearer"
)
_IDENTIFIER_NAME = (
    r"sha\d*|md5|hash|digest|checksum|commit|revision|etag|integrity|uuid|[\W_]id"
)
_SAMPLE_WORDS = r"\b(?:example|sample|dummy|fake|placeholder|e\.g)\b(?!\.[a-z])"
_SAMPLE_PATH = "test|spec|fixture|mock|example|sample|doc|readme"
_SETTINGS_PATH = (
    r"config|settings|credential|secret|\.(?:env|ya?ml|ini|properties|toml|pem)\b"
)

_KEY_HEADER = "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
_PRIVATE_KEY = _KEY_HEADER + "(?s:.{16,}?)-----END [A-Z ]{0,20}PRIVATE KEY-----"
# Looking at the last letters first spares most words the search for a whole name.
_NAME_SUFFIXES = "|".join(name[-3:] for name in _CREDENTIAL_NAME.split("|"))
_AFTER_NAME = rf"(?<=(?i:{_NAME_SUFFIXES}))(?<=(?i:{_CREDENTIAL_NAME}))"
# A name that is itself a long token may have taken the equals sign with it.
_ASSIGNMENT_PREFIX = (
    rf"""(?:{_AFTER_NAME}["']?\h*+[=:]|(?<==)(?<=(?i:{_CREDENTIAL_NAME})=))\h*+["']?"""
)
_KEYWORD_PREFIX = rf"""{_AFTER_NAME}(?:\h++(?i:is):?|(?<=(?i:bearer))|(?<=--[\w-]{{1,64}}))\h++["']?"""
# The first group is the lead between a telling name and its value, and no part of the candidate.
# The second is set by an assignment, whose value keeps the punctuation that would end a sentence.
_CANDIDATE = r"""(?=["'=:\h])({}()|{})(?:{}|{})|(?<![A-Za-z0-9])(?:{})""".format(
    _ASSIGNMENT_PREFIX,
    _KEYWORD_PREFIX,
    _PRIVATE_KEY,
    r"""[^\s"',;]{6,}(?:\2|(?<![.)]))""",
    "|".join(
        (
            # A private key, a value after a long name, a password in a URL, any long token.
            _PRIVATE_KEY,
            rf"""(?<==)(?<=(?i:{_CREDENTIAL_NAME})=)[^\s"',;]{{6,}}""",
            r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{3,128}(?=@)",
            r"[\w+/-]{16,}+(?:\.[\w-]{10,}+){0,2}(?:==?(?![\w\"']))?",
        )
    ),
)
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class SecretModel:
    """A forest, the dictionary that it was trained with, and the score that makes a secret."""

    forest: Forest
    dictionary: Sequence[str]
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        max_findings: int = 100_000,
    ) -> "SecretModel":
        """Train on findings with `value`, `before`, `after`, `path` and the label `is_secret`.

        Findings without a value or a label are ignored, and other nulls are empty. At most
        `max_findings` are used, chosen by their hash, so the model does not depend on row order.
        """
        parts = ("value", "before", "after", "path")
        chosen = (
            findings.select(*parts, "is_secret")
            .filter("value <> '' AND is_secret IS NOT NULL")
            .orderBy(F.xxhash64(*parts), "is_secret")
            .limit(max_findings)
        )
        features = _extract_features(*map(or_empty, parts), dictionary)
        examples = chosen.select(
            features.alias("features"), F.col("is_secret").alias("label")
        )
        return cls(Forest.fit(examples), dictionary)

    def score(
        self, value: Column, before: Column, after: Column, path: Column
    ) -> Column:
        return self.forest.score(
            _extract_features(value, before, after, path, self.dictionary)
        )


def find_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None
) -> DataFrame:
    """One row per candidate in each `text`, with the forest's `score` and verdict, `is_secret`.

    `start` (from 0) and `length` are in code points; of the value itself only a `preview` is
    returned. `path` names the column that says where a document came from, if there is one. Null
    texts have no candidates, and each of several equal rows has its own.
    """

    def findings(values: Column, gaps: Column, scores: Column) -> Column:
        def describe(end: Column, place: Column) -> Column:
            value, score = values[place], scores[place]
            return F.struct(
                (end - F.length(value)).alias("start"),
                F.length(value).alias("length"),
                F.left(value, F.least(F.lit(4), F.length(value) / 5).cast("int")).alias(
                    "preview"
                ),
                score.alias("score"),
                (score >= model.threshold).alias("is_secret"),
            )

        strides = F.transform(
            values, lambda value, place: F.length(gaps[place]) + F.length(value)
        )
        return F.transform(let(strides, _prefix_sums), describe)

    return docs.select("doc_id", F.inline(_scan(model, path, findings)))


def redact_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in `text` by `mask`, and count them in `n_secrets`.

    All other characters stay as they are, and so does a null text.
    """

    def redact(values: Column, gaps: Column, scores: Column) -> Column:
        def shown(value: Column, score: Column) -> Column:
            return F.when(score >= model.threshold, mask).otherwise(value)

        parts = F.zip_with(
            gaps, F.zip_with(values, scores, shown), lambda a, b: F.array(a, b)
        )
        return F.struct(
            F.array_join(F.flatten(parts), "").alias("text"),
            F.size(F.filter(scores, lambda score: score >= model.threshold)).alias(
                "n_secrets"
            ),
        )

    untouched = F.struct("text", F.lit(0).alias("n_secrets"))
    return with_struct_fields(docs, F.coalesce(_scan(model, path, redact), untouched))


def _scan(
    model: SecretModel,
    path: str | None,
    result: Callable[[Column, Column, Column], Column],
) -> Column:
    """`result` of a text's candidates, the gaps around them and their scores; null without any."""
    origin = or_empty(path) if path else F.lit("")
    reach = F.lit(_CONTEXT_CHARS)

    def scored(values: Column, gaps: Column, leads: Column) -> Column:
        def score(value: Column, place: Column) -> Column:
            lead = F.regexp_replace(leads[place], r"\h+", " ")
            before = F.right(
                F.concat_ws("", F.get(values, place - 1), gaps[place], lead), reach
            )
            context = F.array(before, F.left(gaps[place + 1], reach))
            return let(
                context, lambda around: model.score(value, around[0], around[1], origin)
            )

        def finish(whole_gaps: Column) -> Column:
            scores = F.transform(values, score)
            return let(scores, lambda known: result(values, whole_gaps, known))

        return let(
            F.zip_with(gaps, leads, lambda gap, lead: F.concat_ws("", gap, lead)),
            finish,
        )

    def split(matches: Column) -> Column:
        def without(leads: Column) -> Column:
            values = F.zip_with(
                matches, leads, lambda m, lead: F.substr(m, F.length(lead) + 1)
            )
            parts = F.array(values, F.split("text", _CANDIDATE))
            return let(parts, lambda known: scored(known[0], known[1], leads))

        leads = F.regexp_extract_all("text", F.lit(_CANDIDATE), 1)
        return F.when(F.size(matches) > 0, let(leads, without))

    return let(F.regexp_extract_all("text", F.lit(_CANDIDATE), 0), split)


def _prefix_sums(numbers: Column) -> Column:
    """The prefix sums of an array that is not empty, by adding ever more distant elements."""

    def add_earlier(totals: Column, level: Column) -> Column:
        reach = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            totals,
            lambda total, place: F.coalesce(
                total + F.get(totals, place - reach), total
            ),
        )

    levels = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers))))
    return F.aggregate(levels, numbers, add_earlier)


def _extract_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    length = F.length(value)

    def rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def named(names: str) -> Column:
        return before.rlike(rf"(?i)(?:{names})s?[^\p{{L}}\p{{N}}\n]+(?:is\W+)?\z")

    known_words = "|".join(
        rf"\Q{word}\E" for word in sorted(dictionary, key=len, reverse=True)
    )
    features = (
        length,
        # Transitions between kinds of characters, and how varied the characters are.
        rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        rate("[a-z](?=[A-Z])"),
        rate(r"(.)(?=\1)"),
        rate("[0-9]"),
        rate("[^A-Za-z0-9]"),
        rate(r"[.()\[\]{}<>]"),
        value.rlike(rf"^(?:{'|'.join(ISSUER_PREFIXES)}|{_KEY_HEADER})"),
        # Dictionary coverage.
        1 - F.length(F.regexp_replace(value, f"(?i){known_words}", "")) / length,
        # The path.
        path.rlike(f"(?i){_SAMPLE_PATH}"),
        path.rlike(f"(?i){_SETTINGS_PATH}"),
        # Neighbouring words.
        named(_CREDENTIAL_NAME) | before.rlike(r"://[^\s:/@]+:$"),
        named(_IDENTIFIER_NAME),
        before.rlike(r"[=:]\W*$"),
        F.concat_ws(" ", before, after).rlike(f"(?i){_SAMPLE_WORDS}"),
    )
    return F.array(*(feature.cast("double") for feature in features))
