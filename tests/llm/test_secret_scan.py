"""All credentials in these tests are fake (random or handwritten) and grant no access."""

import random
import string
import uuid
from base64 import b64encode

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from footfall.llm.forest import Forest
from footfall.llm.secret_examples import generate_synthetic_findings
from footfall.llm.secret_scan import SecretModel, find_secrets, redact_secrets
from footfall.scratch import materialize
from footfall.session import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    documents,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

RNG = random.Random(1)


def random_string(length, alphabet=string.ascii_letters + string.digits):
    return "".join(RNG.choices(alphabet, k=length))


def random_hex(length):
    return random_string(length, "0123456789abcdef")


PEM_BOUNDARY_TEMPLATE = "-----{} RSA PRIVATE KEY-----"
LONG_PEM_BODY_LINES = [
    b64encode(random.Random(line).randbytes(48)).decode() for line in range(400)
]
SECRETS = [
    ('so token = "{}" and', random_hex(40)),
    ("export SERVICE_SECRET_KEY={}\n", random_string(40)),
    (
        "use {} to sign in",
        "AKIA" + random_string(16, string.ascii_uppercase + "234567"),
    ),
    ("or else {}", "AKIA" + random_string(16, string.ascii_uppercase)),
    ("({})", "ghp_" + random_string(36)),
    ("{{'apiKey': '{}'}}", random_string(32)),
    ("mysql://root:{}@db.example/x", random_string(14)),
    ("password: {}\n", "Zorblat#42"),
    ("password" + " " * 100 + "=\t {}\n", "Zorblat#43"),
    ("the password is {}.", "Zorblat#44"),
    ("run --access-key {} now", "q7Rk2ZpX9wLm"),
    ("Authorization: Bearer {}", "t5Hv8NcY3dQe"),
    (
        'key = "{}"',
        "\n".join(
            [
                PEM_BOUNDARY_TEMPLATE.format("BEGIN"),
                *LONG_PEM_BODY_LINES,
                PEM_BOUNDARY_TEMPLATE.format("END"),
            ]
        ),
    ),
    (
        "Authorization: Bearer {}",
        f"eyJ{random_string(20)}.{random_string(40)}.{random_string(30)}",
    ),
    (
        "\n{}\n",
        "\n".join(
            [
                PEM_BOUNDARY_TEMPLATE.format("BEGIN"),
                random_string(128),
                PEM_BOUNDARY_TEMPLATE.format("END"),
            ]
        ),
    ),
]
NON_SECRETS = [
    f"fixed in commit {random_hex(40)} last week",
    f'"sha256": "{random_hex(64)}"',
    f"request {uuid.UUID(int=RNG.getrandbits(128))} failed",
    "der Donaudampfschifffahrtsgesellschaft gehört",
    "new AbstractSingletonProxyFactoryBean()",
    "open /usr/local/share/application/settings",
    'api_key = "YOUR_API_KEY_HERE"',
    "token = ${ACCESS_TOKEN}",
    "password: xxxxxxxxxxxx",
    "the key is important",
    "the secret is patience.",
    "order 4000123412341234 shipped",
]


@pytest.fixture(scope="module")
def model(spark):
    return SecretModel.fit(generate_synthetic_findings(spark))


def test_classifies_held_out_findings_accurately(spark, model):
    held_out = materialize(generate_synthetic_findings(spark, 2000, seed=1))
    prediction = (
        model.score(*map(F.col, ("value", "before", "after", "path")))
        >= model.threshold
    )
    is_correct = (prediction == F.col("is_secret")).cast("int")
    accuracies = dict(held_out.groupBy("is_secret").agg(F.avg(is_correct)).collect())
    assert accuracies[True] > 0.97 and accuracies[False] > 0.97


def test_detects_held_out_secrets_in_context(spark, model):
    held_out = (
        materialize(generate_synthetic_findings(spark, 2000, seed=1))
        .filter("is_secret")
        .selectExpr(
            "struct(length(before) AS start, length(value) AS length, value) AS doc_id",
            "concat(before, value, if(before LIKE '%://%', '@db ', ' '), after) AS text",
            "path",
        )
    )
    findings = find_secrets(held_out, model, "path")
    exact_matches = findings.filter(
        "is_secret AND start = doc_id.start AND length = doc_id.length"
    )
    assert exact_matches.count() / held_out.count() > 0.97


def test_reports_exact_secret_spans(spark, model):
    texts = ["é\U0001f33b " + template.format(value) for template, value in SECRETS]
    findings = find_secrets(documents(spark, texts), model).filter("is_secret")
    spans = collect_sorted_rows(findings, "doc_id", "start", "length")
    assert [texts[n][start : start + length] for n, start, length in spans] == [
        v for _, v in SECRETS
    ]


def test_non_secret_candidates_are_reported_but_not_flagged(spark, model):
    findings = find_secrets(documents(spark, NON_SECRETS), model)
    assert collect_sorted_rows(findings, "doc_id", "is_secret") == [
        (n, False) for n in range(len(NON_SECRETS))
    ]


def test_redaction_replaces_only_secrets(spark, model):
    def build_text(replacement):
        parts = [
            template.format(replacement or value) for template, value in SECRETS
        ] + NON_SECRETS
        return " ;\n".join([*parts, generate_text(0, 20_000), *parts])

    rows = [
        (None, build_text(None)),
        (1, None),
        (2, ""),
        (3, "plain words"),
        (3, "plain words"),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    redacted_df = redact_secrets(
        docs.withColumn("path", F.lit(None).cast("string")), model, "path"
    )
    assert redacted_df.columns == [*docs.columns, "n_secrets"]
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_secrets") == [
        (None, build_text("[SECRET]"), 2 * len(SECRETS)),
        *((*row, 0) for row in rows[1:]),
    ]


def test_ignores_only_generic_tokens_marked_as_examples_in_example_paths(spark, model):
    token = f'token = "{random_hex(40)}"'
    files = [
        (0, f"for example {token}", "README.md"),
        (1, f"for example {token}", "lib/db.py"),
        (2, token, "README.md"),
        (3, f'for example token = "ghp_{random_string(36)}"', "README.md"),
    ]
    docs = create_literal_df(spark, files, "doc_id long, text string, file string")
    actual = collect_sorted_rows(
        find_secrets(docs, model, "file"), "doc_id", "is_secret"
    )
    assert actual == [(0, False), (1, True), (2, True), (3, True)]


def test_model_learns_path_features_from_labelled_findings(spark):
    training_rows = [
        (random_hex(32), "token = ", None, path, path == "app.py")
        for path in ("app.py", "tests/fixture.py") * 100
    ] + [
        (None, None, None, None, True),
        ("", "", "", "", True),
        ("unlabelled", "", "", "", None),
    ]
    schema = "value string, before string, after string, path string, is_secret boolean"
    model = SecretModel.fit(create_literal_df(spark, training_rows, schema))
    text = f"token = {random_hex(32)}"
    files = [(1, text, "lib/db.py"), (1, text, "lib/db.py"), (2, text, "test/db.py")]
    docs = create_literal_df(spark, files, "doc_id long, text string, file string")
    actual = collect_sorted_rows(
        find_secrets(docs, model, "file"), "doc_id", "start", "is_secret"
    )
    assert actual == [(1, 8, True), (1, 8, True), (2, 8, False)]


def test_forest_expression_matches_mllib_predictions(spark):
    training_df = spark.range(400, numPartitions=1).selectExpr(
        "array(double(id % 17), hash(id) / 1e9) AS features",
        "hash(id) % 3 + id % 17 > 8 AS label",
    )
    forest = Forest.fit(training_df, n_trees=1, depth=6)
    scored_df = training_df.select(
        forest.score(F.col("features")).alias("score"),
        array_to_vector(F.col("features")).alias("features"),
        F.col("label").cast("double"),
    )
    predictions = (
        RandomForestClassifier(numTrees=1, maxDepth=6, seed=0)
        .fit(scored_df)
        .transform(scored_df)
    )
    assert len(forest.nodes) > 5 and predictions.filter("score <> prediction").isEmpty()


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, model, capsys):
    docs = materialize(documents(spark, []))
    redact_secrets(docs, model).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "UDF", "Exchange")
    )
    assert find_secrets(docs, model).isEmpty()
