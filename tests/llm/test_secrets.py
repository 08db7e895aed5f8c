"""Test secret detection and redaction. All credentials are fake, and most come from a seeded generator."""

import random
import string

import pytest

from closebell.llm.secret_examples import generate_training_findings
from closebell.llm.secrets import scan_secrets, train_forest
from tests.builders import values
from tests.llm.texts import create_documents_df, generate_text, table

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits


def generate_random_string(alphabet: str, length: int, seed: int = 0) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(generate_training_findings(spark))


def test_redacts_secrets_and_preserves_lookalikes(spark, forest):
    secrets = [
        ('é😀 service_token = "{}" and more', generate_random_string(HEX, 40)),
        ("export STORAGE_SECRET={}\n", generate_random_string(BASE62 + "+/", 40)),
        ("I pasted {} by mistake", "ghp_" + generate_random_string(BASE62, 36)),
        ("mysql://root:{}@db.test/app", "Zebra4821!"),
        (
            "-----BEGIN EC PRIVATE KEY-----\n{}\n",
            generate_random_string(BASE62 + "+/", 64),
        ),
    ]
    non_secrets = [
        f"fixed in commit {generate_random_string(HEX, 40)}.",
        f'sha256 = "{generate_random_string(HEX, 64)}"',
        'api_key = "PUT_YOUR_TOKEN_HERE"',
        "paid 4000123412341234 for an AbstractMessageFactoryProvider",
        "Donaudampfschifffahrtsgesellschaft",
    ]
    texts = [
        *(template.format(value) for template, value in secrets),
        *non_secrets,
        "",
        None,
    ]
    scanned_rows = (
        scan_secrets(
            create_documents_df(spark, enumerate(texts)), forest, path="source"
        )
        .orderBy("doc_id")
        .collect()
    )
    expected_redacted = [template.format("[SECRET]") for template, _ in secrets]
    assert [row.redacted for row in scanned_rows] == [
        *expected_redacted,
        *non_secrets,
        "",
        None,
    ]
    detected_values = [
        row.text[finding.start :][: finding.length]
        for row in scanned_rows
        for finding in row.secrets
    ]
    assert detected_values == [value for _, value in secrets]


def test_fully_redacts_unquoted_credentials(spark, forest):
    # These are fake credentials.
    secrets = [
        ("db:\n  password: {}\n  port: 5432", "Winter2024!"),
        ("[db]\r\npassword = {}\r\n", "Zebra4821!"),
        ("DB_PASSWORD            =\t{} # live", "Zebra4821!"),
        ("{{pwd:{}, port: 1}}", "Qx7!kP29"),
        ("auth:{{password:{},key:1}}", "Zebra4821!"),
        ("password: {}", "x9!" + generate_random_string(BASE62, 18) + "&4"),
        ("the password is {} for now", "Zebra4821!"),
        ("token: {}. Then", generate_random_string(HEX, 40)),
        ("auth: mysql://root:{}@db.test/app", "Zebra4821!"),
        ("token = wrap({})", "ghp_" + generate_random_string(BASE62, 36)),
    ]
    non_secrets = [
        *(
            "password: ${SECRET_TOKEN}",
            "password: required",
            "season: Winter2024!",
            "the key is somewhere.",
        ),
        *("token = self.next_token()", "key: Optional[str] = None"),
    ]
    texts = [*(template.format(value) for template, value in secrets), *non_secrets]
    scanned_rows = (
        scan_secrets(create_documents_df(spark, enumerate(texts)), forest)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.redacted for row in scanned_rows] == [
        *(template.format("[SECRET]") for template, _ in secrets),
        *non_secrets,
    ]


def test_unquoted_value_with_punctuation_scores_same_as_quoted(spark, forest):
    # This is a fake password.
    texts = ["password: Zebra.4821!", 'password: "Zebra.4821!"']
    scanned_rows = (
        scan_secrets(create_documents_df(spark, enumerate(texts)), forest, min_score=0)
        .orderBy("doc_id")
        .collect()
    )
    [unquoted], [quoted] = (row.secrets for row in scanned_rows)
    assert (unquoted.length, unquoted.score) == (11, quoted.score)


def test_does_not_redact_ordinary_source_code(spark, forest):
    lines = [
        "#    http://www.apache.org/licenses/LICENSE-2.0",
        "pickle.dumps(value, pickle.HIGHEST_PROTOCOL)",
        ">>> frame.head()  # doctest: +NORMALIZE_WHITESPACE",
        'raise Failure(errorClass="INVALID_WHEN_USAGE")',
        'def cache(self) -> "DStream[T]":',
        "class LxmlXMLFormatter:",
        "limit = MAX_DECIMAL16_PRECISION",
        'rows.sort(key="arrival_time_utc")',
    ]
    scanned_rows = (
        scan_secrets(create_documents_df(spark, enumerate(lines)), forest)
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.n_candidates for row in scanned_rows)
    assert [row.redacted for row in scanned_rows] == lines


@pytest.mark.parametrize(
    "alphabet, length", [(HEX, 32), (BASE62 + "-_", 43), (BASE62 + "!#$%*", 14)]
)
def test_detects_assigned_credentials_from_independent_generator(
    spark, forest, alphabet, length
):
    templates = [
        'SLACK_TOKEN = "{}"',
        "apiKey: '{}',",
        "export APP_SECRET={}",
        '{{"password": "{}"}}',
    ] * 25
    texts = [
        template.format(generate_random_string(alphabet, length, seed))
        for seed, template in enumerate(templates)
    ]
    assert (
        scan_secrets(create_documents_df(spark, enumerate(texts)), forest)
        .filter("size(secrets) = 1")
        .count()
        >= 95
    )


def test_path_distinguishes_test_password_from_production_password(spark, forest):
    rows = [
        (None, 'password = "Zebra4821!"', None, path)
        for path in ("prod/app.ini", "spec/login.rb")
    ] * 2
    scanned_df = scan_secrets(create_documents_df(spark, rows), forest, path="source")
    assert (
        values(scanned_df.filter("size(secrets) > 0"), "source") == ["prod/app.ini"] * 2
    )


def test_handles_long_text_with_many_candidates(spark, forest):
    tokens = [generate_random_string(HEX, 40, seed) for seed in range(1_500)]
    text = generate_text(1, 100_000) + "".join(
        f'\ntoken = "{token}", commit {token[::-1]}' for token in tokens
    )
    row = scan_secrets(create_documents_df(spark, [(1, text)]), forest).first()
    assert row.n_candidates == 3_000
    assert [
        text[finding.start : finding.start + finding.length] for finding in row.secrets
    ] == tokens


def test_accuracy_on_quoted_held_out_findings(spark, forest):
    held_out_df = generate_training_findings(spark, 8_000).subtract(
        generate_training_findings(spark)
    )
    texts_df = held_out_df.filter("before RLIKE '[\"\\']$'").selectExpr(
        "*", "before || value || '\"' AS text"
    )
    accuracy_expr = "avg(int(is_secret = (size(secrets) > 0)))"
    count, accuracy = (
        scan_secrets(texts_df, forest, path="path")
        .selectExpr("count(*)", accuracy_expr)
        .first()
    )
    assert count > 500 and accuracy > 0.97


def test_accuracy_and_recall_on_held_out_findings_with_any_prefix(spark, forest):
    held_out_df = generate_training_findings(spark, 8_000).subtract(
        generate_training_findings(spark)
    )
    suffix_expr = r"""CASE WHEN before RLIKE '["\']$' THEN '"' WHEN before LIKE '%://%:' THEN '@host' ELSE '\n' END"""
    texts_df = held_out_df.selectExpr("*", f"before || value || {suffix_expr} AS text")
    metric_exprs = (
        "count(*)",
        "avg(int(is_secret = (size(secrets) > 0)))",
        "avg(if(is_secret, sign(size(secrets)), NULL))",
    )
    count, accuracy, recall = (
        scan_secrets(texts_df, forest, path="path").selectExpr(*metric_exprs).first()
    )
    assert count > 1_500 and accuracy > 0.97 and recall > 0.97


@pytest.mark.parametrize(
    "findings, count",
    [([], 1), ([("a", None, None, None, False), ("b", "", "", "", None)], 0)],
)
def test_empty_or_single_class_training_data_gives_constant_forest(
    spark, findings, count
):
    forest = train_forest(table(spark, FINDINGS_SCHEMA, findings))
    assert (
        len(
            scan_secrets(
                create_documents_df(spark, [(1, generate_random_string(HEX, 40))]),
                forest,
            )
            .first()
            .secrets
        )
        == count
    )


def test_handles_empty_input_and_avoids_shuffles_and_python_udfs(
    spark, forest, plan_of
):
    assert scan_secrets(create_documents_df(spark, []), forest).isEmpty()
    plan = plan_of(scan_secrets(create_documents_df(spark, [(1, "a")]), forest))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "UDF"))
