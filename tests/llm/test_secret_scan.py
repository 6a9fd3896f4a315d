"""Tests for the secret scanner. All credentials are fake, derived by hashing a fixed string."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from isohyet.llm.forest import fit_forest
from isohyet.llm.secret_scan import (
    REDACTION,
    fit_secret_model,
    list_findings,
    scan_secrets,
)
from isohyet.llm.starter_findings import generate_starter_findings
from tests.llm.corpora import make_documents_df, get_physical_plan, generate_text

HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_TOKEN = base64.b64encode(
    hashlib.sha512(b"made up").digest(), b"xY"
).decode()[:64]
PEM_BOUNDARY_TEMPLATE = "-----{} RSA PRIVATE KEY-----"

SECRETS = [
    ('so token = "{}" and more', HEX_TOKEN),
    ('TOKEN = "{}"!!', HEX_TOKEN.upper()),
    ("export DEPLOY_API_KEY={}\nnext", ALPHANUMERIC_TOKEN[:32]),
    ('{{"client_secret": "{}"}}', ALPHANUMERIC_TOKEN[:40]),
    ("curl -H 'Authorization: Bearer {}'", ALPHANUMERIC_TOKEN[:48]),
    ("wir haben {} gefunden", "AKIA" + ALPHANUMERIC_TOKEN[:16].upper()),
    ("use {} to push", "ghp_" + ALPHANUMERIC_TOKEN[:36]),
    ("mysql://root:{}@db.example.com/x", ALPHANUMERIC_TOKEN[:12]),
    ("password: {}", "Zq7" + ALPHANUMERIC_TOKEN[:8]),
    (
        "a\n{}\nb",
        f"{PEM_BOUNDARY_TEMPLATE.format('BEGIN')}\n{ALPHANUMERIC_TOKEN}\n{ALPHANUMERIC_TOKEN}\n{PEM_BOUNDARY_TEMPLATE.format('END')}",
    ),
]
NON_SECRETS = [
    f"fixed in commit {HEX_TOKEN}.",
    f"sha256: {HEX_TOKEN}{HEX_TOKEN[:24]}",
    'request_id = "3f2b8c1e-9d4a-4e6b-8a17-52c0de91f7ab"',
    'api_key = "your_api_key_here"',
    "password: changeme",
    "token=${ACCESS_TOKEN}",
    "class AbstractRequestHandlerFactory2 extends Base",
    "see https://example.com/docs/2019/report/index for more",
    "The key: patience, and Donaudampfschifffahrtsgesellschaft.",
    'secret = "xxxxxxxxxxxxxxxxxxxxxxxx"',
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(generate_starter_findings(spark))


def redacted(spark, model, texts):
    scanned = scan_secrets(make_documents_df(spark, enumerate(texts)), model, path=None)
    return [row.redacted for row in sorted(scanned.collect())]


def test_credentials_are_redacted(spark, model):
    texts = [template.format(value) for template, value in SECRETS]
    assert redacted(spark, model, texts) == [
        template.format(REDACTION) for template, _ in SECRETS
    ]


def test_non_secrets_are_not_redacted(spark, model):
    assert redacted(spark, model, NON_SECRETS) == NON_SECRETS


def test_handles_edge_case_rows(spark, model):
    secret_text = f'token = "{HEX_TOKEN}"'
    filler = generate_text(1, 100_000)
    unterminated_pem = (
        PEM_BOUNDARY_TEMPLATE.format("BEGIN")
        + f"\n{ALPHANUMERIC_TOKEN}" * 3
        + " a-b" * 50_000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{filler} é {secret_text}"),
        (4, "a" * 500_000),
        (5, unterminated_pem),
    ]
    rows += [(None, secret_text), (None, secret_text)]
    corpus = make_documents_df(spark, rows, ["findings", "redacted", "_gaps"])
    corpus = corpus.withColumn("source", F.lit(None))
    scanned = scan_secrets(corpus, model)
    actual = scanned.sort("doc_id").select("n_secrets", "redacted").collect()
    redacted_text = secret_text.replace(HEX_TOKEN, REDACTION)
    assert actual == [
        *[(1, redacted_text)] * 2,
        (0, None),
        (0, ""),
        (1, f"{filler} é {redacted_text}"),
        (0, "a" * 500_000),
        (1, REDACTION + " a-b" * 50_000),
    ]
    assert not any(
        operator in get_physical_plan(scanned)
        for operator in ("EvalPython", "InArrow", "Exchange")
    )
    assert scan_secrets(corpus.limit(0), model).collect() == []


def test_model_learns_path_features_from_reviewed_findings(spark, model):
    corpus = spark.range(60).select(
        F.col("id").alias("doc_id"),
        F.format_string('token = "%s"', F.sha1(F.col("id").cast("string"))).alias(
            "text"
        ),
        F.expr("if(id % 2 = 0, 'src/app.py', 'tests/data.py')").alias("source"),
    )
    reviewed = list_findings(corpus.filter("doc_id < 40"), model).withColumn(
        "is_secret", F.expr("if(doc_id = 7, NULL, doc_id % 2 = 0)")
    )
    scanned = scan_secrets(
        corpus.filter("doc_id >= 40"), fit_secret_model(reviewed, depth=4)
    )
    assert all(row.n_secrets == 1 - row.doc_id % 2 for row in scanned.collect())


def test_forest_learns_feature_interaction(spark):
    features = F.array(*(F.pmod(F.hash("id", F.lit(n)), 32) for n in range(4)))
    df = spark.range(3000).select(F.col("id").alias("key"), features.alias("features"))
    df = df.withColumn("label", F.expr("(features[0] > 9) != (features[2] > 21)"))
    forest = fit_forest(df.filter("key < 2000"), n_trees=10, depth=5, feature_share=0.7)
    is_correct = (forest.probability(F.col("features")) > 0.5) == F.col("label")
    assert df.filter("key >= 2000").filter(is_correct).count() > 970
    untrained = fit_forest(df.limit(0), n_trees=2, depth=1)
    assert df.select(untrained.probability(F.col("features"))).first() == (0.5,)
