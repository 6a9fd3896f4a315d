"""Credential detection and redaction using only native Spark expressions.

A high-recall regex extracts candidates. A random forest trained on labelled findings then filters
out false positives such as checksums, identifiers, paths and placeholders.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.batches import passthrough_columns, let
from isohyet.llm.forest import MAX_FEATURE, Forest, fit_forest

REDACTION = "[SECRET]"
CONTEXT_CHARS = 40

# Words commonly found in placeholders and identifiers.
DICTIONARY = tuple(
    """access account admin api app application auth base build cache change changeme client code
    config content controller create data database default demo development docs dummy enter env
    environ example factory fake false file get handler here home images index insert internal key
    lib list local main manager me model module my name new none null number options page pass
    password path placeholder private production project public redacted release replace report
    request required response sample secret server service session settings source src static
    string test the this todo token true type undefined update user utils value version view with
    your""".split()
)

# Context keywords that indicate a credential or a harmless value, respectively.
_CREDENTIAL_WORDS = (
    "key|token|secret|passw(?:or)?d|passphrase|pwd|credentials?|auth|bearer"
)
_HARMLESS_WORDS = (
    "commit|sha\\d*|md5|hash|checksum|digest|uuid|guid|id|etag|revision|fingerprint|integrity"
    "|public|example|sample"
)
# Paths that typically contain real credentials and dummy credentials, respectively.
_SETTINGS_PATH_PATTERN = r"(?i)\.env|\.pem|config|settings|credentials|secrets"
_EXAMPLE_PATH_PATTERN = (
    r"(?i)(?<![a-z])(tests?|examples?|samples?|fixtures?|docs?|readme)(?![a-z])"
)
# Documented prefixes of common credential formats.
_KNOWN_FORMAT_PATTERN = (
    r"-----BEGIN|(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_\w{30}|github_pat_|glpat-|xox[abprs]-"
    r"|[sr]k_(?:live|test)_|sk-[\w-]{20}|AIza[\w-]{30}|eyJ[\w-]{8,200}\.eyJ"
)

_CANDIDATE_PATTERN = "(?<![A-Za-z0-9])(?:{})".format(
    "|".join(
        [
            # A private key, possibly truncated.
            r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,8}-----"
            r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,40}-----|(?:\s*+[A-Za-z0-9+/=]{16,}+)*+)",
            # A JSON Web Token (JWT).
            r"eyJ[\w-]{8,200}+\.[\w-]{8,}+\.[\w-]*+",
            # The password in a URL.
            r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{3,256}+(?=@)",
            # A value assigned to a name that ends in a credential keyword.
            rf"(?<=[=:\"']|[=:] )(?<=(?i:{_CREDENTIAL_WORDS})[\"']? ?[=:] ?[\"']?)"
            r"[^\s\"',;\[\]]{6,}+",
            # A long token with a digit or uppercase letter after its first character.
            r"(?<![+/_-])(?=[\w+/-]{20})(?=.[a-z+/_-]*+[A-Z0-9])[\w+/-]++(?:==?(?![\w\"']))?",
        ]
    )
)


class SecretModel(NamedTuple):
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Sequence[str]


def fit_secret_model(
    findings: DataFrame, dictionary: Sequence[str] = DICTIONARY, **forest_options
) -> SecretModel:
    """Train the secret classifier on all labelled findings.

    Expects ``path``, ``before``, ``candidate``, ``after`` and ``is_secret`` columns, as produced
    by :func:`list_findings` for manual labelling. Rows with a null candidate or label are dropped;
    other nulls are treated as empty strings.
    """
    input_cols = [
        F.coalesce(name, F.lit("")) for name in ("path", "before", "candidate", "after")
    ]
    examples = findings.dropna(subset=["candidate", "is_secret"]).select(
        F.xxhash64(*input_cols).alias("key"),
        _build_features(*input_cols, dictionary).alias("features"),
        F.col("is_secret").cast("boolean").alias("label"),
    )
    return SecretModel(fit_forest(examples, **forest_options), dictionary)


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: str | None = "source",
    threshold: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Detect and redact secrets in the full text of each document, without a shuffle.

    ``path`` names the column containing the source path. Returns one row per input row, including
    duplicates, with the ``keep`` columns and:

    - ``findings``: all candidates in order, each with its ``before`` and ``after`` context,
      ``score``, and ``is_secret`` (true if the score is at least ``threshold``).
    - ``n_secrets``: the number of candidates classified as secrets.
    - ``redacted``: the text with each secret replaced by ``[SECRET]``.

    Null or empty text has no findings and is returned unchanged. A null path is treated as empty.
    Other columns are ignored, and empty input produces empty output.
    """
    keep_cols = passthrough_columns(keep, ["findings", "n_secrets", "redacted"])
    text = F.col("_text")
    candidates = F.col("_candidates")
    gaps = F.col("_gaps")
    source_path = (
        F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")
    )

    def add_context(candidate: Column, index: Column) -> Column:
        return F.struct(
            F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
            candidate.alias("candidate"),
            F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
        )

    def score_finding(finding: Column) -> Column:
        input_cols = (finding[name] for name in ("before", "candidate", "after"))
        score = let(
            _build_features(F.col("_path"), *input_cols, model.dictionary),
            model.forest.probability,
        )
        return let(
            score,
            lambda p: finding.withField("score", p).withField(
                "is_secret", p >= threshold
            ),
        )

    def redact_segment(gap: Column, finding: Column) -> Column:
        replacement = F.when(finding["is_secret"], REDACTION).otherwise(
            finding["candidate"]
        )
        return F.concat_ws("", gap, replacement)

    matches = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_CANDIDATE_PATTERN), 0
    )
    split_text = F.when(
        F.size(candidates) > 0, F.split(text, _CANDIDATE_PATTERN)
    ).otherwise(F.array(text))
    redacted = F.when(
        text.isNotNull(), F.array_join(F.zip_with(gaps, "findings", redact_segment), "")
    )
    return (
        documents.select(
            *keep_cols,
            F.col("text").cast("string").alias("_text"),
            source_path.alias("_path"),
        )
        .withColumn("_candidates", matches)
        .withColumn("_gaps", split_text)
        # A generator stops predicate pushdown from copying the whole scan into downstream filters.
        .withColumn(
            "findings",
            _evaluate_once(
                F.transform(F.transform(candidates, add_context), score_finding)
            ),
        )
        .select(
            *keep_cols,
            "findings",
            F.size(F.filter("findings", lambda finding: finding["is_secret"])).alias(
                "n_secrets"
            ),
            redacted.alias("redacted"),
        )
    )


def list_findings(
    documents: DataFrame, model: SecretModel, path: str = "source"
) -> DataFrame:
    """Return one row per candidate for review, in the schema :func:`fit_secret_model` expects."""
    scanned = scan_secrets(documents, model, path, keep=["doc_id", path])
    return scanned.select("doc_id", F.col(path).alias("path"), F.inline("findings"))


def _build_features(
    path: Column,
    before: Column,
    candidate: Column,
    after: Column,
    dictionary: Sequence[str],
) -> Column:
    length = F.greatest(F.length(candidate), F.lit(1))

    def normalize_count(count: Column) -> Column:
        return F.ceil(count / length * MAX_FEATURE)

    def match_density(pattern: str) -> Column:
        return normalize_count(F.regexp_count(candidate, F.lit(pattern)))

    words = F.regexp_extract_all(candidate, F.lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 0)
    known_words = F.filter(words, lambda word: F.lower(word).isin(list(dictionary)))
    harmless_pattern = f"(?i)(?<![a-z])({_HARMLESS_WORDS})(?![a-z])"
    features = {
        "length": F.log2(length) * 4,
        "changes between letters and digits": match_density(
            r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"
        ),
        "changes of case": match_density("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "repeated characters": match_density(r"(.)(?=\1)"),
        "digits": match_density(r"\d"),
        "separators": match_density(r"[\W_]"),
        "dictionary coverage": normalize_count(F.length(F.array_join(known_words, ""))),
        "template": candidate.rlike(r"^[$%<{]|[(>}]"),
        "known format": candidate.rlike(f"^({_KNOWN_FORMAT_PATTERN})"),
        "settings path": path.rlike(_SETTINGS_PATH_PATTERN),
        "example path": path.rlike(_EXAMPLE_PATH_PATTERN),
        "credential word before": before.rlike(
            rf"(?i)({_CREDENTIAL_WORDS})([_ -]?id| is)?\W{{1,6}}\z|://[^\s/]+:\z"
        ),
        "assignment before": before.rlike(r"[=:]\s*[\"']?\z"),
        "harmless word before": before.rlike(rf"{harmless_pattern}(\W*|[_ ]?key\W*)\z"),
        "harmless word after": F.substring_index(after, "\n", 1).rlike(
            harmless_pattern
        ),
    }
    return F.array(
        *(F.least(value.cast("int"), F.lit(MAX_FEATURE)) for value in features.values())
    )


def _evaluate_once(value: Column) -> Column:
    return F.explode(F.array(value))
