"""Synthetic training data to bootstrap the secret scanner until reviewed findings are available.

All values are generated from a hash of the row number; none is a real credential. Each row's label
is determined by its combination of value, context and path categories.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.llm.secret_scan import DICTIONARY

# Listing a category twice doubles its sampling weight.
_KINDS = {
    "value": ("issued", "random", "random", "password", "plain", "plain"),
    "context": ("credential", "credential", "harmless", "plain"),
    "place": ("plain", "plain", "settings", "example"),
}
_CREDENTIAL_NAMES = (
    "token",
    "api_key",
    "password",
    "client_secret",
    "SECRET_KEY",
    "authToken",
)
_CREDENTIAL_PHRASES = (
    "Authorization: Bearer ",
    "the API key is ",
    "postgres://admin:",
    "token ",
)
_HARMLESS_NAMES = (
    "commit",
    "sha256",
    "checksum",
    "request_id",
    "ETag",
    "uuid",
    "public_key",
)
_PLAIN_PHRASES = ("", "see ", "as shown in ", 'name = "', "result: ", "and then.\n")
_ASSIGNMENTS = (' = "', "=", ": ", '": "', " = '")
_ENDINGS = ("", '"', '" and so on', "\n", ". Next", '", "id": 7')
_PLAIN_PATHS = ("", "crawl", "forum/thread", "src/app.py", "notes.txt")
_SETTINGS_PATHS = (".env", "config/production.yml", "app/settings.py")
_EXAMPLE_PATHS = ("tests/test_login.py", "docs/quickstart.md", "examples/client.js")


def generate_starter_findings(
    spark: SparkSession, n_rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate findings with ``path``, ``before``, ``candidate``, ``after`` and ``is_secret``."""

    def random_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt), F.lit(seed)), upper_bound).cast(
            "int"
        )

    def choose(salt: str, options: Sequence[str | Column]) -> Column:
        return F.array(*map(F.lit, options))[random_int(salt, len(options))]

    hex_digest = F.sha2(F.concat_ws(":", "id", F.lit(seed)), 512)
    base64_digest = F.regexp_replace(F.base64(F.unhex(hex_digest)), r"\s", "")
    base_df = spark.range(n_rows).select(
        "id",
        hex_digest.alias("hex"),
        base64_digest.alias("base64"),
        F.regexp_replace(base64_digest, r"\W", "").alias("mixed"),
        *(
            choose(name, DICTIONARY).alias(name)
            for name in ("first", "second", "third")
        ),
        *(choose(name, kinds).alias(name) for name, kinds in _KINDS.items()),
    )

    def choose_by_kind(
        column: str, options: dict[str, Sequence[str | Column]]
    ) -> Column:
        cases = (
            F.when(F.col(column) == kind, choose(kind, choices))
            for kind, choices in options.items()
        )
        return F.coalesce(*cases)

    def build_assignment(names: Sequence[str], separators: Sequence[str]) -> Column:
        return F.concat(choose("name", names), choose("sign", separators))

    assignment = build_assignment(_CREDENTIAL_NAMES, _ASSIGNMENTS)
    contexts = {
        "credential": [assignment, assignment, choose("phrase", _CREDENTIAL_PHRASES)],
        "harmless": [build_assignment(_HARMLESS_NAMES, (*_ASSIGNMENTS, " "))],
        "plain": [choose("phrase", _PLAIN_PHRASES)],
    }
    paths = {
        "plain": [choose("path", _PLAIN_PATHS)],
        "settings": _SETTINGS_PATHS,
        "example": _EXAMPLE_PATHS,
    }
    is_secret = F.expr("""
        value = 'issued'
        OR value = 'random' AND (context = 'credential' OR context = 'plain' AND place = 'settings')
        OR value = 'password' AND context = 'credential' AND place != 'example'
    """)
    return base_df.select(
        choose_by_kind("place", paths).alias("path"),
        choose_by_kind("context", contexts).alias("before"),
        choose_by_kind(
            "value",
            _build_value_variants(
                20 + random_int("length", 45), random_int("digits", 9999)
            ),
        ).alias("candidate"),
        choose("ending", _ENDINGS).alias("after"),
        is_secret.alias("is_secret"),
    )


def _build_value_variants(length: Column, digits: Column) -> dict[str, list[Column]]:
    """Build candidate expressions per value category from a row's random characters and words."""

    def truncate(column: str, size: int | Column) -> Column:
        return F.substring(column, 1, size)

    fmt = F.format_string
    word_cols = ("first", "second", "third")
    uuid = F.regexp_replace(
        truncate("hex", 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    private_key = fmt(
        "-----BEGIN PRIVATE KEY-----\n%s", F.repeat("base64", 1 + digits % 9)
    )
    return {
        "issued": [
            fmt("AKIA%s", F.upper(truncate("mixed", 16))),
            fmt("ghp_%s", truncate("mixed", 36)),
            fmt("xoxb-%d-%s", digits, truncate("mixed", 24)),
            fmt("sk_live_%s", truncate("mixed", 24)),
            fmt("sk-%s", truncate("hex", length)),
            fmt("eyJ%s.eyJ%s.%s", truncate("mixed", 17), "mixed", truncate("hex", 43)),
            private_key,
            fmt("%s\n-----END PRIVATE KEY-----", private_key),
        ],
        "random": [
            truncate("hex", length),
            F.upper(truncate("hex", length)),
            truncate("mixed", length),
            truncate("base64", length),
            uuid,
        ],
        "password": [
            truncate("mixed", (length / 5 + 4).cast("int")),
            fmt(
                "%s%d!",
                F.initcap(F.regexp_replace(truncate("mixed", 8), r"\d", "")),
                digits,
            ),
        ],
        "plain": [
            F.col("first"),
            F.lower(
                F.regexp_replace(
                    truncate("mixed", (length / 3).cast("int")), r"\d", "e"
                )
            ),
            fmt("your_%s_%s_here", "first", "second"),
            fmt("%s.%s.%s", *word_cols),
            fmt("<%s-%s>", "first", "second"),
            F.upper(fmt("${%s_%s}", "first", "second")),
            F.upper(fmt("%s_%s_%s", *word_cols)),
            fmt("%s%s%sV%d", *map(F.initcap, word_cols), digits % 10),
            fmt("%s/%s/%d/%s", "first", "second", digits, "third"),
            F.repeat(truncate("mixed", 1), length),
            fmt("ghp_%s", F.repeat(F.lit("x"), 36)),
        ],
    }
