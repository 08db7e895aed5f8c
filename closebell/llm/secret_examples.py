"""Synthetic labeled findings, generated from hashes, to train on until a team has reviewed its own."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text that precedes a value: credential names, names of benign values, plain text and code.
_CREDENTIAL_CONTEXTS = (
    *(
        'token = "',
        'TOKEN = "',
        "api_key: '",
        "API_KEY=",
        '"client_secret": "',
        "secret_key = '",
        "access_token=",
    ),
    *(
        "Authorization: Bearer ",
        'password = "',
        "DB_PASSWORD=",
        "the token is ",
        "token: ",
        "auth_key => '",
    ),
    *('sort(key="', "self.token = "),
)
_BENIGN_CONTEXTS = (
    *(
        "commit ",
        'sha256 = "',
        "checksum: ",
        '"integrity": "',
        "request_id=",
        'etag: "',
        'uuid = "',
        "md5 ",
    ),
    *(
        "revision = '",
        '"hash": "',
        "image/png;base64,",
        "order number ",
        'token_id = "',
        "key fingerprint ",
    ),
)
_PLAIN_CONTEXTS = (
    "",
    "and then ",
    "see the ",
    "as shown in\n",
    "(",
    "value = ",
    'name = "',
    "it was | ",
    "class=",
)
_CODE_CONTEXTS = (
    *(
        "self.",
        "    return ",
        "import ",
        "class ",
        'error="',
        'table["',
        ') -> "',
        "mode == '",
        "limit=",
        "${",
    ),
    *(
        "https://example.",
        '"unit": "',
        "for key in ",
        "(token, ",
        "    FIRST_EXPORTED_NAME\n",
        "b'\\x12\\",
    ),
)
_PRIVATE_KEY_HEADERS = (
    "-----BEGIN PRIVATE KEY-----\n",
    "-----BEGIN RSA PRIVATE KEY-----\n",
)
_TRAILING_CONTEXTS = (
    '"',
    '" and so on',
    "'\n",
    "\n",
    " in the text",
    '",\n',
    ". Then",
    "",
)

# Publicly documented token prefixes of some providers.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "eyJ",
)
_PLACEHOLDERS = (
    *(
        "YOUR_API_KEY_HERE",
        "xxxxxxxxxxxxxxxxxxxxxxxx",
        "<insert-token-here>",
        "${SECRET_TOKEN}",
        "changeme",
    ),
    *(
        "00000000000000000000000000000000",
        "replace_with_your_key",
        "example-password",
        "****************",
    ),
    *("process.env.ACCESS_TOKEN", "my_secret_value", "{{vault_password}}"),
)
# Identifier parts. As in real code, many are missing from a small dictionary, and some are acronyms or end in digits.
_IDENTIFIER_PARTS = """Account Block Buffer Column Config Decimal128 Default Encoder Float64 Frame HTTP Handler Index Int32
JSON Layout Manager Matrix Max Offset Precision Query Request SQL Service Session Sha256 Size Stream Timestamp Tmp UTF8
User V2 Whitespace Window X XML""".split()
_PASSWORD_STEMS = (
    "Winter",
    "dragon",
    "Tr0ub4dor",
    "hunter",
    "Qwzx",
    "blueFox",
    "p4ssW",
    "Marigold",
    "sunshine",
)
_PRODUCTION_PATHS = (
    "",
    "",
    "src/client.py",
    "deploy/prod.env",
    "config/settings.yaml",
    "notes.txt",
    "web",
)
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "fixtures/users.json",
)


def generate_training_findings(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate `count` deterministic findings with the schema that `train_forest` expects."""

    def hash_int(salt: str, limit: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), limit).cast("int")

    def choose(salt: str, choices: Sequence[str | Column]) -> Column:
        return F.array(*map(F.lit, choices))[hash_int(salt, len(choices))]

    length = choose("length", ["20", "24", "32", "36", "40", "40", "48", "64"]).cast(
        "int"
    )
    suffix = choose("mark", ["!", "#x", "$", "", ""])
    words = F.array(*(choose(f"part{index}", _IDENTIFIER_PARTS) for index in range(4)))
    camel, snake, kebab, dotted, route = (
        F.concat_ws(separator, "parts") for separator in ("", "_", "-", ".", "/")
    )
    case_styles = [
        camel,
        camel,
        snake,
        F.lower(snake),
        F.upper(snake),
        F.upper(snake),
        F.upper(camel),
        F.lower(kebab),
    ]
    expressions = [
        F.lower(dotted),
        F.concat(camel, choose("bracket", ["()", "[T]", "\\n", "(0.5", ":{}"])),
        F.concat(F.lower(route), F.lit("/"), hash_int("n", 9999)),
        F.concat(F.lit("org/"), route, F.lit("-"), hash_int("n", 9)),
        F.concat(
            hash_int("year", 60) + 1970,
            F.lit("-03-14T"),
            hash_int("hour", 14) + 10,
            F.lit(":05:00"),
        ),
        F.concat(F.lit("0."), "digits"),
    ]
    df = (
        spark.range(count, numPartitions=1)
        .withColumns(
            {"digest": F.sha2(F.col("id").cast("string"), 512), "length": length}
        )
        .withColumn(
            "base64", F.regexp_replace(F.base64(F.unhex("digest")), r"[\s=]", "")
        )
        .withColumns(
            {
                "hex": F.left("digest", "length"),
                "base62": F.left(F.translate("base64", "+/", ""), "length"),
            }
        )
        .withColumn(
            "uuid",
            F.regexp_replace(
                "digest", "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
            ),
        )
        .withColumn(
            "digits",
            F.left(
                F.translate("digest", "abcdef", "012345"), hash_int("digits", 8) + 16
            ),
        )
        .withColumn(
            "password",
            F.concat(
                choose("stem", _PASSWORD_STEMS), hash_int("year", 9000) + 1000, suffix
            ),
        )
        .withColumn("parts", F.slice(words, 1, hash_int("parts", 3) + 2))
        .withColumn(
            "name",
            F.concat(
                choose("sign", ["", "", "", "_", "+", "--", "x0e"]),
                choose("style", case_styles),
            ),
        )
        .withColumn("code", choose("expression", expressions))
    )
    hexadecimal, base62, digits, password = map(
        F.col, ("hex", "base62", "digits", "password")
    )
    digests = [hexadecimal, hexadecimal, F.upper(hexadecimal), F.col("uuid")]
    random_values = [*digests, base62, F.left("base64", "length")]
    provider_tokens = [
        F.concat(choose("prefix", _TOKEN_PREFIXES), base62),
        F.concat(F.lit("AKIA"), F.upper(base62.substr(1, 16))),
    ]
    random_passwords = [
        F.left(F.translate("base64", "+/AbQz", chars), hash_int("typed", 9) + 10)
        for chars in ("!#$%*@", "x7")
    ]
    passwords = [password, password, *random_passwords]
    identifiers = [F.col("name"), F.col("name"), F.col("code")]

    # Each finding template is (label, values, preceding contexts, file paths).
    all_paths = (*_PRODUCTION_PATHS, *_SAMPLE_PATHS)
    templates = [
        (True, random_values, _CREDENTIAL_CONTEXTS, all_paths),
        (True, random_values, _CREDENTIAL_CONTEXTS, _PRODUCTION_PATHS),
        (True, provider_tokens, (*_CREDENTIAL_CONTEXTS, *_PLAIN_CONTEXTS), all_paths),
        (
            True,
            [F.substring("base64", 1, 64)],
            (*_PRIVATE_KEY_HEADERS, F.concat(F.reverse("base64"), F.lit("\n"))),
            all_paths,
        ),
        (
            True,
            passwords,
            (*_CREDENTIAL_CONTEXTS, "postgres://admin:", "https://deploy:"),
            _PRODUCTION_PATHS,
        ),
        (True, passwords, _CREDENTIAL_CONTEXTS, _PRODUCTION_PATHS),
        (False, [password], _CREDENTIAL_CONTEXTS, _SAMPLE_PATHS),
        (False, random_values, _BENIGN_CONTEXTS, all_paths),
        (False, [*digests, digits, digits], _PLAIN_CONTEXTS, all_paths),
        (
            False,
            [*identifiers, password, digits],
            (*_PLAIN_CONTEXTS, *_BENIGN_CONTEXTS),
            all_paths,
        ),
        (
            False,
            [*identifiers, *identifiers, hexadecimal, digits],
            _CODE_CONTEXTS,
            all_paths,
        ),
        (
            False,
            [choose("placeholder", _PLACEHOLDERS), *identifiers],
            _CREDENTIAL_CONTEXTS,
            all_paths,
        ),
    ]
    findings = [
        F.struct(
            choose("value", values).alias("value"),
            choose("lead", contexts).alias("before"),
            choose("path", paths).alias("path"),
            F.lit(is_secret).alias("is_secret"),
        )
        for is_secret, values, contexts, paths in templates
    ]
    return df.select(
        F.inline(F.array(choose("kind", findings))),
        choose("trail", _TRAILING_CONTEXTS).alias("after"),
    )
