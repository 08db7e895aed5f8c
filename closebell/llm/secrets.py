"""Detect and redact credentials using only DataFrame and SQL functions.

A high-recall regex extracts candidates, and a random forest trained on labeled findings filters out the
false positives. The forest is trained with Spark ML and then compiled to a single SQL expression, so a
scan scores candidates within each row and needs no shuffle.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.corpus import or_empty
from closebell.session import materialize

CONTEXT_CHARS = 48

_CREDENTIAL_WORDS = "token|secret|key|password|passwd|pwd|credentials?|bearer|auth"

_TOKEN_CHAR = r"[\w+/-]"
_QUOTED_VALUE = r"""(?<=[=:>] {0,2}["'])[^\s"']{8,}+(?=["'])"""
_SETTING_VALUE = r"""(?<=\w=)[^\s"'&;,=][^\s"'&;,]{7,}+"""
_URL_PASSWORD = r"""(?<=\w:)[^\s"':/@]{6,}+(?=@)"""
_LONG_TOKEN = rf"(?={_TOKEN_CHAR}{{16}})(?!(?:[A-Z]?[a-z]++|[A-Z]++)(?!{_TOKEN_CHAR})){_TOKEN_CHAR}++(?:={{1,2}}+(?![\w\"']))?"

# An unquoted value must follow a credential name, with padding up to the size of the model's context window.
# A short lookbehind runs first to reject most words cheaply.
_PADDING = rf"[ \t]{{0,{CONTEXT_CHARS}}}"
_AFTER_ASSIGNMENT = rf"""(?<=[:=]|[:=> \t][ \t])(?<!\w=)(?<=(?i:{_CREDENTIAL_WORDS})["']?{_PADDING}(?::=?|=>?){_PADDING})"""
_AFTER_CREDENTIAL_PHRASE = rf"(?<=[rsRS] )(?<=(?i:(?:{_CREDENTIAL_WORDS}) is|bearer) )(?![\p{{L}}-]++\W?(?!\S))"
_CREDENTIAL_CONTEXT = rf"(?:{_AFTER_ASSIGNMENT}|{_AFTER_CREDENTIAL_PHRASE})(?![:=>])"
_BARE_VALUE = rf"""{_CREDENTIAL_CONTEXT}[\w+/!#$%&*@^?~-]{{8,}}+(?=[.,;)\]}}]*+(?![^\s"'])|[,;]\w++[:=])"""

# A value with other punctuation may be a URL or function call, and must not consume a candidate nested in it.
_NESTED_CANDIDATE = rf"(?<!{_TOKEN_CHAR})(?:{_SETTING_VALUE}|{_URL_PASSWORD}|{_LONG_TOKEN}|{_CREDENTIAL_CONTEXT})"
_PUNCTUATED_VALUE = (
    rf"""{_CREDENTIAL_CONTEXT}(?![^\s"']+?{_NESTED_CANDIDATE})[^\s"']{{7,}}[^\s"'.,;]"""
)

_VALUE_PATTERNS = (
    _QUOTED_VALUE,
    _SETTING_VALUE,
    _URL_PASSWORD,
    _BARE_VALUE,
    _LONG_TOKEN,
    _PUNCTUATED_VALUE,
)
CANDIDATE_PATTERN = rf"(?<!{_TOKEN_CHAR})(?:{'|'.join(_VALUE_PATTERNS)})"

# Words that are common in identifiers and placeholders but not in random strings.
_DICTIONARY = """access account admin api app auth base build cache change class client code config content data
default demo dummy env error event example factory fake file get handler here index insert item key list local main
manager message model name null number object page pass path placeholder private process provider public replace
request response sample secret server service session set string test text this token type update user value vault
view with word your""".split()

# Common bigrams: each letter and the letters that often follow it in words. Random strings contain few of these.
_COMMON_NEXT_LETTERS = """a:bcdfgiklmnprstuvwxy b:aeijlorsuy c:acehiklortu d:adeilorsuy e:acdefgilmnpqrstvwxy f:aefilortu
g:aeghilnorsu h:aeiortu i:abcdefglmnoprstvxz j:aeosu k:aeios l:adeilostuy m:abeimopsu n:acdefgiknostuvy
o:abcdfgiklmnoprstuvw p:aehiloprstuy q:u r:acdegikmnorstuvy s:acehikopstuy t:acehilorstuy u:abcdeflmnprst v:aeio
w:aehinors x:ceipt y:enopst z:aeio""".split()
_COMMON_TRANSITION = "(?i)" + "|".join(
    f"{entry[0]}(?=[{entry[2:]}])" for entry in _COMMON_NEXT_LETTERS
)

# Publicly documented token prefixes of some providers, plus the JSON Web Token prefix.
_KNOWN_TOKEN_PREFIX = r"^(?:gh[opsu]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abps]-|AIza|A[KS]IA|hf_|npm_|pypi-|eyJ)"

_BENIGN_WORDS = "commit|sha[0-9]*|md5|hash|checksum|digest|integrity|etag|revision|fingerprint|base64|number|id"
_SAMPLE_PATH = r"(?i)(?:^|[/_.-])(?:tests?|spec|docs?|examples?|samples?|fixtures?|mocks?)(?:[/_.-]|\z)"
_SETTINGS_PATH = r"(?i)config|settings|credentials|\.(?:env|ini|ya?ml|properties|pem)\z"

# Offsets are summed in blocks of this many candidates to limit the cost for texts with many candidates.
_BLOCK_SIZE = 256


class SqlForest(NamedTuple):
    """A random forest whose trees are SQL expressions that each vote 0 or 1 on a feature array `x`."""

    trees: list[str]

    @property
    def vote(self) -> str:
        return f"({' + '.join(self.trees)}) / {len(self.trees)}"


def extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build a candidate's feature array: length, character transitions, dictionary coverage, path and context."""

    def matches_per_char(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    length = F.greatest(F.length(value), F.lit(1))
    dictionary_pattern = f"(?i){'|'.join(sorted(_DICTIONARY, key=len, reverse=True))}"
    num_transitions = F.greatest(
        F.regexp_count(value, F.lit(r"\p{Alnum}(?=\p{Alnum})")), F.lit(1)
    )
    features = [
        length,
        matches_per_char("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        matches_per_char(r"(.)(?=\1)"),
        F.regexp_count(value, F.lit(_COMMON_TRANSITION)) / num_transitions,
        matches_per_char("[0-9](?=[a-zA-Z])|[a-zA-Z](?=[0-9])"),
        matches_per_char("[0-9]"),
        matches_per_char("[A-Z]"),
        matches_per_char("[^a-zA-Z0-9]"),
        value.rlike(r"^[0-9a-fA-F-]+\z"),
        value.rlike(r"[()\[\]{}<>\\.:]"),
        value.rlike("[!#$%*@^?]"),
        value.rlike(r"[0-9]{2}\W*\z"),
        value.rlike(_KNOWN_TOKEN_PREFIX),
        1 - F.length(F.regexp_replace(value, dictionary_pattern, "")) / length,
        path.rlike(_SAMPLE_PATH),
        path.rlike(_SETTINGS_PATH),
        before.rlike(rf"(?i)(?:{_CREDENTIAL_WORDS})(?: is)?\W*\z|://\w+:\z"),
        before.rlike(r"(?i)(?:password|passwd|pwd)(?: is)?\W*\z|://\w+:\z"),
        before.rlike(rf"(?i)(?:{_BENIGN_WORDS})\W*\z"),
        F.concat(before, F.lit(" "), after).rlike(f"(?i){_CREDENTIAL_WORDS}"),
        before.rlike(r"""[=:>]\s*["']?\z"""),
        before.rlike(r"[.\\%]\z"),
        before.rlike(r"(?:-----|[\w+/]{16})\r?\n\z"),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def train_forest(
    findings: DataFrame,
    max_findings: int = 50_000,
    num_trees: int = 24,
    max_depth: int = 9,
) -> SqlForest:
    """Train a random forest on findings with a `value`, the text `before` and `after` it, a `path` and `is_secret`.

    Findings are deduplicated, and at most `max_findings` are sampled by hash. Null strings are treated as
    empty, and unlabeled findings are ignored. With no negative examples, the forest accepts every candidate;
    with only negative examples, it accepts none.
    """
    value, before, after, path = columns = [
        F.col(name) for name in ("value", "before", "after", "path")
    ]
    labeled = (
        findings.select(
            *map(or_empty, ("value", "before", "after", "path")), "is_secret"
        )
        .dropna()
        .distinct()
    )
    sample = labeled.orderBy(F.xxhash64(*columns), "is_secret").limit(max_findings)
    features = extract_features(
        value,
        F.right(before, F.lit(CONTEXT_CHARS)),
        F.left(after, F.lit(CONTEXT_CHARS)),
        path,
    )
    examples = materialize(
        sample.select(
            features.alias("x"), F.col("is_secret").cast("double").alias("label")
        )
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return SqlForest(["0" if min_label == 0 else "1"])
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
    )
    model = classifier.fit(
        examples.select(array_to_vector(F.col("x")).alias("features"), "label")
    )
    nodes = re.finditer(
        r"If \(feature (\d+) <= (\S+)\)|Predict: (\d)", model.toDebugString
    )
    return SqlForest([_tree_to_sql(nodes) for _ in range(num_trees)])


def scan_secrets(
    docs: DataFrame,
    forest: SqlForest,
    path: str | None = None,
    min_score: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Scan each row's full `text` and add `n_candidates`, the detected `secrets` and the text `redacted` with `mask`.

    A candidate is a secret if the fraction of trees voting for it is at least `min_score`. Each secret has that
    `score` and a zero-based `start` and `length` in code points; its value is not included. `path` optionally
    names the column holding each text's source path; a null path is treated as empty.

    Null text has no candidates and stays null. Duplicate rows get identical results. Existing columns with the
    same names as the added columns are replaced.
    """
    text = F.col("text")
    input_df = docs.drop("n_candidates", "secrets", "redacted")
    path_col = or_empty(path) if path else F.lit("")
    df = input_df.select(
        F.struct("*").alias("row"), or_empty("text"), path_col.alias("path")
    )
    df = df.withColumn("found", F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0))
    df = df.withColumn(
        "gaps",
        F.when(F.size("found") > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
            F.array(text)
        ),
    )

    def featurize_candidate(value: Column, index: Column) -> Column:
        context_chars = F.lit(CONTEXT_CHARS)
        before = F.right(
            F.concat_ws("", F.get("found", index - 1), F.get("gaps", index)),
            context_chars,
        )
        return extract_features(
            value,
            before,
            F.left(F.get("gaps", index + 1), context_chars),
            F.col("path"),
        )

    array_sum_sql = "aggregate({}, 0, (so_far, width) -> so_far + width)".format
    block_width_sql = array_sum_sql(
        f"slice(widths, block * {_BLOCK_SIZE} + 1, {_BLOCK_SIZE})"
    )
    end_sql = array_sum_sql(
        f"slice(blocks, 1, int(i div {_BLOCK_SIZE})) || slice(widths, i - i % {_BLOCK_SIZE} + 1, i % {_BLOCK_SIZE} + 1)"
    )
    finding_sql = f"struct({end_sql} - length(value) AS start, length(value) AS length, scores[i] AS score)"
    replacement_sql = f"CASE WHEN get(scores, i) >= {min_score} THEN mask ELSE coalesce(get(found, i), '') END"
    # Bind each array that a lambda reads in an outer lambda; otherwise Spark may recompute it for every element.
    findings_array_sql = f"""transform(array(transform(found, (value, i) -> length(gaps[i]) + length(value))), widths ->
        transform(array(transform(sequence(0, int(size(found) div {_BLOCK_SIZE})), block -> {block_width_sql})), blocks ->
            transform(found, (value, i) -> {finding_sql}))[0])[0]"""
    return (
        df.withColumns(
            {
                "described": F.transform("found", featurize_candidate),
                "mask": F.lit(mask),
            }
        )
        .selectExpr(
            "*", f"explode(array(transform(described, x -> {forest.vote}))) AS scores"
        )
        .selectExpr(
            "row.*",
            "bigint(size(found)) AS n_candidates",
            f"filter({findings_array_sql}, finding -> finding.score >= {min_score}) AS secrets",
            f"if(row.text IS NULL, NULL, array_join(transform(gaps, (gap, i) -> gap || {replacement_sql}), '')) AS redacted",
        )
    )


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    """Convert the next tree in a preorder stream of split and leaf nodes to a SQL expression."""
    feature, threshold, prediction = next(nodes).groups()
    return (
        prediction
        or f"if(x[{feature}] <= {threshold}D, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"
    )
