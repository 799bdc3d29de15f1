"""Secret scanning using only built-in DataFrame functions.

A high-recall regex extracts candidates. Most are false positives: long words, checksums, ids and placeholders. A random
forest trained on manually labelled findings classifies them, and is evaluated as a single SQL expression.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.tables import hash_sample, stored

_TOKEN_CHAR = r"[\w+/~-]"
_ASSIGNED_VALUE = r"""(?<=["'])(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])"""
_LONG_TOKEN = rf"{_TOKEN_CHAR}{{16,}}+(?:\.{_TOKEN_CHAR}{{4,}}+){{0,4}}+={{0,2}}"
_SECRET_KEYWORDS = (
    "secret",
    "token",
    "password",
    "passwd",
    "pwd",
    "key",
    "credential",
    "credentials",
    "auth",
    "bearer",
)
_URL_USER = r"://[^\s:/@]{0,256}"
_URL_PASSWORD = rf"""(?<=:)(?<={_URL_USER}:)[^\s/"']+(?=@)"""
_AFTER_SECRET_KEYWORD = (
    "(?i:"
    + "|".join(f"(?<={word})" for word in _SECRET_KEYWORDS)
    + f")(?!:{_URL_PASSWORD})"
)
_PLAIN_WORD = r"""["'(]?\p{L}\p{Ll}*+["'.,;:?)]*+(?!\S)"""
_NEXT_NAME = r"""["']?[\w.-]++["']?\h*+[=:]"""
# An assignment, or spaces not followed by prose or another name. Only a quoted value may start on a later line.
_SEPARATOR = rf"""["']?\s*+[=:][=>]?+(?:\s*+["']|\h*+)|\h++(?![=:]|{_PLAIN_WORD}|{_NEXT_NAME})["']?+"""
_VALUE_PREFIX = rf"""(?=[\s"'=:])(?:{_AFTER_SECRET_KEYWORD}(?:{_SEPARATOR})|[=:]\s*+["'](?=[^\s"']{{8}}))"""
_QUOTED_VALUE = r"""(?<=["'])[^\s"']++(?=["'])"""
_VALUE_END = rf"""[&,;](?:{_NEXT_NAME}|[\s"']|\z)"""
_BARE_VALUE = rf"""(?<!["'])(?!\w++://)(?:{_LONG_TOKEN}(?=[&,;:.<>)\]}}`\\])|(?:(?!{_VALUE_END})[^\s"'])++)"""
# Matches a value of any length after a secret keyword, a URL password, a quoted value in an assignment, or a long token
# with optional dotted parts and Base64 padding. The only capture group is the prefix, which the candidate excludes.
CANDIDATE_PATTERN = f"({_VALUE_PREFIX})(?:{_QUOTED_VALUE}|{_BARE_VALUE})|(?<!{_TOKEN_CHAR})(?:{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"
# Number of context characters kept on each side of a candidate.
CONTEXT_CHARS = 40

# Binary regex features for the random forest, as feature name -> (input column, pattern).
FEATURE_PATTERNS = {
    "known_prefix": (
        "candidate",
        r"^(AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[-_]|AIza|eyJ)",
    ),
    "placeholder": (
        "candidate",
        r"(?i)example|sample|dummy|your|change_?me|redacted|x{4}|[<$]\{?[A-Z_]{4}",
    ),
    "only_hex": ("candidate", r"^[0-9A-Fa-f-]+$"),
    "assigned": ("before", r"""[=:]\s*["']?\z"""),
    "secret_word_before": (
        "before",
        rf"(?i)({'|'.join(_SECRET_KEYWORDS)})\s*+(?:[^\w\s]\s*+){{0,8}}\z|{_URL_USER}:\z",
    ),
    "secret_word_near": (
        "before",
        r"(?i)secret|token|passw|pwd|api.?key|credential|authoriz",
    ),
    "harmless_word_before": (
        "before",
        r"(?i)(commit|sha[0-9]*|md5|checksum|digest|hash|etag|uuid|[^a-z]id)\W{0,8}\z",
    ),
    "harmless_word_after": ("after", r"(?i)example|sample|dummy|fake|placeholder"),
    "sample_path": (
        "path",
        r"(?i)(^|[/_.-])(tests?|specs?|fixtures?|examples?|samples?|docs?|mocks?)([/_.-]|$)",
    ),
    "generated_path": (
        "path",
        r"(?i)(\.lock|-lock\.json|\.sum|\.min\.js|\.map|\.svg)$",
    ),
    "settings_path": (
        "path",
        r"(?i)\.env|config|settings|secrets?|credentials?|\.(ya?ml|ini|properties|tf)$",
    ),
}


@dataclass(frozen=True)
class SecretModel:
    """A random forest as a SQL expression over `build_finding_features`, and the `dictionary` regex used to train it."""

    votes: str
    dictionary: str


def scan_for_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Classify every candidate in `docs`, omitting its raw value. `path` is the name of the file path column.

    Returns ``doc_id``, ``path``, ``start`` and ``end`` in code points, the candidate's first four characters as
    ``hint``, its ``sha256``, the fraction of trees predicting a secret as ``votes``, and ``is_secret``, which is true
    when ``votes`` is at least `threshold`.

    Null and empty texts have no candidates, and long texts are scanned in full. A null path matches no path features.
    Rows are deduplicated by id, path and text, and a null id is treated like any other. Empty input returns no rows,
    and extra columns are ignored.
    """
    return score_findings(find_candidates(docs, path), model).select(
        "doc_id",
        "path",
        "start",
        "end",
        F.left("candidate", F.lit(4)).alias("hint"),
        F.sha2("candidate", 256).alias("sha256"),
        "votes",
        (F.col("votes") >= threshold).alias("is_secret"),
    )


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return each finding's ``doc_id``, ``path``, ``start``, ``end``, ``candidate``, ``before`` and ``after``.

    Each text is split into candidates and the gaps between them, and offsets are running sums of their lengths. Only
    the findings are shuffled. The ``before`` and ``after`` context stops at the adjacent candidate.
    """
    path_col = (F.col(path) if path else F.lit(None)).cast("string").alias("path")
    split_docs = docs.filter(F.col("text").rlike(CANDIDATE_PATTERN)).select(
        "doc_id",
        path_col,
        F.xxhash64("text").alias("text_hash"),
        F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0).alias("matches"),
        F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 1).alias("leads"),
        F.split("text", CANDIDATE_PATTERN).alias("gaps"),
    )

    def build_finding(match: Column, index: Column) -> Column:
        gap = F.get("gaps", index)
        prefix = F.get("leads", index)
        next_gap = F.get("gaps", index + 1)
        return F.struct(
            index.alias("number"),
            F.substr(match, F.length(prefix) + 1).alias("candidate"),
            F.right(F.concat(gap, prefix), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(next_gap, F.lit(CONTEXT_CHARS)).alias("after"),
            (F.length(gap) + F.length(match)).alias("advance"),
        )

    doc_keys = ["doc_id", "path", "text_hash"]
    findings = split_docs.select(
        *doc_keys, F.inline_outer(F.transform("matches", build_finding))
    ).distinct()
    end = F.sum("advance").over(Window.partitionBy(*doc_keys).orderBy("number"))
    start = (end - F.length("candidate")).alias("start")
    return findings.select(
        "doc_id", "path", start, end.alias("end"), "candidate", "before", "after"
    )


def score_findings(findings: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``votes`` column with the fraction of trees that classify each finding as a secret."""
    features = [
        value.alias(name)
        for name, value in build_finding_features(model.dictionary).items()
    ]
    featurized = findings.drop("votes").select(
        F.struct("*").alias("finding"), *features
    )
    return featurized.select(
        "finding.*", F.expr(model.votes).cast("double").alias("votes")
    )


def train_secret_model(
    findings: DataFrame,
    words: Sequence[str],
    num_trees: int = 25,
    max_depth: int = 7,
    max_findings: int = 20_000,
    seed: int = 0,
) -> SecretModel:
    """Train a random forest on at most `max_findings` rows of `find_candidates` output, labelled with ``is_secret``.

    `words` is the dictionary. Findings with a null candidate or label are skipped. If none remain, there are no known
    false positives and the model classifies every candidate as a secret.
    """
    dictionary_pattern = _build_trie_regex(words)
    features = build_finding_features(dictionary_pattern)
    columns = ["candidate", "before", "after", "path", "is_secret"]
    labelled = stored(
        findings.select(columns).dropna(subset=["candidate", "is_secret"])
    )
    sampled = hash_sample(labelled, max_findings, columns, seed)
    label = F.col("is_secret").cast("double").alias("label")
    examples = stored(
        sampled.select(label, *(value.alias(name) for name, value in features.items()))
    )
    num_classes, positive_rate = examples.agg(
        F.count_distinct("label"), F.avg("label")
    ).first()
    if num_classes < 2:
        return SecretModel(
            str(positive_rate if num_classes else 1.0), dictionary_pattern
        )
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed
    ).fit(assembled)
    tree_exprs = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), list(features))
        for tree in forest.trees
    ]
    return SecretModel(
        f"aggregate(array({', '.join(tree_exprs)}), 0, (total, vote) -> total + vote) / {num_trees}",
        dictionary_pattern,
    )


def build_finding_features(dictionary_pattern: str) -> dict[str, Column]:
    """Build the features: length, character and transition ratios, dictionary coverage and `FEATURE_PATTERNS`."""
    candidate = F.ifnull("candidate", F.lit(""))
    length = F.greatest(F.length(candidate), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    pattern_features = {
        name: F.ifnull(column, F.lit("")).rlike(pattern).cast("double")
        for name, (column, pattern) in FEATURE_PATTERNS.items()
    }
    return {
        "size": length.cast("double"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "symbols": match_ratio("[^A-Za-z0-9]"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_transitions": match_ratio("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(F.lower(candidate), dictionary_pattern, ""))
        / length,
        **pattern_features,
    }


def get_most_common_words(docs: DataFrame, count: int = 3000) -> list[str]:
    """Return the `count` most frequent words of three to eight letters (a-z), breaking ties alphabetically."""
    plain_words = F.regexp_extract_all("text", F.lit(r"(?<!\S)[a-z]{3,8}+(?!\S)"), 0)
    words = docs.select(F.explode_outer(plain_words).alias("word"))
    word_counts = (
        words.groupBy("word")
        .agg(F.count("word").alias("uses"))
        .filter(F.col("uses") > 0)
    )
    return [
        row.word
        for row in word_counts.orderBy(F.desc("uses"), "word").limit(count).collect()
    ]


def _build_trie_regex(words: Sequence[str]) -> str:
    """Build a regex that finds the longest match among `words`, with alternatives grouped by first letter."""
    sorted_words = sorted(
        {word.lower() for word in words if word},
        key=lambda word: (word[0], -len(word), word),
    )
    branches = [
        f"{re.escape(first_letter)}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for first_letter, group in groupby(sorted_words, key=lambda word: word[0])
    ]
    return "|".join(branches) or "(?!)"


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Parse the next subtree from the `lines` of an MLlib debug string into a SQL expression for its prediction."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(int(float(line.removeprefix("Predict:"))))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"IF({feature_names[int(feature_index)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"
