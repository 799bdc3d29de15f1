"""All tokens and passwords in these tests are synthetic, generated from seeded random characters."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from feedgauge.llm.secret_scan import (
    get_most_common_words,
    find_candidates,
    build_finding_features,
    score_findings,
    scan_for_secrets,
    train_secret_model,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, get_query_plan, prose, with_conflicting_columns

FINDING_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)
WORDS = "read user table from stream write cache value".split()


def token(seed, length=32):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def finding(seed):
    """Return a labeled secret, or a false positive that differs only in its context, path or candidate text."""
    identifier = "".join(
        word.title() for word in random.Random(seed).choices(WORDS, k=6)
    )
    secret = (token(seed, 20 + seed % 23), 'api_key = "', '"', "app/main.py", True)
    return [
        secret,
        secret,
        (secret[0], 'checksum = "', '"', "app/main.py", False),
        (secret[0], 'api_key = "', '"', "tests/fixtures.py", False),
        (identifier, 'api_key = "', '"', "app/main.py", False),
    ][seed % 5]


@pytest.fixture(scope="module")
def model(build):
    invalid_rows = [(None, "", "", "", True), ("unlabelled", None, None, None, None)]
    return train_secret_model(
        with_conflicting_columns(
            build.table([*map(finding, range(600)), *invalid_rows], FINDING_SCHEMA)
        ),
        WORDS,
    )


def test_forest_is_accurate_on_held_out_findings(build, model):
    scored_rows = score_findings(
        with_conflicting_columns(
            build.table(map(finding, range(1000, 1300)), FINDING_SCHEMA)
        ),
        model,
    ).collect()
    assert np.mean([(row.votes >= 0.5) == row.is_secret for row in scored_rows]) > 0.98


def test_features_count_transitions_and_dictionary_words(build, model):
    findings = build.table(
        [("ReadUser42xQ", "token: ", None, None, True)], FINDING_SCHEMA
    )
    features = findings.select(
        [
            column.alias(name)
            for name, column in build_finding_features(model.dictionary).items()
        ]
    ).first()
    assert (features.size, features.secret_word_before, features.sample_path) == (
        12,
        1,
        0,
    )
    ratios = (
        features.case_transitions,
        features.digit_transitions,
        features.dictionary_coverage,
    )
    assert ratios == pytest.approx((4 / 12, 2 / 12, 8 / 12))


def test_candidates_include_offsets_and_context(build):
    text = f"\U0001f600 {token(1)}== pwd: 'p@ss w0rd' pwd: 'p@ssw0rd!' short {token(2)}.{token(3, 8)}."
    candidates = (
        find_candidates(documents(build, [(1, text)])).orderBy("start").collect()
    )
    assert [row.candidate for row in candidates] == [
        f"{token(1)}==",
        "p@ssw0rd!",
        f"{token(2)}.{token(3, 8)}",
    ]
    for row in candidates:
        assert (
            text[row.start - len(row.before) : row.end + len(row.after)]
            == row.before + row.candidate + row.after
        )


def test_short_and_unquoted_secrets_are_scanned(build, model):
    # These credentials are synthetic.
    cases = [
        ("DB_PASSWORD=", "Xk3pQ9z!", "\nDEBUG=1"),
        ("password: ", "Xk3pQ9z#7", ""),
        ("postgres://app:", "Xk3pQ9z", "@host"),
        ("https://token:", "Xk3@Q9z", "@host/a@b"),
        ("pwd" + " " * 50 + "=\t", "k3", ";user=app"),
        ('{"password" :\n  "', "Xk3", '"}'),
        ("name   =   '", "Xk3pQ9z!", "'"),
        ("Authorization: Bearer ", "Xk3pQ9z$", " sent"),
        ("the key PASSWORD=", "Xk3&Q9z", ", then"),
        ("(token=", token(1), ")."),
    ]
    texts = [
        *map("".join, cases),
        "the token expired.",
        "PASSWORD=\nDEBUG=1",
        "http://host:8080/a@b",
        'key = ""',
    ]
    findings = scan_for_secrets(documents(build, enumerate(texts)), model).select(
        "doc_id", "start", "end"
    )
    expected_spans = [
        (doc_id, len(prefix), len(prefix + value))
        for doc_id, (prefix, value, _) in enumerate(cases)
    ]
    assert sorted(findings.collect()) == expected_spans


def test_edge_case_rows_are_scanned_without_python_udfs(build, model, capsys):
    leak = f'api_key = "{token(7)}"'
    long_text = prose(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a" * 200_000),
        *[(4, leak, None)] * 2,
        (None, leak),
        (5, f"{long_text} {leak}"),
    ]
    findings = scan_for_secrets(
        with_conflicting_columns(documents(build, [*rows, (6, leak, "tests/a.py")])),
        model,
        path="source",
    )
    digest = hashlib.sha256(token(7).encode()).hexdigest()
    secrets = collect_sorted_rows(
        findings.filter("is_secret").select("doc_id", "start", "sha256")
    )
    assert secrets == [
        (4, 11, digest),
        (5, len(long_text) + 12, digest),
        (None, 11, digest),
    ]
    assert not re.search("Python|Arrow|UDF", get_query_plan(findings, capsys))


def test_empty_tables(build, model):
    assert collect_sorted_rows(scan_for_secrets(documents(build, []), model)) == []
    untrained = train_secret_model(
        build.table([], FINDING_SCHEMA), get_most_common_words(documents(build, []))
    )
    assert (
        scan_for_secrets(documents(build, [(1, token(1))]), untrained).first().is_secret
    )


def test_dictionary_contains_most_common_alphabetic_words(build):
    assert get_most_common_words(
        documents(build, [(1, "two one two a b4d six"), (2, None)]), count=2
    ) == ["two", "one"]
