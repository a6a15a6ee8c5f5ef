"""Test secret scanning. All keys and passwords here are synthetic."""

import hashlib
import random
import re
import string

from feedback_lake.llm.secret_scan import (
    RULES,
    SecretScanner,
    find_common_identifiers,
    scan_secrets,
)
from feedback_lake.llm.spans import summarize
from tests.comparison import collect_rows
from tests.llm.documents import make_documents_df, make_documents, generate_text

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def make_fake_key(seed, length=32):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def reference_rule_matches(text):
    matches = [
        (m, "assign")
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        (m, "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [(m, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(
        ((kind, *match.span()) for match, kind in matches), key=lambda span: span[1]
    )


def find_novel_strings(spark, texts, **options):
    rows = collect_rows(
        scan_secrets(make_documents_df(spark, make_documents(texts)), **options),
        "doc_id",
    )
    return [
        [
            text[span["start"] : span["end"]]
            for span in row["spans"]
            if span["kind"] == "novel"
        ]
        for text, row in zip(texts, rows)
    ]


def test_rule_spans_match_reference_regexes_on_random_text(spark):
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "👍",
        "AKIA",
    ]
    fragments += ["0123abcd", "ABCDEF1", "x.y-z/w", "secret=", "g"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    rows = collect_rows(
        summarize(
            scan_secrets(make_documents_df(spark, make_documents(texts))), list(RULES)
        ),
        "doc_id",
    )
    for text, row in zip(texts, rows):
        expected = [":".join(map(str, span)) for span in reference_rule_matches(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row["spans"]) == expected
        assert all(row[f"n_{kind}"] == row["spans"].count(kind) for kind in RULES)
    assert all(sum(row[f"n_{kind}"] for row in rows) for kind in RULES)


def test_random_strings_are_reported_only_in_a_sensitive_context(spark):
    contexts = [
        "Authorization: Bearer {}",
        "👍 the signing key is {} now",
        "db://app:{}@db.example",
    ]
    keys = [make_fake_key(seed) for seed in range(30)]
    texts = [
        f"{generate_text(key)} {contexts[n % 3].format(key)}"
        for n, key in enumerate(keys)
    ]
    assert find_novel_strings(spark, texts) == [[key] for key in keys]
    assert find_novel_strings(
        spark, [f"build {keys[0]} is done", f"use ghp_{keys[0]}"]
    ) == [
        [],
        [f"ghp_{keys[0]}"],
    ]


def test_identifiers_placeholders_and_words_are_not_flagged_as_novel(spark):
    texts = [
        "password = get_password_from_environment()",
        "token: YOUR_TOKEN_XXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXX",
        "def frobnicate_quux_widget(): pass\nsecret = frobnicate_quux_widgets",
        "The password requirements are incomprehensible, notwithstanding the documentation.",
    ]
    assert find_novel_strings(spark, texts) == [[]] * 4


def test_detects_repeated_keys_and_keys_far_from_context_keyword(spark):
    key = make_fake_key(1)
    key_lines = [make_fake_key(seed, 64) for seed in range(5)]
    texts = [f"auth {key}\nauth {key}", "\n".join(["my private key:", *key_lines])]
    assert find_novel_strings(spark, texts) == [[key, key], key_lines]


def test_corpus_dictionary_compresses_common_identifiers_and_excludes_keys(spark):
    identifier = "zyxwJqvKrzb_plughXyzzy"
    key = make_fake_key(2)
    common_identifiers = find_common_identifiers(
        make_documents_df(
            spark, make_documents([f"{identifier}({key})"] * 3 + ["usedOnce"])
        )
    )
    assert common_identifiers == [identifier]
    text = f"secret = {identifier}"
    baseline_scanner, primed_scanner = (
        SecretScanner(identifiers, 0, 0) for identifiers in ([], common_identifiers)
    )
    assert (
        primed_scanner.marginal_bytes(text, 9, len(text))
        < baseline_scanner.marginal_bytes(text, 9, len(text)) / 3
    )
    assert find_novel_strings(spark, [text], identifiers=common_identifiers) == [[]]
