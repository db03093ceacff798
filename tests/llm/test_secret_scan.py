"""Test the indexed secret scan against a full scan that runs every regex on every text.

All credentials in this file are fake.
"""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_edge_cases,
    create_documents_df,
    collect_sorted,
    get_physical_plan,
    generate_prose,
)
from tickerlake.llm.jobs import secret_spans
from tickerlake.llm.secret_scan import RULES, Rule, find_secrets, search_index
from tickerlake.llm.trigrams import (
    MATCH_ALL,
    build_index,
    candidates,
    build_trigram_query,
)

EXAMPLES = {
    "assign": "API_Key': 'made.up-1",
    "access": "AKIA" + "X" * 16,
    "hex": "0123456789abcdef" * 2,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADE-UP\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 16,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Authorization: Bearer " + "x" * 16,
    "url_login": "://nobody:nothing@",
}


def matches_query(query, text):
    if isinstance(query, bytes):
        return query in text.encode().lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    "pattern",
    [rule.pattern for rule in RULES if rule.kind not in ("private_key", "jwt")]
    + [
        r"ab(cd)?e+fgh",
        r"(?i)risk|straße",
        r"x(a|bc|)[de]f{2,}(?:ghi)*é€",
        r"(abc|d.f)g[^h]ijk",
    ],
)
@settings(max_examples=25, deadline=None)
@given(st.data())
def test_every_match_satisfies_its_trigram_query(pattern, data):
    text = data.draw(
        st.from_regex(re.compile(pattern.replace(r"\b", "")), fullmatch=True)
    )
    assert matches_query(build_trigram_query(pattern), text)


@pytest.mark.parametrize(
    "pattern", [r"[0-9a-f]{24,}", r"ab", r"abc|\d+", r"(abc)?", r"(?i)kiss"]
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_posting_lists_prune_candidates(spark):
    texts = ["tok oke ken", "to", "ken oke", "SECRET", None, "secre", "ecret sec"]
    index_df = build_index(create_documents_df(spark, texts).coalesce(1))
    assert sorted(
        index_df.select(candidates(build_trigram_query("token|secret"))).first()[0]
    ) == [0, 3, 6]


def test_indexed_scan_matches_full_scan(spark):
    rng = random.Random(1)
    fragments = [*EXAMPLES.values(), "é😀 ", " ", "\n", "token", "=", "ab12"]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EXAMPLES.values(),
        f"{generate_prose(1, 150_000)} {EXAMPLES['slack']}",
    ]
    result_df = find_secrets(create_documents_df(spark, texts))
    assert "Exchange" not in get_physical_plan(result_df)
    for doc, spans, _ in result_df.collect():
        expected = [
            span for rule in RULES for span in rule.spans(texts[doc.doc_id] or "")
        ]
        assert list(map(tuple, spans)) == sorted(expected, key=lambda span: span[1])
    assert result_df.count() == len(texts)


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.kind)
def test_rule_matches_its_example_without_false_positives(rule):
    secret = EXAMPLES[rule.kind]
    assert list(rule.spans(f"é {secret} {generate_prose(1, 2000)}")) == [
        (rule.kind, 2, 2 + len(secret))
    ]


def test_persisted_index_supports_new_rules(spark, tmp_path):
    build_index(create_documents_df(spark, ["a PIN-1234", "pin-", None])).write.parquet(
        f"{tmp_path}/index"
    )
    result_df = search_index(
        spark.read.parquet(f"{tmp_path}/index"), [Rule("pin", r"PIN-\d+")]
    )
    assert collect_sorted(result_df, "doc.doc_id", "redacted") == [
        (0, "a [REDACTED]"),
        (1, None),
        (2, None),
    ]


def test_report_matches_hand_computed_spans(spark, tmp_path):
    cases = {
        f"😀 TOKEN = \"{'a' * 24}\" {EXAMPLES['slack']}": "assign:2:35,hex:11:35,slack:37:54",
        "token=token:abcdefgh secret:12345 toKen=123456": "assign:34:46",
        f"AKIA{'1' * 15} AKIA{'1' * 24} {'f' * 23} toKen=123456": "access:20:48,hex:24:48",
        None: "",
    }
    create_documents_df(spark, list(cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, spans in enumerate(cases.values()):
        digest = hashlib.sha256(spans.partition(",slack")[0].encode()).hexdigest()
        expected.append(
            (doc_id, *map(spans.count, ("assign", "access", "hex")), digest, spans)
        )
    assert collect_sorted(secret_spans(spark, str(tmp_path))) == expected


def test_redaction_merges_overlapping_spans_and_preserves_edge_case_rows(spark):
    texts = [f"é token={'a' * 24}; {EXAMPLES['google']}.", None, ""]
    result_df = find_secrets(
        add_edge_cases(create_documents_df(spark, texts), "spans", "doc", "postings")
    )
    redacted_row = (0, "é [REDACTED]; [REDACTED].")
    assert collect_sorted(result_df, "doc.doc_id", "clean_text") == [
        redacted_row,
        redacted_row,
        (1, None),
        (2, ""),
    ]


def test_empty_input(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []
