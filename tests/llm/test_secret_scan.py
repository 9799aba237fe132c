"""Test the scanner's automata against Python's re module. All credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from basketlab.llm import queries
from basketlab.llm.automata import compile_matcher, compile_start_finder
from basketlab.llm.corpus import read_table
from basketlab.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    SecretRule,
    compile_rules,
    find_secrets,
)
from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    get_executed_plan,
)

# Secret kind -> (regex, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    *"""=:"' \né😀""",
    *"token PassWord api_key ApiKey AKIA 0a1b2c3d ABC1234".split(),
]


def spans_of(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_start_finder_finds_all_match_starts_in_one_pass():
    patterns = ["ab*c", "(a|bc)+d?", "[^a]{2,3}a", "(?i:A.)d", r"c\w{5}", "d[a-c]*d"]
    rng = random.Random(0)
    data = bytes(rng.choices(b"abcd\n", k=3_000)) + b"d" + b"b" * 1_000 + b"d"
    finder = compile_start_finder(patterns)
    accepted = finder.accepts[finder.run(data[::-1])[::-1]]
    for pattern_index, pattern in enumerate(patterns):
        regex, matcher = re.compile(pattern.encode()), compile_matcher(pattern)
        expected_ends = {
            pos: m.end() for pos in range(len(data)) if (m := regex.match(data, pos))
        }
        starts = np.flatnonzero(accepted[:, pattern_index]).tolist()
        assert {
            start: matcher.longest_match(data, start) for start in starts
        } == expected_ends


def test_equivalent_patterns_minimize_to_the_same_number_of_states():
    patterns = ["(a|b)*abb", "(a*b*)*ab{2}", "[ab]*(abb|aabb)"]
    # Four states track the suffix, plus one dead state.
    assert [len(compile_matcher(pattern).transitions) for pattern in patterns] == [
        5,
        5,
        5,
    ]


@pytest.mark.parametrize("pattern", [r"\bkey", "(?=a)b", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_rules([SecretRule("odd", "", pattern)])


def test_scan_matches_regex_reference_on_random_texts():
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(4_000)]
    texts += [
        "token=password = abcdefghijklmnop",
        "0a1b2c3d",
        "0a1b2c3d",
        "toKen=" + "x" * 12,
    ]
    expected = list(map(spans_of, texts))
    assert compile_rules(GENERIC_RULES).scan(pa.array(texts)) == expected
    assert {span[0] for spans in expected for span in spans} == set(SECRET_PATTERNS)


def test_format_rules_match_full_secret_span():
    filler = "Xy1" * 14
    examples = {
        "github_token": f"ghp_{filler}",
        "gitlab_token": f"glpat-{filler}",
        "slack_token": f"xoxb-{filler}",
        "stripe_key": f"sk_live_{filler}",
        "google_key": f"AIza{filler}",
        "web_token": f"eyJ{filler}.eyJ{filler}.{filler}",
        "bearer_token": f"Authorization: Bearer {filler}",
        "url_password": "://user:pässword@",
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{filler}\n{filler}",
    }
    texts = pa.array([f"é {example} ghp_short" for example in examples.values()])
    expected = [[(kind, 2, 2 + len(example))] for kind, example in examples.items()]
    assert compile_rules(FORMAT_RULES).scan(texts) == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, f"{LONG_TEXT} secret: {'f' * 16}", "a" * 100_000]
    rows = [*enumerate(texts), (None, "f" * 16), (None, "f" * 16)]
    docs_df = documents(spark, rows).selectExpr("*", "1 AS secrets")
    result = find_secrets(docs_df)
    assert {n: row.secrets for n, row in index_by_id(result).items()} == {
        n: spans_of(t) for n, t in rows
    }
    assert result.count() == len(rows) and "Exchange" not in get_executed_plan(result)
    assert find_secrets(docs_df.limit(0), GENERIC_RULES).count() == 0


def test_secret_findings_match_regex_reference_on_sample_data(spark, medium_folder):
    expected = []
    for row in (
        read_table(spark, medium_folder, "documents").orderBy("doc_id").collect()
    ):
        spans = spans_of(row.text)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS]
        checksum = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row.doc_id, *counts, checksum, serialized_spans))
    assert to_sorted_rows(queries.secret_findings(spark, medium_folder)) == expected
