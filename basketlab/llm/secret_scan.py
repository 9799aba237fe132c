"""Find credentials in texts, with all rules combined into one pass over the bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlab.llm.automata import (
    SEPARATOR,
    Automaton,
    compile_matcher,
    compile_start_finder,
)
from basketlab.llm.corpus import with_text_columns
from basketlab.llm.words import TextBuffer


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: the prefix pattern ``lead`` followed by the pattern ``value``.

    Matches are leftmost-longest and non-overlapping. Those with fewer than ``min_length``
    characters after the longest match of ``lead`` are then dropped.
    """

    kind: str
    lead: str
    value: str
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        12,
    ),
    SecretRule("access", "AKIA", "[A-Z0-9]+", 14),
    SecretRule("hex", "", "[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("github_token", "gh[pousr]_|github_pat_", r"\w+", 36),
    SecretRule("gitlab_token", "glpat-", r"[\w-]+", 20),
    SecretRule("slack_token", "xox[abprs]-", "[A-Za-z0-9-]+", 20),
    SecretRule("stripe_key", "[rs]k_live_", "[A-Za-z0-9]+", 24),
    SecretRule("google_key", "AIza", r"[\w-]+", 35),
    SecretRule("web_token", "eyJ", r"[\w-]+\.eyJ[\w-]+\.[\w-]+", 30),
    SecretRule("bearer_token", "(?i:authorization: *bearer) +", r"[\w.~+/=-]+", 16),
    SecretRule("url_password", r"://[\w.%-]+:", r"[^\s/@:]+@", 4),
    SecretRule(
        "private_key",
        "-----BEGIN ([A-Z]+ )?PRIVATE KEY-----",
        r"(\r?\n[A-Za-z0-9+/=]+)*",
        0,
    ),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add or replace ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are ordered by
    start, then by rule; spans from different rules may overlap. Texts are never truncated. A null
    or empty text gets an empty list. Rows are processed independently without a shuffle, so
    duplicates are preserved and empty input produces an empty result.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    scanner = compile_rules(rules)
    return with_text_columns(
        documents, "text", schema, lambda strings: [scanner.scan(strings)]
    )


def compile_rules(rules: Sequence[SecretRule]) -> SecretScanner:
    """Compile the rules into automata. Raises ``ValueError`` for an unsupported pattern."""
    patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
    start_finder = compile_start_finder(patterns)
    if start_finder.accepts[0].any():
        raise ValueError("a secret rule must not match the empty string")
    prefix_matchers = [compile_matcher(rule.lead) for rule in rules]
    return SecretScanner(
        rules,
        start_finder,
        prefix_matchers,
        [compile_matcher(pattern) for pattern in patterns],
    )


@dataclass(frozen=True)
class SecretScanner:
    """A scanner for a set of compiled secret rules.

    The ``starts`` automaton makes one reverse pass over the bytes to find where any rule's match
    starts. Only those offsets are rescanned, to find where the prefix and the full match end.
    """

    rules: Sequence[SecretRule]
    starts: Automaton
    leads: Sequence[Automaton]
    wholes: Sequence[Automaton]

    def scan(self, strings: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return a list of (kind, start, end) secret spans for each text."""
        texts = TextBuffer.of(strings, SEPARATOR)
        matches = np.array(sorted(self._matches(texts.data)), dtype=np.int64).reshape(
            -1, 4
        )
        text_indices = np.searchsorted(texts.bounds, matches[:, 0], side="right") - 1

        offsets = np.column_stack([texts.bounds[text_indices], matches[:, [0, 2, 3]]])
        continuation_offsets = np.flatnonzero(texts.codes() & 0xC0 == 0x80)
        offsets -= np.searchsorted(continuation_offsets, offsets)

        secrets = [[] for _ in range(len(strings))]
        for text_idx, rule_idx, (text_start, start, value_start, end) in zip(
            text_indices, matches[:, 1], offsets.tolist()
        ):
            rule = self.rules[rule_idx]
            if end - value_start >= rule.min_length:
                secrets[text_idx].append(
                    (rule.kind, start - text_start, end - text_start)
                )
        return secrets

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, rule index, value start, end) for each match, using byte offsets."""
        states = self.starts.run(data[::-1])[::-1]
        start_offsets = np.flatnonzero(self.starts.accepts.any(axis=1).take(states))
        is_rule_start = self.starts.accepts[states[start_offsets]]
        for rule_idx, (full_matcher, prefix_matcher) in enumerate(
            zip(self.wholes, self.leads)
        ):
            end = 0
            for start in start_offsets[is_rule_start[:, rule_idx]].tolist():
                if start >= end:
                    end = full_matcher.longest_match(data, start)
                    yield start, rule_idx, start + prefix_matcher.longest_match(
                        data[start:end], 0
                    ), end
