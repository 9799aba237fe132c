"""Test that document offsets and token counts are recovered exactly from flat token files."""

import numpy as np
import pytest

from basketlab.llm.token_counts import (
    TokenFileLayout,
    count_document_tokens,
    list_token_files,
)
from tests.compare import to_sorted_rows

SEPARATOR = 0x0102
# When adjacent, these two token IDs contain the separator's bytes at an unaligned offset.
PADDING = [0x0200, 0x0001]
FILES = {
    "plain": ([3, 0, 0, 7, 8, 1, 100, 6, 5], True),
    "starts empty": ([0, 4], True),
    "cut off": ([2, 45], False),
    "no separator": ([30], False),
    "empty": ([], True),
}


@pytest.mark.parametrize("stretch_blocks", [3, 4096])
@pytest.mark.parametrize(
    "token_bytes, block_tokens", [(2, 1), (2, 8), (4, 7), (2, 1 << 20)]
)
def test_counts_are_independent_of_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens, stretch_blocks
):
    expected = []
    for name, (lengths, terminated) in FILES.items():
        tokens = []
        for position, length in enumerate(lengths):
            has_separator = terminated or position < len(lengths) - 1
            expected.append((name, position, len(tokens), length, has_separator))
            tokens += (PADDING * length)[:length] + [SEPARATOR] * has_separator
        trailing_byte = b"" if terminated else b"\x02"
        (tmp_path / name).write_bytes(
            np.array(tokens, f"<u{token_bytes}").tobytes() + trailing_byte
        )

    layout = TokenFileLayout(SEPARATOR, token_bytes, block_tokens, stretch_blocks)
    counts = count_document_tokens(list_token_files(spark, str(tmp_path)), layout)
    assert [
        (path.split("/")[-1], *rest) for path, *rest in to_sorted_rows(counts)
    ] == sorted(expected)


def test_handles_duplicate_null_and_empty_file_listings(spark, tmp_path):
    path = str(tmp_path / "tokens")
    np.array([5] * 3_000_000 + [SEPARATOR], "<u2").tofile(path)
    rows = [
        (path, 6_000_002, 1),
        (path, 6_000_002, 2),
        (None, 4, 3),
        ("unknown", None, 4),
    ]
    files = spark.createDataFrame(rows, "path string, length long, offset int")
    layout = TokenFileLayout(SEPARATOR)
    assert to_sorted_rows(count_document_tokens(files, layout)) == [
        (path, 0, 0, 3_000_000, True)
    ]
    assert count_document_tokens(files.limit(0), layout).count() == 0
