"""Tests for line deduplication, which keeps a common line only in the last document containing it."""

import pytest
from pyspark.sql import functions as F

from grainmill.llm.line_dedup import drop_common_lines
from tests.llm.support import table
from tests.support import assert_same_rows

FOOTER = "Subscribe to our newsletter for more café news"


@pytest.mark.usefixtures("hot_keys")
def test_line_normalization_thresholds_and_edge_cases():
    short_line = "é" * 39
    rare_line = "x" * 40
    accent_variant = FOOTER.replace("é", "É")
    cases = [
        (1, f"first\n{FOOTER}\n\nlast\n", "first\n\nlast\n", 5, 1),
        (
            2,
            f" \t{FOOTER.replace('Subscribe', 'SUBSCRIBE')}\r\n{short_line}\n{rare_line}",
            f"{short_line}\n{rare_line}",
            3,
            1,
        ),
        (3, f"{FOOTER}\n{FOOTER}", "", 2, 2),
        (4, f"{short_line}\n{rare_line}\n{FOOTER}", f"{short_line}\n{rare_line}", 3, 1),
        (4, f"{short_line}\n{rare_line}\n{FOOTER}", f"{short_line}\n{rare_line}", 3, 1),
        (4, f"{FOOTER}\n{rare_line}", rare_line, 2, 1),
        (
            5,
            f"{short_line}\n{rare_line}\n{accent_variant}",
            f"{short_line}\n{rare_line}\n{accent_variant}",
            3,
            0,
        ),
        (6, f"{short_line}\n{rare_line}", f"{short_line}\n{rare_line}", 2, 0),
        (
            7,
            f"{FOOTER}\n{short_line}\n{FOOTER}",
            f"{FOOTER}\n{short_line}\n{FOOTER}",
            3,
            0,
        ),
        (8, None, None, 1, 0),
        (9, "", "", 1, 0),
        (None, f"{FOOTER}\n{rare_line}", f"{FOOTER}\n{rare_line}", 2, 0),
    ]
    deduplicated_df = drop_common_lines(table(row[:2] for row in cases))
    assert_same_rows(
        deduplicated_df, [(doc_id, *expected) for doc_id, _, *expected in cases]
    )


def test_handles_long_text_and_column_name_collisions():
    long_text = "\n".join(f"{i}\n{FOOTER}" for i in range(50_000))
    extra_columns = {
        name: F.lit("mine")
        for name in ("text_hash", "pos", "positions", "n_dropped", "result")
    }
    deduplicated_df = drop_common_lines(
        table([(1, long_text), (2, FOOTER)]).withColumns(extra_columns), min_documents=2
    )
    row = deduplicated_df.filter("doc_id = 1").first()
    assert row.text == "\n".join(map(str, range(50_000)))
    assert (row.n_dropped, row.text_hash, row.pos, row.positions, row.result) == (
        50_000,
        *["mine"] * 4,
    )
