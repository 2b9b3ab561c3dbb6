import re
from collections import defaultdict
from hashlib import sha256

import pytest

from ordertide.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import to_multiset, make_dataframe

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, "a b", "ab ", "a\r\n\v\fb", "A b", "a b", "é é", "éé "]
    ),
    *((n, "hot") for n in range(100, 400)),
    *((n, f"unique {n}") for n in range(400, 900)),
    (900, "long " * 500_000),
    (901, "long" * 500_000),
    (None, "hot"),
    (None, "without an id"),
    *[(902, "repeated")] * 2,
]


def compute_expected_groups() -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups[
            sha256(re.sub("[ \t-\r]", "", row[1] or "").encode()).hexdigest()
        ].append(row)
    return groups


def test_mark_exact_copies_maps_each_row_to_its_canonical_row(spark):
    expected = [
        (doc_id, rows[0][0], len(rows), doc_id == rows[0][0], digest)
        for digest, rows in compute_expected_groups().items()
        for doc_id, _ in rows
    ]
    assert to_multiset(
        mark_exact_copies(
            with_conflicting_columns(make_dataframe(spark, ROWS, DOCS_SCHEMA))
        )
    ) == to_multiset(expected)


def test_drop_exact_copies_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = with_conflicting_columns(make_dataframe(spark, ROWS, DOCS_SCHEMA))
    deduplicated_df = drop_exact_copies(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        rows[0] for rows in compute_expected_groups().values()
    )


@pytest.mark.parametrize("operator", [mark_exact_copies, drop_exact_copies])
def test_handles_empty_input(spark, operator):
    assert operator(make_dataframe(spark, [], DOCS_SCHEMA)).collect() == []
