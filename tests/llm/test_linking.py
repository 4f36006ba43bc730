"""Tests that candidate verification finds every edge in a group without redundant comparisons."""

from __future__ import annotations

from orderloom.llm.arrays import split_words
from orderloom.llm.linking import find_verified_components
from orderloom.scratch import ScratchFolder
from tests.support import make_df


def get_linked_members_and_shingled_count(spark, texts, groups):
    """Return the sorted IDs of members with a verified edge and the number of texts shingled."""
    shingled_count = spark.sparkContext.accumulator(0)

    def shingle_and_count(batch):
        shingled_count.add(len(batch))
        return split_words(batch).ids()

    rows = [
        (group, member, 10)
        for group, members in enumerate(groups)
        for member in members
    ]
    groups_df = make_df(spark, "group long, member long, size int", rows)
    texts_df = make_df(spark, "member long, text string", list(enumerate(texts)))
    with ScratchFolder(spark, "test") as scratch:
        components = find_verified_components(
            groups_df, texts_df, shingle_and_count, 0.8, scratch
        ).collect()
    return sorted(row.member for row in components), shingled_count.value


def test_texts_in_same_tile_are_compared_only_once(spark):
    texts = ["a b c", "c b a", "a b d", "x y", "x z"]
    assert get_linked_members_and_shingled_count(
        spark, texts, [(0, 1, 2), (1, 2), (3, 4)]
    ) == ([0, 1], len(texts))


def test_texts_from_different_tiles_are_still_compared(spark):
    texts = ["p", "q", "a b c", "c b a", "x y", "y x"]
    linked, _ = get_linked_members_and_shingled_count(
        spark, texts, [(0, 2), (1, 3), (2, 3), (0, 5), (4, 5)]
    )
    assert linked == [2, 3, 4, 5]
