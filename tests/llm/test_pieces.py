import random

import numpy as np
import pytest

from vanebook.llm import pieces
from vanebook.llm.decontamination import find_closest_passage
from vanebook.llm.words import counts_to_offsets, mix64


def hash_words(words):
    return mix64(np.array(words, np.uint64) + 1)


def build_index(items):
    word_counts = np.array([len(item) for item in items], np.int64)
    return pieces.PieceIndex(
        hash_words([word for item in items for word in item]),
        counts_to_offsets(word_counts),
        word_counts // 5 + 1,
    )


def apply_random_edits(item, num_edits, rng):
    words = list(item)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice([[], [999], [999, words[position]]])
    return words


@pytest.mark.parametrize("template_uses", [0, 1, 3, 16])
def test_templated_items_have_no_false_negatives(monkeypatch, template_uses):
    monkeypatch.setattr(pieces, "TEMPLATE_USES", template_uses)
    rng = random.Random(template_uses)
    templates = [
        (list(range(prefix_len)), list(range(50, 50 + suffix_len)))
        for prefix_len, suffix_len in [(5, 0), (10, 5), (20, 12)]
    ]
    items = [
        [*prefix, *rng.choices(range(100, 900), k=rng.randint(0, 25)), *suffix]
        for prefix, suffix in rng.choices(templates, k=300)
    ]
    index = build_index(items)
    for item_id, item in [*enumerate(items)] * 10:
        max_edits = len(item) // 5
        text = [*[998] * rng.randint(0, 80), *apply_random_edits(item, max_edits, rng)]
        starts = {
            start
            for hits in index.hits(hash_words(text))
            for start in hits.aligned[hits.items == item_id]
        }
        passages = (
            text[max(start - max_edits, 0) : start + len(item) + max_edits]
            for start in starts
        )
        assert any(
            find_closest_passage(item, passage)[0] <= max_edits for passage in passages
        )


def test_template_hit_requires_nearby_item_specific_words():
    items = [[*range(5), *range(100 * i, 100 * i + 19)] for i in range(1, 1_001)]
    index = build_index(items)
    assert not list(index.hits(hash_words([*range(5), *[7] * 30] * 100)))
    # Edit one word in every piece except the first, which is the template shared by all items.
    text = [
        7 if position in (6, 11, 16, 23) else word
        for position, word in enumerate(items[3])
    ]
    assert {
        item_id for hits in index.hits(hash_words(text)) for item_id in hits.items
    } == {3}
    assert not list(index.hits(hash_words([*text[:5], *[7] * 100, *text[5:]])))


def test_hit_batch_size_is_bounded():
    batch_sizes = [
        len(hits.items)
        for hits in build_index([[1] * 8] * 500).hits(hash_words([1] * 5_003))
    ]
    assert (
        sum(batch_sizes) == 5_000 * 1_000
        and max(batch_sizes) <= pieces.HITS_PER_BATCH + 1_000
    )


def test_empty_index_or_text_returns_no_hits():
    assert not list(build_index([]).hits(hash_words([1, 2, 3])))
    assert not list(build_index([[1] * 8]).hits(hash_words([])))
