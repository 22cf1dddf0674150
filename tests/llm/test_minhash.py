"""Near duplicates by shingles against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starloom.llm.minhash import estimated_similarity, near_duplicate_sets, shingle_hashes, sketch


def _shingles(text: str | None, words: int) -> frozenset:
    found = (text or "").encode().lower().split()
    return frozenset(zip(*(found[i:] for i in range(words)))) or frozenset([tuple(found)] if found else [])


def _expected(texts: dict[int, str | None], words: int, percent: int) -> set[tuple]:
    """(id, number of shingles, smallest id of the group) from all pairs."""
    sets = {key: _shingles(text, words) for key, text in texts.items()}
    group = {key: key for key in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if of == high else of for key, of in group.items()}
    return {(key, len(sets[key]), group[key]) for key in texts}


def _found(found) -> set[tuple]:
    rows = found.collect()
    assert all(row.kept == (row.id == row.component_id) for row in rows)
    return {(row.id, row.n_shingles, row.component_id) for row in rows}


@pytest.mark.parametrize("words,percent", [(4, 80)])
def test_groups_match_a_comparison_of_all_pairs(spark, words, percent):
    dice = random.Random(words)
    word = lambda: f"w{dice.randrange(5000)}"
    passage = [word() for _ in range(120)]  # stands in many documents
    texts = [None, "", " \n", "one", "One", "one two", "A  b\tc", "a b c", "é à ü", "É à ü"]
    for size in (60, 150, 400):
        base = [word() for _ in range(size)]
        for changed in range(0, 90):  # from copies to texts with little in common
            copy = list(base)
            for _ in range(changed * size // 1500):
                copy[dice.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(100)] + passage) for _ in range(60)]
    texts += [" ".join([word() for _ in range(3000)])] * 2
    dice.shuffle(texts)
    documents = dict(enumerate(texts))
    table = spark.createDataFrame([(key, text, "x", 1) for key, text in documents.items()], "doc_id long, text string, name string, row int")
    found = near_duplicate_sets(table.repartition(6), shingle_words=words, percent=percent)
    assert _found(found) == _expected(documents, words, percent)


def test_sets_in_a_crowd_are_linked(spark):
    """Most words are the same in all documents, so most bands' values are shared by many."""
    dice = random.Random(8)
    passage = [f"p{i}" for i in range(180)]
    texts = []
    for pair in range(60):
        own = [f"d{pair}w{i}" for i in range(50)]
        texts += [" ".join(passage + own), " ".join(passage[: 180 - pair] + own)]
    dice.shuffle(texts)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = _expected(dict(enumerate(texts)), 5, 80)
    assert 60 < len({group for _, _, group in expected}) < 120
    assert _found(near_duplicate_sets(table)) == expected


def test_rows_without_ids_or_with_the_same_id(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (5, None), (None, "alone"), (None, None)]
    found = near_duplicate_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(row.id), str(row.component_id), row.kept) for row in found) == sorted(
        [("None", "3", False), ("3", "3", True), ("3", "3", False), ("5", "5", True), ("None", "None", True), ("None", "None", True)]
    )
    assert near_duplicate_sets(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_sketches_merge_and_estimate_similarity():
    dice = np.random.default_rng(5)
    for size_a, size_b, shared in [(1000, 1000, 800), (300, 900, 250), (50, 50, 0), (5000, 4000, 4000), (1, 1, 1)]:
        all_ = dice.integers(1 << 63, size=size_a + size_b - shared, dtype=np.uint64)
        a, b = all_[:size_a], all_[size_a - shared :]
        assert (np.maximum(sketch(a), sketch(b)) == sketch(all_)).all()
        estimate = estimated_similarity(sketch(a)[None], sketch(b)[None], np.array([size_a]), np.array([size_b]))[0]
        assert abs(estimate - shared / len(all_)) < 0.15


def test_shingles_ignore_ascii_case_and_kinds_of_white_space():
    assert (shingle_hashes("A b\tC\n d", 3) == shingle_hashes("a B c d", 3)).all()
    assert len(shingle_hashes("a b a b a b", 2)) == 2
