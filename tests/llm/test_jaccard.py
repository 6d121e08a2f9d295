from __future__ import annotations

import itertools
import random
import re
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    run_sql,
    generate_vocabulary,
)
from tests.support import assert_same_rows
from tickmart.llm import queries, queries_sql, shingles
from tickmart.llm.jaccard import JaccardJoin


def reference_shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(
    sets: dict[int, frozenset], threshold: Fraction
) -> set[tuple[int, int]]:
    return {
        (left, right)
        for left, right in itertools.combinations(sorted(sets), 2)
        if sets[left]
        and len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    }


def apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int, vocab: list[str]
) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = rng.choices(vocab, k=rng.randint(0, 1))
    return words


def corpus() -> list[tuple[int, str | None]]:
    """Build near-threshold clusters, an edit chain, duplicates, a shared passage and edge cases."""
    rng = random.Random(0)
    vocab, texts = generate_vocabulary(rng, "abcdef", 40), []
    for n_words, cluster_size in ((4, 15), (30, 25), (90, 60), (700, 10)):
        original = rng.choices(vocab, k=n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 2 + n_words // 15), vocab)
            for _ in range(cluster_size)
        ]
    chain_words = rng.choices(vocab, k=80)
    texts += [
        chain_words := apply_random_edits(rng, chain_words, 2, vocab) for _ in range(30)
    ]
    texts += [chain_words + rng.choices(vocab, k=rng.randint(0, 60)) for _ in range(30)]
    texts = (
        [" ".join(text) for text in texts]
        + EDGE_CASE_TEXTS * 2
        + ["TWO words", "\xc9 b", "\xe9 b"]
    )
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAb\xc9\0 \n\x0b\x1c", max_size=40), max_size=5),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts, width):
    hashes, offsets = shingles.compute_shingle_sets(pa.array(texts, pa.string()), width)
    actual = [hashes[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    expected = [reference_shingle_set(text, width) for text in texts]
    assert [len(doc_hashes) for doc_hashes in actual] == [
        len(shingle_set) for shingle_set in expected
    ]
    for i, j in itertools.combinations(range(len(texts)), 2):
        assert len({*actual[i]} & {*actual[j]}) == len(expected[i] & expected[j])


@pytest.mark.parametrize(
    ("width", "threshold", "plan"), [(4, "0.85", None), (2, "0.6", "at_scale")]
)
def test_join_matches_brute_force(spark, request, width, threshold, plan):
    if plan:
        request.getfixturevalue(plan)
    rows = corpus()
    sets = {doc_id: reference_shingle_set(text, width) for doc_id, text in rows}
    links = reference_similar_pairs(sets, Fraction(threshold))
    join = JaccardJoin(documents(spark, rows), width, float(threshold), tile_rows=4)

    roots = components(sets, links)
    actual = join.components().collect()
    assert sorted(row[:3] for row in actual) == [
        (doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sorted(sets)
    ]
    representative_ids = {row.doc_id for row in actual if row.doc_id == row.class_id}
    assert sorted(row[:2] for row in join.links().collect()) == sorted(
        link for link in links if representative_ids.issuperset(link)
    )
    if not plan:
        counts = {row.doc_id: row.n_links for row in join.link_counts().collect()}
        assert counts == {
            doc_id: sum(doc_id in link for link in links) for doc_id in sets
        }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    def build_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    # A similarity of 17/20 is exactly at the threshold, and 16/19 is just below it.
    rows = [
        (1, build_text("a", 20)),
        (2, build_text("a", 17)),
        (3, build_text("b", 19)),
    ]
    rows += [
        (4, build_text("b", 16)),
        *[(5, "again")] * 3,
        (6, "Again"),
        (7, "this"),
        (7, "that"),
    ]
    rows += [(8, None), (9, None), (10, ""), (None, "no id")]
    docs = documents(spark, rows)
    deduplicated = JaccardJoin(docs, 1, 0.85).deduplicated()
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        1,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
    ]


def test_near_duplicate_cluster_verifies_few_candidate_pairs(spark, monkeypatch):
    original = [f"w{i}" for i in range(200)]
    rows = [
        (n, " ".join([*original[: n % 200], f"x{n}", *original[n % 200 :]]))
        for n in range(900)
    ]
    pair_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    actual = JaccardJoin(documents(spark, rows)).components().collect()
    assert [row.component_id for row in actual] == [0] * 900
    assert sum(pair_counts) < 3 * 900


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    result = queries.near_duplicate_documents(spark, sample_dir)
    assert_same_rows(result, run_sql(queries_sql.SHINGLE_COMPONENTS, sample_dir))
