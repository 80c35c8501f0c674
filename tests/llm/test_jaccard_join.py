"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from citeweave.llm import jaccard_blocks, jaccard_join, jaccard_screen, queries
from citeweave.llm.arrays import counts_to_offsets, splitmix64
from citeweave.llm.jaccard_screen import find_candidate_texts
from citeweave.llm.pigeonhole import PartitionScheme, SegmentIndex
from tests.llm.corpora import (
    documents,
    make_edge_case_records,
    generate_text,
    smallest_reachable,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan


def shingles(text, width=5):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def expected_rows(texts, percent=80, width=5):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    links = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) > 0
        and 100 * len(x & y) >= percent * len(x | y)
    ]
    roots = smallest_reachable(shingle_sets, links)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_index_finds_pairs_exactly_at_threshold(threshold):
    scheme = PartitionScheme(threshold)
    rng = random.Random(0)
    for size in [*range(1, 200), 1000, 5000]:
        overlap = rng.randint(-(-size * scheme.shared // scheme.whole), size)
        extra = min(scheme.largest_partner(overlap) - size, size - overlap)
        universe = splitmix64(np.arange(size + extra) + rng.getrandbits(40))
        probe = np.sort(universe[:size])
        match = np.sort(universe[size - overlap :])
        # Filler sets lengthen some segments' posting lists, so the allocation prefers deletions in other segments.
        sets = [match, *[probe[: size // 2 + 1]] * 9]
        index = SegmentIndex(
            scheme, np.concatenate(sets), counts_to_offsets(list(map(len, sets)))
        )
        assert 0 in index.candidates(probe, larger_too=False)
        assert 0 in SegmentIndex(scheme, probe, counts_to_offsets([size])).candidates(
            match
        )
        assert index.overlaps(probe, np.array([0])) == overlap and scheme.are_similar(
            overlap, size, len(match)
        )


@pytest.mark.parametrize(
    ("percent", "width", "block_weight"), [(80, 5, 1 << 17), (80, 5, 600), (60, 1, 300)]
)
def test_near_duplicates_match_brute_force(spark, percent, width, block_weight):
    rng = random.Random(block_weight)
    passage = generate_text(rng, 60)
    hot_text = generate_text(rng, 120)
    lengths = (rng.choice([1, 4, 9, 25, 70, 300]) for _ in range(90))
    originals = [
        generate_text(rng, length) + f" {passage}" * (rng.random() < 0.3)
        for length in lengths
    ]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 1 + len(text) // 400))
        for text in rng.choices(originals, k=260)
    ]
    texts += [apply_random_edits(rng, hot_text, rng.randint(1, 4)) for _ in range(130)]
    chain_words = generate_text(rng, 400).split()
    texts += [
        " ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)
    ] + [text.upper() for text in texts[:9]]
    rng.shuffle(texts)

    result = jaccard_join.near_duplicates(
        documents(spark, texts).repartition(5), percent / 100, width, block_weight
    )
    assert_rows_equal(
        result.documents.drop("key"),
        expected_rows(dict(enumerate(texts)), percent, width),
    )
    for a, b, similarity in result.links.collect():
        x = shingles(texts[a], width)
        y = shingles(texts[b], width)
        assert similarity == len(x & y) / len(x | y) >= percent / 100


def test_all_links_and_link_counts_match_brute_force(spark):
    rng = random.Random(4)
    originals = [generate_text(rng, length) for length in (4, 25, 70, 120, 300)]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 3))
        for text in rng.choices(originals, k=150)
    ]
    texts += [texts[0].upper(), generate_text(rng, 50), "", None]
    shingle_sets = [shingles(text) for text in texts]
    links = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(x & y) >= 4 * len(x | y) > 0
    ]
    degrees = Counter(doc_id for link in links for doc_id in link[:2])
    canonical_ids = set(map(shingle_sets.index, shingle_sets))
    expected = [
        (doc_id, size, degrees[doc_id], *rest)
        for doc_id, size, *rest in expected_rows(dict(enumerate(texts)))
    ]

    docs = documents(spark, [*texts, (0, texts[0])]).repartition(3)
    result = jaccard_join.near_duplicates(docs, block_weight=900, all_links=True)
    assert_rows_equal(result.documents.drop("key"), [*expected, expected[0]])
    assert_rows_equal(
        result.links.selectExpr(
            "least(doc_id, other_id)", "greatest(doc_id, other_id)", "jaccard"
        ),
        [link for link in links if canonical_ids.issuperset(link[:2])],
    )


def test_query_matches_brute_force(spark, medium_dir):
    texts = dict(
        queries.read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    assert_rows_equal(
        queries.ngram_jaccard_join(spark, medium_dir), expected_rows(texts)
    )


def test_prefilter_prunes_texts_that_share_only_a_passage(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 40)
    texts = [f"{passage} {generate_text(rng, 120)}" for _ in range(300)]
    docs = documents(spark, [*texts, texts[0] + " more"]).repartition(4)
    candidates = find_candidate_texts(docs, PartitionScheme(0.8), 5, weight=1 << 25)
    assert 2 <= candidates.distinct().count() <= 6
    assert "hashpartitioning(bucket" not in get_physical_plan(candidates)


def test_prefilter_output_rows_are_bounded_by_bucket_count():
    owners = np.arange(2, 2002, 2)
    same_bucket_keys = np.zeros(len(owners), np.uint64)
    margins = jaccard_screen._pack_by_bucket(
        same_bucket_keys, 4, True, owners, np.ones(len(owners))
    )
    signatures = jaccard_screen._pack_by_bucket(
        same_bucket_keys, 4, False, owners, np.maximum(owners, 1000)
    )
    shared_counts = jaccard_screen._count_shared_signatures(
        4, pa.Table.from_batches([margins, signatures])
    )
    assert len(shared_counts) <= 2 * 4
    expected = [
        {"owner": owner, "margin": int(owner > 1000), "entries": 1}
        for owner in owners.tolist()
    ]
    assert jaccard_screen._sum_margins_by_owner(shared_counts).to_pylist() == expected


def make_templated_pages(rng, suffix_lengths):
    template = generate_text(rng, 170)
    return [
        f"{template} {generate_text(rng, num_words)}" for num_words in suffix_lengths
    ]


def test_templated_pages_need_no_additional_block_probes(spark, monkeypatch):
    visits = []
    original_fn = jaccard_blocks._remaining_visits
    monkeypatch.setattr(
        jaccard_blocks,
        "_remaining_visits",
        lambda df: visits.append(original_fn(df)) or visits[0],
    )
    docs = documents(spark, make_templated_pages(random.Random(0), [30] * 400))
    assert jaccard_join.near_duplicates(docs, block_weight=5000).links.isEmpty()
    assert visits[0].isEmpty()


def test_long_templated_pages_match_short_ones_when_hot_posting_lists_are_tiled(
    spark, tiny_limits
):
    rng = random.Random(1)
    texts = make_templated_pages(rng, [12, *rng.choices(range(20, 40), k=250)])
    expected = expected_rows(dict(enumerate(texts)))
    assert 50 < sum(is_kept for *_, is_kept in expected) < 200
    result = jaccard_join.near_duplicates(documents(spark, texts), block_weight=2000)
    assert_rows_equal(result.documents.drop("key"), expected)


def test_original_texts_deduplicate_only_their_corresponding_cleaned_docs(spark):
    rng = random.Random(2)
    body, other_body = (
        "\n".join(generate_text(rng, 30) for _ in range(10)) for _ in range(2)
    )
    records = [
        (1, body),
        (2, body),
        (3, body),
        (4, body),
        (None, body),
        (5, body),
        (5, other_body),
        (6, other_body),
    ]
    originals = documents(
        spark,
        [(doc_id, f"{text}\nown {n}") for n, (doc_id, text) in enumerate(records)],
    )
    docs = documents(
        spark,
        [
            (2, "own 1"),
            (3, "own 2"),
            (4, "new"),
            (None, "own 4"),
            (5, "own 5"),
            (6, "own 7"),
        ],
    )
    deduplicated = jaccard_join.drop_near_duplicates(docs, originals=originals)
    assert_rows_equal(deduplicated.select("doc_id"), zip([2, 4, None, 5, 6]))


def test_edge_case_rows(spark, odd_docs, no_docs):
    long_text = make_edge_case_records()[23][1]
    extra_docs = documents(
        spark,
        [
            (50, long_text + " more"),
            (None, long_text),
            (51, "Two words"),
            (52, "two\tWORDS "),
            (53, "two"),
        ],
    )
    docs = odd_docs.unionByName(extra_docs, allowMissingColumns=True)
    deduplicated = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = (
        Counter(record[0] for record in make_edge_case_records())
        + Counter([51, 53])
        - Counter([7])
    )
    assert (
        Counter(row.doc_id for row in deduplicated.select("doc_id").collect())
        == expected
    )
    assert jaccard_join.drop_near_duplicates(no_docs).isEmpty()
