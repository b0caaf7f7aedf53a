import random
import re

import pytest

from footfall.llm.substrings import remove_repeats, repeated_passages
from footfall.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    documents,
    create_documents_df,
    generate_text,
    with_clashing_columns,
    words,
)


def deduplicate_by_brute_force(texts, size):
    """Return the retained words and the number of removed words for each text."""
    seen, results = set(), []
    for text in texts:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(tokens[n : n + size]) for n in range(len(tokens) - size + 1)]
        removed = {
            n + k
            for n, window in enumerate(windows)
            if window in seen
            for k in range(size)
        }
        results.append(
            ([word for n, word in enumerate(tokens) if n not in removed], len(removed))
        )
        seen.update(windows)
    return results


def make_overlapping_texts(size):
    """Generate texts that share passages slightly shorter and longer than the window size."""
    rng = random.Random(size)
    shared_passage, texts = words(rng, 2 * size), [words(rng, 6 * size)]
    for n in range(90):
        text = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            text += source[start : start + size + rng.choice([-1, 0, 1, 9, 70])]
            text += words(rng, rng.choice([1, 1, 30]))
        texts.append(text + shared_passage + words(rng, 20) if n % 3 == 0 else text)
    texts += [texts[5]] * 30 + [["la"] * n for n in (size - 1, size, 3 * size)]
    texts += [rng.choices("ab", k=300) for _ in range(5)] + [["a", "b", "c"] * size] * 2
    rng.shuffle(texts)
    return [rng.choice([" ", "\n", " \t"]).join(text) for text in texts]


@pytest.mark.parametrize(
    "size, subtree_leaves",
    [(50, 20_000), (50, 8), (50, 1), (8, 20_000), (8, 5), (1, 20_000)],
)
def test_removal_matches_brute_force_at_any_subtree_size(
    spark, as_if_large, size, subtree_leaves
):
    texts = make_overlapping_texts(size)
    deduped_df = remove_repeats(documents(spark, texts), size, subtree_leaves)
    assert [
        (text.split(), n) for _, text, n in collect_sorted_rows(deduped_df)
    ] == deduplicate_by_brute_force(texts, size)


def test_passages_are_maximal_and_reference_source_document(spark):
    passage = generate_text("passage", 130)
    texts = [
        generate_text(0, 80),
        f"start {passage} end",
        f"{generate_text(2, 7)} {passage} other {passage}",
    ]
    assert collect_sorted_rows(repeated_passages(documents(spark, texts))) == [
        (2, 7, 137, 1),
        (2, 138, 268, 1),
    ]


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [
        (None, "a b c"),
        (-1, "  a b c a b c\n"),
        (0, "x\n\ny a b c  z z\t."),
        (0, "a b c"),
        (5, "a b c"),
        (5, "a b c"),
        (6, None),
        (7, ""),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    deduped_df = remove_repeats(docs, min_words=3)
    assert deduped_df.columns == [*docs.columns, "n_removed"]
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_removed", "version"
    ) == [
        (None, "a b c", 0, "mine"),
        (-1, "  a b c a b c\n", 0, "mine"),
        (0, "", 3, "mine"),
        (0, "x\n\ny z z\t.", 3, "mine"),
        (5, "", 3, "mine"),
        (5, "", 3, "mine"),
        (6, None, 0, "mine"),
        (7, "", 0, "mine"),
    ]


def test_handles_very_long_text(spark):
    long_text = generate_text("long", 150_000)
    deduped_df = remove_repeats(documents(spark, [long_text, f"new {long_text} words"]))
    assert collect_sorted_rows(deduped_df) == [
        (0, long_text, 0),
        (1, "new words", 150_000),
    ]


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_texts_are_shuffled_once(spark, as_if_large, capsys):
    deduped_df = remove_repeats(
        materialize(documents(spark, make_overlapping_texts(50)))
    )
    deduped_df.collect()
    deduped_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (
        final_plan.count("partial_first(text") == 1 and "ReusedExchange" in final_plan
    )
