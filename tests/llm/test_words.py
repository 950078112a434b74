import pyarrow as pa
import pyarrow.compute as pc
import pytest

from groundshift.llm.batches import compute_slices
from groundshift.llm.words import (
    LetterSplitter,
    WordCache,
    hash_words,
    split_on_whitespace,
)
from tests.llm.support import generate_text


def test_splits_only_on_ascii_whitespace():
    split = split_on_whitespace(
        pa.array(["skipped", " a\tb\u00a0c ", "", "\v\f", "d"])[1:]
    )
    assert split.words.to_pylist() == ["a", "b\u00a0c", "d"]
    assert split.bounds.tolist() == [0, 2, 2, 2, 3]


def test_letter_runs_split_at_script_changes_and_max_length():
    split = LetterSplitter()(pa.array(["🙂 Größe, 12abcДом", "", "漢字" + "x" * 70]))
    assert split.words.to_pylist() == [
        "größe",
        "abc",
        "дом",
        "漢",
        "字",
        "x" * 64,
        "x" * 6,
    ]
    assert split.bounds.tolist() == [0, 3, 3, 7]
    assert list(zip(split.starts, split.ends))[:4] == [
        (2, 7),
        (11, 14),
        (14, 17),
        (0, 1),
    ]


def test_word_hashes_are_distinct_and_position_independent():
    words = ["", "\0", "a", "a\0", "x" * 8, "x" * 9, "x" * 8 + "a" * 8 + "b" * 8]
    words += ["x" * 8 + "b" * 8 + "a" * 8, *set(generate_text(0, 5000).split())]
    hashes = hash_words(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert hash_words(pa.array(["skipped", *words[::-1]])[1:]).tolist() == hashes[::-1]


@pytest.mark.parametrize(("max_bytes", "remembers"), [(1 << 20, True), (100, False)])
def test_word_cache_is_correct_regardless_of_capacity(max_bytes, remembers):
    batch_sizes = []

    def to_upper(words):
        batch_sizes.append(len(words))
        return pc.utf8_upper(words)

    cache = WordCache(to_upper, max_bytes)
    words = pa.array(generate_text(1, 300).split())
    assert cache(words) == cache(words) == pc.utf8_upper(words)
    assert (sum(batch_sizes) <= len(words)) == remembers


def test_slices_cover_all_texts_within_size_limit():
    slices = compute_slices(pa.array(["x" * 744] * 100), slice_bytes=10_000)
    assert [n for s in slices for n in range(s.start, s.stop)] == list(range(100))
    assert max(s.stop - s.start for s in slices) == 10
