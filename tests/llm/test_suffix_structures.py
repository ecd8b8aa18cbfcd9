from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from downdraft.llm.automaton import SuffixAutomaton
from downdraft.llm.batches import TextBatch
from downdraft.llm.bwt import BurrowsWheelerTransform, merge
from downdraft.llm.minimizers import compute_fragments
from downdraft.llm.suffix_arrays import lcp_array, occurrence_ranges, suffix_array

SYMBOLS = st.lists(st.integers(0, 2), max_size=80)
STRINGS = st.lists(
    st.text("ab\x00", max_size=12).map(str.encode), min_size=1, max_size=4
)

property_test_settings = settings(deadline=None, database=None, derandomize=True)


def make_texts(strings: list[bytes]) -> TextBatch:
    return TextBatch.of(pa.array(strings, pa.binary()))


def is_substring(pattern: list[int], sequence: list[int]) -> bool:
    return any(
        sequence[i : i + len(pattern)] == pattern for i in range(len(sequence) + 1)
    )


@property_test_settings
@given(SYMBOLS, st.sampled_from([1, 2**40]))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols, scale):
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    text = np.array(symbols, np.int64) * scale
    suffix_order = suffix_array(text)
    assert [symbols[start:] for start in suffix_order] == suffixes
    expected = [
        len(commonprefix([tuple(a), tuple(b)]))
        for a, b in zip([[], *suffixes], suffixes)
    ]
    assert lcp_array(text, suffix_order).tolist() == expected


@property_test_settings
@given(
    SYMBOLS,
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=4), min_size=1, max_size=8
    ),
)
def test_binary_search_finds_all_occurrences(symbols, patterns):
    text = np.array(symbols, np.int64)
    suffix_order = suffix_array(text, depth=4)
    padded = np.array([pattern + [0] * (4 - len(pattern)) for pattern in patterns])
    ranges = occurrence_ranges(
        text, suffix_order, padded, np.array(list(map(len, patterns)))
    )
    for pattern, low, high in zip(patterns, *ranges, strict=True):
        assert sorted(suffix_order[low:high]) == [
            i for i in range(len(text)) if symbols[i : i + len(pattern)] == pattern
        ]


@property_test_settings
@given(st.lists(STRINGS, min_size=1, max_size=4), st.sampled_from([1, 3]))
def test_merged_bwt_matches_unsharded_bwt(shards, stride):
    strings = [string for shard in shards for string in shard]
    expected = BurrowsWheelerTransform.of(make_texts(strings))
    merged, lcp = merge(
        [BurrowsWheelerTransform.of(make_texts(shard)) for shard in shards], 13, stride
    )
    assert merged.before.tolist() == expected.before.tolist()
    assert merged.place.tolist() == expected.place.tolist()

    suffixes = sorted(
        string[start:] for string in strings for start in range(len(string) + 1)
    )
    prefix_lengths = [
        len(commonprefix([a, b])) for a, b in zip([b"", *suffixes], suffixes)
    ]
    assert lcp.tolist() == [
        length if length < stride else length - length % stride
        for length in prefix_lengths
    ]


@property_test_settings
@given(
    st.lists(st.text("ab", max_size=60).map(str.encode), max_size=5), st.integers(1, 8)
)
def test_fragments_cover_each_window_once_and_equal_windows_share_minimizer(
    strings, ngram_size
):
    minimizers = {}
    for string, fragments in zip(
        strings,
        compute_fragments(make_texts(strings), 8, ngram_size).to_pylist(),
        strict=True,
    ):
        all_starts = []
        for fragment in fragments:
            window_starts = range(
                fragment["start"], fragment["start"] + fragment["n_windows"]
            )
            windows = [string[start : start + 8] for start in window_starts]
            assert all(
                minimizers.setdefault(window, fragment["anchor"]) == fragment["anchor"]
                for window in windows
            )
            assert fragment["n_grams"] > 1 or len(set(windows)) == len(windows)
            all_starts += window_starts
        assert all_starts == list(range(len(string) - 7))


@property_test_settings
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=9), max_size=5),
    SYMBOLS,
    st.integers(1, 4),
)
def test_suffix_automaton_tracks_longest_match_and_matched_items(
    items, stream, threshold
):
    min_lengths = [max(1, min(threshold, len(item))) for item in items]
    automaton = SuffixAutomaton(items, min_lengths)
    for end, (state, match_length) in enumerate(automaton.stream(stream), 1):
        lengths = [
            max(
                n
                for n in range(min(end, 9) + 1)
                if is_substring(stream[end - n : end], item)
            )
            for item in items
        ]
        assert match_length == max(lengths, default=0)
        expected = [
            i for i, min_length in enumerate(min_lengths) if lengths[i] >= min_length
        ]
        assert sorted(automaton.items_matched(state, match_length)) == expected
