import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from eventide.llm import words


@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab éß ", max_size=30)), max_size=12))
def test_equal_words_and_shingles_have_equal_hashes(texts):
    hashes, rows = words.word_hashes(pa.array(texts, pa.string()))
    split = [re.findall("[^ ]+", t or "") for t in texts]
    flat = [w for row in split for w in row]
    assert np.diff(rows).tolist() == [len(row) for row in split]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))
    shingles, first = words.shingle_hashes(hashes, rows, 3)
    want = [tuple(row[i : i + 3]) for row in split for i in range(max(len(row) - 2, min(len(row), 1)))]
    assert len(shingles) == len(want) == first[-1]
    assert len(set(zip(want, shingles.tolist()))) == len(set(want)) == len(set(shingles.tolist()))


def test_hashes_do_not_depend_on_where_a_text_is_cut(monkeypatch):
    texts = pa.array(["one two three " * 40_000, "three"])
    whole, _ = words.word_hashes(texts)
    monkeypatch.setattr(words, "PIECE_BYTES", 1 << 17)
    words._powers.cache_clear()
    cut, _ = words.word_hashes(texts)
    assert (whole == cut).all() and whole[-1] == whole[2]
