"""Check that token shards round-trip the exact IDs produced by tokenizing each full text."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carespark.llm import reports, token_files, tokenizing
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_words
from tests.support import assert_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], reports.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizing.CachingEncoder(tokenizer.to_str())


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_round_trips_at_exact_bit_width(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 77, dtype=np.uint32)
    packed = token_files.pack(ids, bits)
    assert (
        len(packed) == 10 * bits
        and (token_files.unpack(packed, bits)[:77] == ids).all()
    )


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([*"   \n\ta'sé1.<\xa0 \x85", "<|endoftext|>"])).map(
            "".join
        )
    )
)
def test_caching_encoder_matches_tokenizer(tokenizer, encoder, texts):
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    ids, lengths = encoder.encode(pa.array(texts, pa.string()), 0)
    assert ids.tolist() == sum(expected, []) and lengths.tolist() == list(
        map(len, expected)
    )


def test_full_cache_does_not_change_token_ids(tokenizer):
    encoder = tokenizing.CachingEncoder(tokenizer.to_str(), cache_bytes=500)
    for text in [" ".join(random_words(seed % 3, 200)) for seed in range(8)]:
        ids, _ = encoder.encode(pa.array([text]), 0)
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]


def test_round_trip_in_id_order_with_random_access(
    spark, tmp_path, tokenizer, tokenizer_file
):
    rows = EDGE_CASE_ROWS + [
        (n * 37 % 101 - 50, " ".join(random_words(n, n))) for n in range(101)
    ]
    token_files.write_tokens(
        make_documents_df(spark, rows), str(tmp_path), tokenizer_file, shard_ids=2000
    )
    expected, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert_rows(token_files.read_tokens(spark, str(tmp_path)), expected)
    with max(tmp_path.glob("*.bin")).open("rb") as file:
        shard = token_files.ShardReader(file)
        assert (
            shard.bits == 16 and (shard.document(len(shard.doc_ids) - 1) == ids).all()
        )
        assert (shard.ids(shard.offsets[-1] - 9, shard.offsets[-1]) == ids[-9:]).all()


def test_empty_table(no_documents):
    assert reports.export_tokens(no_documents).collect() == []
