import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ratelake.llm import ragged, stream_vbyte
from ratelake.llm.token_files import read_token_files, write_token_files
from tests import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

VALUES = st.integers(0, 2**32 - 1) | st.sampled_from(
    [0, 255, 256, 65535, 65536, 2**24 - 1, 2**24]
)


def test_stream_vbyte_matches_known_encoding_and_rejects_truncated_data():
    control, data = stream_vbyte.pack(
        np.array([1, 0x0203, 0x040506, 0x0708090A, 0xFF]), np.array([0, 5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes.fromhex("01 0302 060504 0a090807 ff 00 00 00")]
    with pytest.raises(ValueError, match="control bytes"):
        stream_vbyte.unpack(control, pa.array([data[0].as_py()[:-1]]), np.array([5]))


@settings(deadline=None)
@given(st.lists(st.lists(VALUES, max_size=11), min_size=1, max_size=5))
def test_stream_vbyte_round_trip(sequences):
    values = sum(sequences, [])
    lengths = np.array(list(map(len, sequences)))
    packed = stream_vbyte.pack(
        np.array(values, np.uint32), ragged.lengths_to_offsets(lengths)
    )
    assert stream_vbyte.unpack(*packed, lengths).tolist() == values


def test_token_files_round_trip_all_rows_in_id_order(spark, byte_tokenizer, tmp_path):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 30) for _ in range(60)),
        "a long text " * 30_000,
        "twice",
        "twice",
        "no id",
    ]
    ids = [*rng.sample(range(-500, 500), len(texts) - 3), 2**62, 2**62, None]
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            with_conflicting_columns(make_corpus(spark, texts, ids)),
            str(tmp_path),
            byte_tokenizer,
        )

    sorted_docs = sorted(
        zip(ids, texts), key=lambda row: -np.inf if row[0] is None else row[0]
    )
    tokens = [[*tokenizer.encode(text or "").ids, 0] for _, text in sorted_docs]
    offsets = accumulate(map(len, tokens), initial=0)
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert actual == [
        (doc_id, offset, len(doc_tokens), doc_tokens)
        for (doc_id, _), offset, doc_tokens in zip(sorted_docs, offsets, tokens)
    ]

    files = sorted(tmp_path.glob("streams/*.parquet"))
    streams = pa.concat_tables(map(pq.read_table, files))
    assert len(files) > 1 and streams["doc_id"].to_pylist() == [
        doc_id for doc_id, _ in sorted_docs
    ]
    frequency = Counter(token for doc_tokens in tokens for token in doc_tokens)
    ranked_tokens = (
        pq.read_table(tmp_path / "vocabulary").sort_by("rank")["token_id"].to_pylist()
    )
    assert ranked_tokens == sorted(
        frequency, key=lambda token: (-frequency[token], token)
    )
    assert sum(map(len, streams["data"].to_pylist())) < 1.05 * frequency.total()


def test_empty_corpus_writes_empty_dataset_that_is_not_overwritten(
    spark, byte_tokenizer, tmp_path
):
    write_token_files(make_corpus(spark, []), str(tmp_path), byte_tokenizer)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(make_corpus(spark, []), str(tmp_path), byte_tokenizer)
