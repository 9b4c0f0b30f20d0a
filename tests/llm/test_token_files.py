from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm import frames, plans
from linemill.llm.token_files import (
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    as_bytes,
    checksum,
    documents,
    generate_text,
    token_ids,
)
from tests.support import assert_same_rows, read_table_rows


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 200)), max_size=4),
    st.sampled_from([0, 50, 90, 100]),
)
def test_blocks_round_trip(bit_width_runs, percentile):
    rng = np.random.default_rng(0)
    ids = np.array(
        [i for bits, n in bit_width_runs for i in rng.integers(2**bits, size=n)], "<u4"
    )
    data, offsets = frames.encode_blocks(ids, percentile)
    assert frames.decode_blocks(data, offsets[:-1])[: len(ids)].tolist() == ids.tolist()


def test_outliers_are_stored_as_pfor_exceptions_without_increasing_bit_width():
    ids = np.array([5000, 5001, 5002, 5003] * 32, "<u4")
    ids[[7, 100]] = 5000 + 0x1234 * 4, 5000 + 4
    data, _ = frames.encode_blocks(ids, 90)
    assert data[:7].tobytes() == (5000).to_bytes(4, "little") + bytes([2, 2, 2])
    assert data[7 + 2 * 16 :].tolist() == [7, 100, 0x34, 0x12, 1, 0]


def test_edge_cases_round_trip_in_id_order_across_multiple_files(
    cluster, vocabulary, tmp_path
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n * 37 % 101 - 50, generate_text(n, n)) for n in range(100)),
    ]
    output_dir = tmp_path / "a corpus"
    write_token_files(documents(cluster, rows), output_dir, vocabulary, 0, file_bytes=1)
    files = sorted(output_dir.glob("tokens/*.pfor"))
    assert len(files) > 3
    files[0].with_name("left-by-a-lost-task.pfor").write_bytes(
        files[0].read_bytes()[:-1]
    )

    actual = sorted(
        read_token_files(cluster, output_dir).collect(), key=lambda row: row.start
    )
    expected = [(doc_id, as_bytes([*token_ids(text), 0])) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in actual], expected)
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_doc_ids]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents(cluster, rows), output_dir, vocabulary, 0)

    token_stream = np.frombuffer(b"".join(row.ids for row in actual), "<u4")
    with pa.OSFile(str(files[0])) as source:
        for start, end in [(0, 1), (127, 129), (256, 384), (300, 300), (500, 900)]:
            assert (
                TokenFileReader(source).ids(start, end).tolist()
                == token_stream[start:end].tolist()
            )
    with pytest.raises(ValueError, match="complete"):
        TokenFileReader(pa.BufferReader(files[0].read_bytes()[:-1]))


def test_handles_empty_input(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), tmp_path / "empty", vocabulary, 0)
    assert read_token_files(spark, tmp_path / "empty").collect() == []


def test_plan_round_trips_every_document(spark, data_root):
    rows = sorted(
        (r["doc_id"], r["text"])
        for r in read_table_rows(data_root / "sf0.001", "documents")
    )
    encoded_docs = [[*token_ids(text), 0] for _, text in rows]
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], start, len(ids), checksum(ids))
        for row, start, ids in zip(rows, starts, encoded_docs)
    ]
    assert_same_rows(plans.token_file_contents(spark, data_root / "sf0.001"), expected)
