from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linemill.llm import plans, tokenization
from linemill.llm.segments import SegmentCache
from linemill.llm.token_counts import count_tokens
from linemill.llm.tokenization import SegmentEncoder, Vocabulary
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, token_ids, tokenizer_path
from tests.support import assert_same_rows, get_physical_plan, read_table_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\x00'.<|>1aé漢\u0301\U0001f600",
    *["  ", "'s", "'ll", " the", "ing", "<|endoftext|>", "<|end", "x" * 22, "y" * 30],
]


def make_local_encoder(path=None):
    stub_context = SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value))
    return Vocabulary(SimpleNamespace(sparkContext=stub_context), path).encoder()


@pytest.fixture(scope="module")
def cramped_encoder():
    """Return an encoder with tiny batches and a cache sized to force collisions and pool overflow."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            tokenization,
            "SegmentCache",
            lambda: SegmentCache(slot_bits=3, pool_size=40),
        )
        encoder = make_local_encoder()
    assert isinstance(encoder, SegmentEncoder)
    encoder.batch_bytes = 16
    return encoder


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5
    )
)
def test_segmentation_and_caching_preserve_token_ids(cramped_encoder, texts):
    array = pa.array(texts, pa.string())
    assert cramped_encoder.count(array).tolist() == [
        len(token_ids(text)) for text in texts
    ]
    batches = cramped_encoder.encode(array, 7)
    actual = [
        ids[start:end].tolist()
        for ids, offsets in batches
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [[*token_ids(text), 7] for text in texts]


def test_other_tokenizers_encode_unsegmented_text():
    texts = [
        text for _, text in EDGE_CASE_DOCUMENTS if text is not None and len(text) < 1000
    ]
    hf_tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    sp_tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    )
    for name, encode in [
        (
            "word_bpe_49k.json",
            lambda text: hf_tokenizer.encode(text, add_special_tokens=False),
        ),
        ("piece_bpe_32k.model", sp_tokenizer.encode),
    ]:
        counts = make_local_encoder(tokenizer_path(name)).count(pa.array(texts))
        assert counts.tolist() == [len(encode(text)) for text in texts]


def expected_counts(rows, limit=512):
    counts = (
        (doc_id, len((text or "").encode()), len(token_ids(text)))
        for doc_id, text in rows
    )
    return [
        (doc_id, n_bytes, n_tokens, n_tokens > limit)
        for doc_id, n_bytes, n_tokens in counts
    ]


def test_handles_edge_cases_and_token_limit_boundary(spark, vocabulary):
    rows = [*EDGE_CASE_DOCUMENTS, (1, " a" * 512), (2, " a" * 513)]
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    assert_same_rows(counts_df, expected_counts(rows))
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, vocabulary):
    # The 0xFF byte is intentionally invalid UTF-8.
    malformed_df = (
        spark.range(1).toDF("doc_id").withColumn("text", lit(b"a\xffb").cast("string"))
    )
    assert count_tokens(malformed_df, vocabulary).first() == (
        0,
        3,
        len(token_ids("a\ufffdb")),
        False,
    )


def test_plan_counts_tokens_for_every_document(spark, data_root):
    rows = [
        (r["doc_id"], r["text"])
        for r in read_table_rows(data_root / "sf0.001", "documents")
    ]
    assert_same_rows(
        plans.token_counts(spark, data_root / "sf0.001"), expected_counts(rows)
    )
