import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linemill.llm.corpus import write_down
from linemill.llm.pseudonyms import SECRET_CONF_KEY
from tests import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_are_intact,
    documents,
    generate_text,
    tokenizer_path,
)
from tests.llm.test_packing import collect_and_validate_sequences
from tests.llm.test_pseudonyms import SECRET_KEY
from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text("item", 25)
# Synthetic IP address, not real PII.
IP_ADDRESS = "192.0.2.15"


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = create_df(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.conf.set(SECRET_CONF_KEY, SECRET_KEY)
    yield str(tmp_path)
    spark.conf.unset(SECRET_CONF_KEY)


def test_every_stage_takes_effect_on_edge_case_corpus(spark, data_dir):
    original = generate_text("original", 300)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(
            (n, f"{generate_text(n, 40)}\nSubscribe to our newsletter")
            for n in range(6)
        ),
        *[(10, original), (11, f"{original} and more"), (12, original)],
        (20, f"{generate_text(20, 30)} {BENCHMARK_ITEM}"),
        (30, f"{generate_text(30, 30)} {IP_ADDRESS}"),
    ]
    docs_df = input_df = documents(
        spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        ids_before = {row.doc_id for row in docs_df.select("doc_id").collect()}
        docs_df = write_down(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert_extra_columns_are_intact(result := docs_df.toArrow())
        doc_id_by_text = dict(
            zip(result["text"].to_pylist(), result["doc_id"].to_pylist())
        )
        assert result["n_chars"].to_pylist() == list(
            map(len, result["text"].to_pylist())
        )
        dropped_ids.append(ids_before - set(result["doc_id"].to_pylist()))
    assert dropped_ids == [{900, 901, 902, 903, 904}, {11, 12}, {20}, set()]
    assert (
        len(doc_id_by_text) == len(result) and doc_id_by_text[generate_text(0, 40)] == 0
    )
    assert IP_ADDRESS not in "".join(doc_id_by_text)

    packed = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).toArrow()
    collect_and_validate_sequences(packed, 1024)
    chunks = packed.sort_by("piece").to_pylist()
    token_ids_by_doc = brute_force.group_by_key(
        (row["doc_id"], row["ids"]) for row in chunks
    )
    decode = Tokenizer.from_file(tokenizer_path()).decode
    for text, doc_id in doc_id_by_text.items():
        assert text in decode(
            np.frombuffer(b"".join(token_ids_by_doc[doc_id]), "<u4").tolist()
        )


def test_cli_runs_end_to_end_on_empty_corpus(spark, data_dir, monkeypatch):
    documents(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", data_dir, f"{data_dir}/packed"]
    )
    corpus_pipeline.main()
    packed_df = spark.read.parquet(f"{data_dir}/packed")
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
