import zlib

import numpy as np
import pyarrow as pa
import pytest

from linemill.llm import plans
from linemill.llm.language import (
    CharNgramVectorizer,
    identify_languages,
    fit_language_profiles,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows, create_df, read_table_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


def vectorize_texts(*texts):
    return CharNgramVectorizer().bundle(pa.array(texts), np.arange(len(texts)))


def test_text_vector_is_sum_of_nearly_orthogonal_trigram_vectors():
    a, b, ab, ba, no_letters = vectorize_texts("a", "b", "ab", "ba", "12 ...")
    assert {*a} == {-1, 1} and not no_letters.any()
    assert max(abs(a @ b), abs(ab @ ba) / 2) < 0.1 * len(a)
    once, twice, thrice, unnormalized = vectorize_texts(
        "éb", "éb éb", "éb éb éb", " ÉB,\n1 éb! "
    )
    assert (thrice - twice == twice - once).all() and (unnormalized == twice).all()


def test_handles_edge_cases_ties_and_unlabelled_rows(cluster):
    training_rows = [
        (1, generate_text(1, 500), "bb"),
        (1, generate_text(1, 500), "aa"),
        (2, "xyzzy quux", "cc"),
    ]
    invalid_rows = [(3, "xyzzy", None), (4, None, "dd"), (5, "123", "ee")]
    profiles = fit_language_profiles(
        documents(cluster, training_rows + invalid_rows, DOCUMENT_SCHEMA)
    )
    assert profiles.languages == ("aa", "bb", "cc")
    rows = [*EDGE_CASE_DOCUMENTS, (1, "Xyzzy, quux!"), (2, "4 + 5")]
    predictions = identify_languages(documents(cluster, rows), profiles).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        900,
        901,
        902,
        None,
        2,
    }
    assert {row.lang_pred for row in predictions if row.doc_id in (905, 906, 907)} == {
        "aa"
    }
    assert (1, "cc", pytest.approx(1)) in predictions


def test_handles_empty_input(spark):
    profiles = fit_language_profiles(documents(spark, [], DOCUMENT_SCHEMA))
    assert identify_languages(documents(spark, []), profiles).collect() == []
    assert_same_rows(
        identify_languages(documents(spark, [(1, "a")]), profiles), [(1, "und", 0.0)]
    )


def test_plan_is_accurate_without_leaking_held_out_labels(spark, data_root, tmp_path):
    rows = read_table_rows(data_root / "sf0.01", "documents")
    true_labels = {
        r["doc_id"]: r["lang"] for r in rows if zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2
    }
    masked_rows = [
        (r["doc_id"], r["text"], "xx" if r["doc_id"] in true_labels else r["lang"])
        for r in rows
    ]
    create_df(spark, masked_rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = plans.predicted_languages(spark, tmp_path).collect()
    assert len(predictions) == len(rows) and "xx" not in {
        row.lang_pred for row in predictions
    }
    predicted_labels = {
        row.doc_id: row.lang_pred for row in predictions if row.held_out
    }
    assert predicted_labels.keys() == true_labels.keys()
    assert len(predicted_labels.items() & true_labels.items()) >= 0.97 * len(
        true_labels
    )
