"""Small synthetic corpora for the tests."""

import os
import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from linemill.llm.tokenization import DEFAULT_TOKENIZER
from tests.support import create_df

# Column names that the operators use internally and that may also appear in a caller's table.
COLLIDING_COLUMN_NAMES = (
    "row_key document row keys kept count group node lines host content shingles fingerprint size "
    "length start ids lot place rank item result window band stride score n_tokens removed_lines"
).split()


def generate_text(seed, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba be ci do fu ga he ki lo mu na pe ri so tu vé".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


LONG_TEXT = "\n".join(generate_text(f"long {line}", 100) for line in range(1700))

# (doc_id, text): nulls, blanks, special characters, a text over 1 MB, and duplicate rows and ids.
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \n\t\r\x0b\x0c "),
    (903, "É"),
    (904, "\ufeff漢字 \U0001f600\u00a0x\x00y\u2003 it's  <|endoftext|> \n\n end"),
    (905, LONG_TEXT),
    (906, generate_text("repeated row", 30)),
    (906, generate_text("repeated row", 30)),
    (907, generate_text("repeated id", 30)),
    (907, generate_text("another text", 25)),
    (None, generate_text("no id", 20)),
    (None, None),
]


def documents(spark, rows, schema_ddl: str = "doc_id bigint, text string"):
    """Create a DataFrame from ``rows`` with an extra column for each of `COLLIDING_COLUMN_NAMES`."""
    return create_df(spark, rows, schema_ddl).withColumns(
        {n: lit(n) for n in COLLIDING_COLUMN_NAMES}
    )


def assert_extra_columns_are_intact(result):
    assert result.column_names[-len(COLLIDING_COLUMN_NAMES) :] == COLLIDING_COLUMN_NAMES
    assert all(
        set(result[name].to_pylist()) == {name} for name in COLLIDING_COLUMN_NAMES
    )


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


@cache
def token_ids(text: str | None) -> list[int]:
    return _load_tokenizer().encode(text or "", add_special_tokens=False).ids


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def checksum(ids) -> int:
    return zlib.crc32(as_bytes(ids))
