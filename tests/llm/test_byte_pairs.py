"""Token ids against the tokenizer library, which encodes each text as a whole."""

import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from scorebook.llm import byte_pairs

LIBRARY_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
TEXTS = ["", None, "Hello there, it's 42 o'clock", "Hello there, it's 42 o'clock", "  two  spaces \n\n\tend \n", "'s'll'x",
         "été 　 ½ ٣x 漢字 \x1c \x85 ​", "smile 😀😀 𝒜𝟘", "ab" * 5000, "<|endoftext|>", " "]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)


def test_ids_are_those_of_the_library_and_decode_to_the_text(documents, vocabulary):
    with open(vocabulary, "rb") as f:
        library = tiktoken.Encoding("whole", pat_str=LIBRARY_PATTERN, special_tokens={},
                                    mergeable_ranks=byte_pairs.ranks_of(f.read()))
    docs = documents(list(enumerate(TEXTS)) + [(2, TEXTS[2]), (None, "x y")])
    for chunk in (1, 40, 10_000):
        tokens = byte_pairs.encode(docs.withColumn("ids", F.lit("x")), vocabulary, chunk)
        rows = byte_pairs.decode(tokens.withColumn("decoded", F.lit(1)), vocabulary).collect()
        assert len(rows) == len(TEXTS) + 2
        for r in rows:
            text = "x y" if r.doc_id is None else TEXTS[r.doc_id] or ""
            assert r.ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_long_white_space_and_no_rows(documents, vocabulary):
    rows = byte_pairs.encode(documents([(1, " " * 1_000_000 + "x")]), vocabulary).collect()
    assert len(rows) == 1 and len(rows[0].ids) > 10_000
    assert byte_pairs.encode(documents([]), vocabulary).count() == 0


def test_chunks_are_shuffled_once_for_both_uses(documents, vocabulary):
    tokens = byte_pairs.encode(documents([(i, f"text {i}") for i in range(50)]), vocabulary, 40)
    assert len(tokens.collect()) == 50
    plan = tokens._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The chunks for the join, the same ones again for their word lists, and these lists.
    shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert len(shuffles) == 3 and sum("ReusedExchange" in line for line in shuffles) == 1
