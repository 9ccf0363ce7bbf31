import json
import os
import random

import pytest
from tokenizers import Tokenizer

from kedai.llm.bpe import BytePairCodec, encode_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec():
    with open(FILE, encoding="utf-8") as f:
        return BytePairCodec(json.load(f))


def test_ids_and_text_equal_those_of_the_tokenizers_library(codec):
    library, pick = Tokenizer.from_file(FILE), random.Random(3)
    characters = [chr(i) for i in range(1, 300)] + list("  \n\n'sdt<|endoftext|>") * 6 + ["<|endoftext|>", "日", "٣", "　", "🙂"] * 5
    texts = ["".join(pick.choices(characters, k=pick.randrange(30))) for _ in range(3000)]
    texts += ["", "a" * 3000, "thethe " * 500 + "x" * 400, "=" * 1000, "é" * 300]
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert codec.encode(texts) == expected
    assert [codec.decode(i) for i in expected] == [library.decode(i, skip_special_tokens=False) for i in expected]


def test_documents_round_trip(docs_of):
    rows = {r.doc_id: r for r in encode_documents(docs_of((1, "Some text,\n more"), (2, None), (3, "")), FILE).collect()}
    assert rows[1].decoded == "Some text,\n more" and rows[1].token_ids
    assert rows[2].token_ids == rows[3].token_ids == [] and rows[2].decoded == ""
