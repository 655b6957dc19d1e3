"""Token ids of texts that contain the strings of special tokens. The texts are made up for the test."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from guildledger.llm.tokenization import text_encoder

PARTS = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", " ", " ", " ", "  ", "\n", "word", "Größe", "it's", "12", "<|", "|>", "."]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizer_library(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    draw = random.Random(2)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(1, 12))) for _ in range(3000)] + ["", "see <|endoftext|> here"]
    ids, lengths = text_encoder(path).encode(pa.array(texts))
    plain = Tokenizer.from_file(path)
    for text, own in zip(texts, np.split(ids, np.cumsum(lengths)[:-1])):
        assert own.tolist() == plain.encode(text, add_special_tokens=False).ids, text
