"""Ids put together from words are the very ids that the tokenizers' own libraries give for whole texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderfeed.llm import merged_pieces, words
from orderfeed.llm.tokens import encoder

PICK = random.Random(11)
# made up for the test
TEXTS = [
    "", " ", "\n", "a", "The cat's here, isn't it?  Two  spaces\n\n and\ta tab. ", "ÉCHOU Straße ΟΔΟΣ ΟΔΟΣ, été İstanbul",
    "x" * 300 + ". " + "na " * 50, "a <|endoftext|> b, <|startoftext|>word<|endoftext|>", "\x1c\x1d split \x1e   wide", "1,234.5 ½ ² a1b2, c., d.,",
    "日本語の文。 עברית, العربية. हिन्दी", "😀😀, 👩‍👩‍👧 a​b", "'s 't 'll word' 'word", "tail, \n, . ,,", "\r\n a\r\n\r\n", "İ. İ, DİYARBAKIR'DA İ .",
    "a b   c  d　　 e.\u0085 f", "é. é , á̧.b", "a▁b ▁▁ c▁ ", " " * 15 + "x" + " " * 40 + "\0 \0",
    *("".join(chr(PICK.choice([PICK.randrange(1, 0x250), PICK.randrange(1, 0x3100), 32, 46, 0x1F600 + PICK.randrange(60)])) for _ in range(60))
      for _ in range(300)),
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pieces(table, texts):
    found, ends = table(pa.array([t.encode() for t in texts], pa.large_binary()))
    return [np.frombuffer(found[a:b], "<u4").tolist() for a, b in zip(ends, ends[1:])]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("remembered", [10, 100_000])
def test_ids_equal_those_of_whole_texts(name, remembered, monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED", remembered)
    plain = Tokenizer.from_file(path(name))
    with open(path(name), encoding="utf-8") as file:
        table = encoder.__wrapped__(file.read())
    for _ in range(2):
        for text, ids in zip(TEXTS, pieces(table, TEXTS)):
            assert ids == plain.encode(text, add_special_tokens=False).ids, text


def test_merged_pieces_equal_the_library(spark):
    library = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    rows = [(i, text, "other") for i, text in enumerate([*TEXTS, TEXTS[4], None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = merged_pieces.encode_texts(docs, path("piece_bpe_32k.model"), decoded="doc text")
    got = {r.doc_id: r for r in merged_pieces.decode_ids(coded, path("piece_bpe_32k.model")).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        assert list(got[i].ids) == library.encode(text or ""), text
        assert got[i].decoded == got[i]["doc text"] == library.decode(library.encode(text or ""))
    assert merged_pieces.encode_texts(docs.limit(0), path("piece_bpe_32k.model")).count() == 0


def test_every_row_of_pieces_alone_and_side_by_side():
    """Any pieces next to each other, whether or not merging would leave them so."""
    with open(path("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library, table = merged_pieces.processor(model), merged_pieces.encoder(model).translate
    known = list(table.ids)
    for _ in range(20_000):
        text = "".join(PICK.choices(known, k=PICK.randint(1, 4)))
        assert np.frombuffer(table.encode("▁" + text), "<u4").tolist() == library.encode(text), text
