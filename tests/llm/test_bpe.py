import os

import numpy as np
from tokenizers import Tokenizer

from tidelog.llm import bpe
from tidelog.llm.bpe import BpeCodec, decode_tokens, encode_texts


def test_same_ids_and_text_as_the_library(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    encoded = encode_texts(docs, path, decode=True)
    for row in encoded.collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert row["anchor"] == "kept"
    again = decode_tokens(encoded.drop("decoded"), path).select("decoded").collect()
    assert sorted(again) == sorted(encoded.select("decoded").collect())
    assert encode_texts(no_docs, path).count() == 0


def test_long_words_merge_like_short_ones(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        codec = BpeCodec(file.read())
    words = ["international" * 4, "aaaa" * 9 + "b", "überstraßen", "lolololol"]
    short = [codec.encode_word(word) for word in words]
    monkeypatch.setattr(bpe, "SHORT_WORD", 0)
    assert [codec.encode_word(word) for word in words] == short
