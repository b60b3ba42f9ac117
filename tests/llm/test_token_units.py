"""New words are encoded many at a time, with the tokens that the library gives for the whole text."""

import os

import pytest
from tokenizers import AddedToken, Tokenizer

from loanlens.llm import token_files

PATH = "$TOKENIZER_DIR/byte_bpe_50k.json"


class Counted:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer):
        self.__dict__.update(tokenizer=tokenizer, texts=0)

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, texts, **options):
        self.__dict__["texts"] += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize("special", [None, AddedToken("<gap>", lstrip=True, special=True)])
def test_new_words_share_calls(monkeypatch, special):
    library = Tokenizer.from_file(os.path.expandvars(PATH))
    if special:
        library.add_special_tokens([special])
    counted = Counted(library)
    monkeypatch.setattr(token_files, "Tokenizer", type("Files", (), {"from_file": staticmethod(lambda path: counted)}))
    encoder = token_files.library_encoder.__wrapped__(PATH)
    words = " ".join(f"w{k} Été{chr(97 + k % 26) * (k % 9)}, x-{k}!" for k in range(2000))
    texts = [words, "", " a  b ", "one\ntwo \n three", "can't <gap> stop <gap>", "日本語 😀 naïve x"]
    ids, counts = encoder.encode(texts)
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert counts.tolist() == list(map(len, expected)) and ids.tolist() == sum(expected, [])
    if not special:
        assert 0 < counted.texts < 100
