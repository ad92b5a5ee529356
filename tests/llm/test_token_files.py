import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tendero.llm.token_files import WordEncoder, read_token_files, vocabulary_path, write_token_files
from tendero.session import work_dir


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def encoded(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_words_in_turn_give_the_ids_of_the_whole_text(tokenizer):
    rng = random.Random(4)
    encoder = WordEncoder(vocabulary_path())
    parts = ["Don't", "it's", "'s", " ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "é", "é", "́", "ΑΣ", "12", "3.5", "<|endoftext|>", "😀", "日本", "İ", "###", "x", "Word", "end.", ",", "(", ")*", "€", "-", "'", "|>", "<|", "7"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        ids = np.frombuffer(encoder.encode(text.encode()), encoder.dtype).tolist()
        assert ids + [1] == encoded(tokenizer, text), repr(text)


def test_round_trip(spark, tokenizer):
    # Rows without id, a repeated row, an id with two texts, and one long text.
    rows = [(9, "nine"), (None, "no id"), (3, ""), (3, "Three three"), (5, None), (-2, "long text " * 20000), (9, "nine")]
    rows += [(i, f"text number {i}") for i in range(10, 300)]
    df = spark.createDataFrame([(t, i) for i, t in rows], "text string, doc_id long")
    root = work_dir(spark, "token_test")
    got = sorted(read_token_files(write_token_files(df, root, vocabulary_path()), root).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *sorted(i for i, _ in rows if i is not None)]
    at = 0
    for r in got:
        assert r.start == at
        at += r.n_tokens
    crc = lambda text: zlib.crc32(np.array(encoded(tokenizer, text), "<u4").tobytes())
    found = sorted((r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in got)
    assert found == sorted((i or 0, len(encoded(tokenizer, t)), crc(t)) for i, t in rows)
    assert read_token_files(write_token_files(df.limit(0), root, vocabulary_path()), root).count() == 0
