"""Record files: written and read back, compared with encoding each whole text."""

from __future__ import annotations

import glob
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from meterseries.llm import token_records
from rows import documents, frame

END = 2
#: Texts, made up for the test, in which words, marks and white space meet in unusual ways.
ODD = ["ΟΔΟΣ Σ. ΟΔΟΣ", "a<|endoftext|>b <|startoftext|>", "don't. it's, 's 'S .'s ,' x.'s", "é.é .́ a ́b", "x y z\x1cq",
       "İI.ı", "a.,b!?c  \t\n d", "123,456.7", None, "", "!!! ... ?!", "ﬁ.ﬁ ½", "I'LL,we'll.'ll", "a\x00b", "क्षि.क्षि का", "\U0001F600.\U0001F600a"]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def whole_text_ids(tokenizer: str, texts: list) -> list[list[int]]:
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_str(tokenizer).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("by_word", [True, False])
def test_words_give_the_ids_of_the_whole_text(tokenizer, by_word):
    ids, counts = token_records.Encoder(tokenizer, by_word)(pa.array(ODD))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == whole_text_ids(tokenizer, ODD)


def test_records_come_back_in_order(spark, scratch, tokenizer):
    rows = documents()
    files = token_records.write_records(frame(spark, rows), scratch + "/out", tokenizer, END, file_bytes=10_000)
    assert files.count() > 3
    found = sorted(((r.start, r.doc_id, r.n_tokens, r.ids_crc32, r.ids) for r in token_records.read_records(files).collect()))
    ids = [r[1] for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [r[0] for r in found] == np.cumsum([0] + [r[2] for r in found])[:-1].tolist()
    expected = sorted((str(r[0]), i + [END]) for r, i in zip(rows, whole_text_ids(tokenizer, [r[1] for r in rows])))
    assert sorted((str(r[1]), r[4]) for r in found) == expected
    assert all(zlib.crc32(np.array(r[4], "<u4").tobytes()) == r[3] and len(r[4]) == r[2] for r in found)

    first, second = ([(r.doc_id, r.ids) for r in token_records.read_shuffled(files, seed).collect()] for seed in (1, 2))
    assert first != second
    assert sorted((str(i), x) for i, x in first) == sorted((str(i), x) for i, x in second) == expected


def test_damage_is_noticed(spark, scratch, tokenizer):
    files = token_records.write_records(frame(spark, documents()), scratch + "/out", tokenizer, END)
    path = max(glob.glob(scratch + "/out/*.records"), key=os.path.getsize)
    with open(path, "r+b") as file:  # a byte of the first record is changed for the test
        file.seek(30)
        old = file.read(1)
        file.seek(30)
        file.write(bytes([old[0] ^ 1]))
    with pytest.raises(Exception, match="damaged record"):
        token_records.read_records(files).collect()


def test_empty_table(spark, scratch, tokenizer):
    files = token_records.write_records(frame(spark, documents()).limit(0), scratch + "/out", tokenizer, END)
    assert files.count() == token_records.read_records(files).count() == token_records.read_shuffled(files).count() == 0
