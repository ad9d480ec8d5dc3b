"""Texts as token ids of a byte-level BPE vocabulary, and back to their bytes.

Ids are held as files of training data hold them: unsigned 32-bit numbers, lowest
byte first, one after the other in a binary column.

Long texts are cut where a word ends and white space begins.  No match of the split
pattern reaches over such a place, so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.words import read_corpus_table

#: How the vocabularies part a text: contractions, words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Code points of white space, as the split pattern understands it.
_WHITE = "".join(map(chr, (*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)))
_WORD_END = re.compile(f"(?<=[^{_WHITE}])[{_WHITE}]")
#: The split pattern fails on white space of some hundred thousand characters, so such runs are encoded apart.
_LONG_GAP = re.compile(f"[{_WHITE}]{{10000,}}")
_BLOCK = 100_000


@lru_cache(maxsize=4)
def _vocabulary(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding with the split pattern, and one that takes a text as a single piece."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tuple(
        tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={}) for pattern in (SPLIT, "(?s).+")
    )


def cut_at_words(text: str, block: int = _BLOCK) -> Iterator[str]:
    """Parts of ``text`` of about ``block`` characters, each but the last followed by white space."""
    start = 0
    while len(text) - start > block and (cut := _WORD_END.search(text, start + block)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str, ranks: bytes) -> bytes:
    """Packed ids of a text of any length."""
    by_pattern, as_one = _vocabulary(ranks)
    ids, start = [], 0
    for gap in _LONG_GAP.finditer(text) if len(text) > _BLOCK else ():
        # the last white space before a word belongs to the word or stands alone
        end = gap.end() - (gap.end() < len(text))
        ids += map(by_pattern.encode_to_numpy, cut_at_words(text[start : gap.start()]))
        ids.append(as_one.encode_to_numpy(text[gap.start() : end]))
        start = end
    ids += map(by_pattern.encode_to_numpy, cut_at_words(text[start:]))
    return np.concatenate(ids).astype("<u4").tobytes()


def encode(text: Column, ranks_file: str) -> Column:
    """Packed token ids of a text column; NULL counts as an empty text, which has none.

    ``ranks_file`` is read here and sent along, so executors don't need it.  Strings
    of special tokens are ordinary text.
    """
    ranks = Path(ranks_file).read_bytes()

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([encode_text(one or "", ranks) for one in texts], dtype=object)

    return ids(text)


def decode(ids: Column, ranks_file: str) -> Column:
    """The bytes that packed token ids stand for; they need not be whole characters.

    NULL has no bytes.  An id outside the vocabulary fails the job.
    """
    ranks = Path(ranks_file).read_bytes()

    @F.pandas_udf("binary")
    def restored(packed: pd.Series) -> pd.Series:
        vocabulary = _vocabulary(ranks)[0]
        return pd.Series([vocabulary.decode_bytes(np.frombuffer(one or b"", "<u4").tolist()) for one in packed], dtype=object)

    return restored(ids)


def token_digests_job(spark: SparkSession, data_dir: str, *, ranks_file: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded bytes.

    ``ranks_file`` defaults to a multilingual vocabulary in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = read_corpus_table(spark, data_dir, "documents").select("doc_id", encode(F.col("text"), ranks_file).alias("ids"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks_file), 256).alias("decoded_sha256"),
    )
