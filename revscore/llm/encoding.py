"""Encoding texts to token ids and decoding them, exactly as the tokenizers library does.

A byte-pair tokenizer whose pieces never cross white space gives a word the
same ids wherever it stands. So the corpus' frequent words are encoded once
and compiled into a transducer (``lexicon``) that all workers map; any other
word is merged by the tokenizer's own rules when a worker first meets it.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revscore.llm.batches import map_columns, texts
from revscore.llm.lexicon import compile_lexicon, open_shared, share_file
from revscore.session import materialize

#: Words in the compiled lexicon at most; other words are merged when met.
LEXICON_WORDS = 131_072
#: Words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
# Everything between Unicode white space. str.split() also splits at four other marks.
MARKS = "\x1c\x1d\x1e\x1f"
WORD = regex.compile("[^\t-\r \x85\xa0  -     　]+")


def word_tokenizer_file(folder: str | None = None) -> str:
    """The word-level tokenizer in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


def split_words(text: str) -> list[str]:
    return WORD.findall(text) if any(m in text for m in MARKS) else text.split()


class WordEncoder:
    """Encodes texts word by word and remembers the words it has met."""

    def __init__(self, tokenizer_json: str, lexicon: str | None = None):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.letters = _byte_letters()
        self.lexicon = open_shared(lexicon) if lexicon else None
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> bytes:
        """The ids of one word, by the tokenizer's merges."""
        if "<|" in word or max(word) >= "ɐ" or min(word) < "!":
            # Special tokens, and letters that normalisation may change.
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        else:
            ids = [t.id for piece in self.pieces(word.lower())
                   for t in self.tokenizer.model.tokenize(
                       piece if piece.isascii() and piece.isprintable()
                       else piece.encode().decode("latin-1").translate(self.letters))]
        return np.array(ids, np.uint32).tobytes()

    def encode(self, documents: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known, split = self.known, [split_words(d) for d in documents]
        new = list({w for words in split for w in words if w not in known})
        for word, ids in zip(new, self.lexicon.find(new) if self.lexicon else [None] * len(new)):
            known[word] = self.merge(word) if ids is None else ids
        return [b"".join([known[w] for w in words]) for words in split]


@lru_cache(maxsize=2)
def worker_encoder(tokenizer_json: str, lexicon: str | None = None) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return WordEncoder(tokenizer_json, lexicon)


def frequent_words(docs: DataFrame, text_col: str = "text", limit: int = LEXICON_WORDS
                   ) -> list[str]:
    """The most frequent words of the corpus, at most ``limit``.

    Words are counted over all rows. A tie at the limit leaves all its words out.
    """
    words = materialize(docs.select(F.explode(F.split(text_col, r"\s+")).alias("word"))
                        .where("word != ''").groupBy("word").count())
    least, total = 1, 0
    for count, n in sorted(words.groupBy("count").agg(F.count("*")).collect(), reverse=True):
        total += n
        if total > limit:
            least = count + 1
            break
    return [r.word for r in words.where(F.col("count") >= least).select("word").toLocalIterator()]


def build_lexicon(docs: DataFrame, tokenizer_file: str, text_col: str = "text",
                  limit: int = LEXICON_WORDS) -> str:
    """Compile the frequent words of ``docs``; returns the shared file's name."""
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    entries = {}
    for text in frequent_words(docs, text_col, limit):
        for word in split_words(text):
            entries[word] = np.frombuffer(encoder.merge(word), np.uint32).tolist()
    return share_file(docs.sparkSession, compile_lexicon(entries))


def encode(docs: DataFrame, tokenizer_file: str, lexicon: str | None = None,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the token ids of every text, as little-endian unsigned 32-bit integers.

    One row per input row, so repeated rows stay repeated and a null id stays
    null. A null, empty or blank text has no ids. Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        encoder = worker_encoder(tokenizer.value, lexicon)
        return lambda ids, column: (ids, encoder.encode(texts(column)))

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), text_col)
    return map_columns(rows, f"`{id_col}` long, ids binary", make)


def decode(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id") -> DataFrame:
    """(id, ids, text): the text that the tokenizer gives for each row's ids.

    The tokens' strings are joined by spaces, special tokens included. No ids
    give the empty text; null ids count as none.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = Tokenizer.from_str(f.read()).get_vocab(with_added_tokens=True)
    names = [""] * (max(vocabulary.values()) + 1)
    for name, i in vocabulary.items():
        names[i] = name
    shared = encoded.sparkSession.sparkContext.broadcast(names)

    def make():
        name = shared.value.__getitem__
        return lambda ids, column: (ids, column, [
            " ".join(map(name, np.frombuffer(x or b"", np.uint32).tolist()))
            for x in column.to_pylist()])

    return map_columns(encoded.select(id_col, "ids"),
                       f"`{id_col}` long, ids binary, text string", make)
