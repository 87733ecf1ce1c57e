import numpy as np
from tokenizers import Tokenizer

from revscore.llm import encoding
from revscore.llm.lexicon import Lexicon, compile_lexicon

# Texts made up to hold odd characters, special tokens and repeated words.
TEXTS = [None, "", " \t\n", "The the THE thing's thing.", "naïve ÉTÉ été İstanbul ΟΔΟΣ",
         "a b c　d\x1ce\x85f", "x<|endoftext|>y <|startoftext|>", "12345 ٣٤ ½ ² ªº",
         "don't we'll 'story", "日本語 テキスト 🙂🙂", "\x00\x01 \x7f", "a" * 3000, "word " * 5000]


def test_equals_the_tokenizers_library(documents, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs = documents([*enumerate(TEXTS), (3, TEXTS[3]), (None, "the")])
    for lexicon in (None, encoding.build_lexicon(docs, tokenizer_file)):
        rows = encoding.decode(encoding.encode(docs, tokenizer_file, lexicon), tokenizer_file)
        rows = rows.collect()
        assert len(rows) == len(TEXTS) + 2
        for row in rows:
            text = "the" if row.doc_id is None else TEXTS[row.doc_id] or ""
            ids = tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(row.ids, np.uint32).tolist() == ids, text[:50]
            assert row.text == tokenizer.decode(ids, skip_special_tokens=False)


def test_no_rows(documents, tokenizer_file):
    docs = documents([])
    lexicon = encoding.build_lexicon(docs, tokenizer_file)
    assert encoding.encode(docs, tokenizer_file, lexicon).count() == 0


def test_frequent_words_leave_ties_out(documents):
    docs = documents([(1, "a a a b b c"), (2, "b c d")])
    assert sorted(encoding.frequent_words(docs, limit=2)) == ["a", "b"]
    assert sorted(encoding.frequent_words(docs, limit=1)) == []


def test_lexicon_shares_suffixes_and_finds_all_words(tmp_path):
    entries = {f"{a}{b}ing": [i, j] for i, a in enumerate("pqrst") for j, b in enumerate("uvwxy")}
    entries |= {"p": [7], "é": []}
    content = compile_lexicon(entries)
    (tmp_path / "lexicon").write_bytes(content)
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    words = [*entries, "", "pu", "puing!", "zz"]
    found = lexicon.find(words)
    assert [None if f is None else np.frombuffer(f, np.uint32).tolist() for f in found] == [
        *entries.values(), None, None, None, None]
    assert len(lexicon.final) < 12
