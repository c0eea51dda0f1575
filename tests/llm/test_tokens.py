import os
import random

from tokenizers import Tokenizer

from runnel.llm.tokens import BatchTokenizer, read_vocabulary

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_ids_equal_the_tokenizer_library():
    rng = random.Random(8)
    alphabet = ["a", "'s", "'re", "'", "ll", " ", "  ", "\n", "\t", "9", "é", "½", "漢", "!", " ",
                "it'll", "don't", "'ve", "<|endoftext|>", "<|endof", "text|>", "́", "🙂", "\r\n", "_", "'S", "x"]
    texts = ["", " ", "a", "'", "'s", *("".join(rng.choices(alphabet, k=rng.randrange(25)))
                                        for _ in range(4000))]
    library = Tokenizer.from_file(PATH)
    own = BatchTokenizer(read_vocabulary(PATH))
    for _ in range(2):  # the second time from the table
        for text, ids, want in zip(texts, own.encode(texts),
                                   library.encode_batch(texts, add_special_tokens=False)):
            assert ids.tolist() == want.ids, repr(text)


def test_long_texts_go_through_the_same_rules(monkeypatch):
    monkeypatch.setattr("runnel.llm.tokens.BATCH_CHARS", 30)
    text = "Once  upon <|endoftext|> a time, it'll be\n\n 1234 " * 5
    library = Tokenizer.from_file(PATH)
    own = BatchTokenizer(read_vocabulary(PATH))
    assert [ids.tolist() for ids in own.encode([text, "a", text])] == [
        library.encode(t, add_special_tokens=False).ids for t in (text, "a", text)]
