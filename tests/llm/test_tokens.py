import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from vendorscope.llm.tokens import ID_TYPE, WordEncoder, tokenizer_file

# Texts made up to put odd characters where words are cut.
TEXTS = [
    None,
    "",
    " ",
    "One word, two words; it's THE end.",
    "line.\nNext line\n \n  indented\t\ttabs \r\n",
    "separators a\x1cb.\x1d c \x85d\xa0e　f",
    "dots after letters that change: İ. क़. é. ς, ²; ½!",
    "<|endoftext|> </w> 's 'LL don't. 12.5, 3:4",
    "中文。 한국어, ñandú? 👍🏽.",
]

ODD = " \n\t\r'aAbsS1²éÉİßœΣσ.,&$! \xa0\u0301\u3000\x1c中文-_<|"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cached_words", [1, 1000])
@pytest.mark.parametrize("spell_specials", [False, True])
def test_cached_words_give_the_ids_of_the_library(name, cached_words, spell_specials):
    path = tokenizer_file(name, os.environ["TOKENIZER_DIR"])
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = spell_specials
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices(ODD, k=rng.randint(0, 25))) for _ in range(5000)]
    encoder = WordEncoder(path, spell_specials, cached_words)
    for text in texts:
        assert np.frombuffer(encoder.encode(text), dtype=ID_TYPE).tolist() == library.encode(text or "", add_special_tokens=False).ids, text
