import os

import pytest
from tokenizers import Tokenizer

from quoteflow.llm.token_counts import PrefixCounter, count_tokens, fitting_prefix

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["", " \n", "it's they'LL 'stop ''s \"'s don't x'", "12345 ½ a\x1cb\x85c\xa0d", "ΣΑΣ Σ 日本語", "<|endoftext|> hi <|END",
         "'1'2's 'd'dd 'r 're're", "Straße İstanbul e\u0301", "long " * 50000, "unbroken" * 5000, "".join(map(chr, range(1, 0x400)))]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_counts_equal_the_tokenizers(spark, tokenizer):
    rows = [(i, t, 0) for i, t in enumerate([*TEXTS, None, TEXTS[2]])]
    found = {r.doc_id: r for r in count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), PATH).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        assert found[i].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert found[i].n_bytes == len((text or "").encode())


def test_prefixes_answer_truncation(tokenizer):
    text = "It's a test of 12 truncations, that DON'T encode again..."
    (ends, totals), = PrefixCounter(PATH).prefixes([text])
    count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    assert [count(text[:e]) for e in ends.tolist()] == totals.tolist()
    for budget in range(totals[-1] + 2):
        n = fitting_prefix(ends, totals, budget)
        assert count(text[:n]) <= budget
        longer = ends[ends > n]
        assert not len(longer) or count(text[: longer[0]]) > budget


def test_no_rows(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH, prefixes=True).count() == 0
