import os
import random

from eventlens.llm.token_counts import WORDS, PieceCounter, count_tokens, read_vocabulary


def greedy(word, vocabulary):
    """Cut off the longest entry again and again; an uncut rest makes the word one unknown piece."""
    pieces, rest = 0, word.encode()
    while rest:
        length = max((n for n in range(1, len(rest) + 1) if rest[:n] in vocabulary), default=0)
        if not length:
            return 1
        pieces, rest = pieces + 1, rest[length:]
    return pieces


def test_counts_against_cutting_step_by_step():
    rng = random.Random(1)
    for _ in range(300):
        vocabulary = {"".join(rng.choices("abc", k=rng.randint(1, 6))).encode() for _ in range(rng.randint(0, 12))}
        counter = PieceCounter(vocabulary)
        for _ in range(30):
            word = "".join(rng.choices("abc", k=rng.randint(0, 12)))
            assert counter[word] == greedy(word, vocabulary), (word, vocabulary)


def test_public_vocabulary_and_odd_rows(spark):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = [None, "", "It's 12 unbelievable, naïve 東京 tests!\n\n  x", "x" * 300_000, "word " * 100_000, "same", "same"]
    rows = spark.createDataFrame([(t, "old") for t in texts], "text string, n_tokens string")
    found = count_tokens(rows, vocabulary).collect()
    known = set(vocabulary)
    for r in found:
        words = WORDS.findall(r.text or "")
        assert r.n_words == len(words)
        if len(r.text or "") < 1000:
            assert r.n_tokens == sum(greedy(w, known) for w in words)
    assert count_tokens(rows.limit(0), vocabulary).count() == 0
