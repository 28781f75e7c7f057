"""Small tables of made-up documents for the tests of this folder."""

import random

WORDS = [a + b for a in ("ba", "ku", "mi", "ro", "ste", "vä", "lo", "ni", "ga", "pe") for b in ("l", "n", "ras", "to", "x", "ding", "é", "m", "su", "k")]


def prose(seed: int, size: int) -> str:
    """Made-up words with commas, sentences and lines."""
    draw = random.Random(seed)
    ends = ["", "", "", "", "", ",", ".", ".\n"]
    return " ".join(draw.choice(WORDS) + draw.choice(ends) for _ in range(size)).replace("\n ", "\n")


def changed(text: str, seed: int, times: int) -> str:
    """The text with some of its words replaced."""
    draw, words = random.Random(seed), text.split(" ")
    for _ in range(times):
        words[draw.randrange(len(words))] = draw.choice(WORDS).upper()
    return " ".join(words)


#: Texts that are easily mishandled: none, blank, odd spaces, repeated, very long.
ODD = [None, "", " ", "\n\n", "one", "one two three four", "a  b   c ", " lead and trail  ", "tab\tand more  spaces \r\n", "don't, we'll 's", "x" * 3000, prose(1, 6000), "é" * 7, "\U0001f600 ok <|endoftext|> done", "a.\n\n b,\n", "\x00 zero"]


def documents(spark, texts, first=1):
    rows = [(first + k, text, "en", f"s{k % 3}", len(text or "")) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
