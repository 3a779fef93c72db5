"""Helpers for building small test corpora. All generated text is synthetic."""

import random

from hearthline.sources.literals import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "\x00",
    "naïve café 😀 漢字",
    "İK   Σ\r\n",
    "a\nb\n\na\n",
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()


def documents(spark, texts, ids=None):
    return create_literal_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id bigint, text string"
    )


def generate_words(seed, count):
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(3, 5))) for _ in range(count)]


def generate_prose(seed, count, line_words=12):
    words = generate_words(seed, count)
    lines = (" ".join(words[i : i + line_words]) for i in range(0, count, line_words))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def collect_by_doc_id(df, column):
    """Collect a column's values into a list ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
