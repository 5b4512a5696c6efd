"""Builders for small test corpora. All texts are synthetic."""

import re

from pyspark.sql import functions as F

from cuadre.frames import literal_table

SYLLABLES = {
    "en": "th ing er an wh st ly ed ou sh".split(),
    "es": "ción ado ñ ez que ll rr ie os ía".split(),
    "ru": "ст ов ни ра ко ль ще ый да зн".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "kept size name value lot score label kind start end bucket position line token anchor copies "
    "component length offset piece row count place sources document"
).split()


def words(rng, num_words, lang="en"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng, num_words, lang="en"):
    return " ".join(words(rng, num_words, lang))


def replace_random_words(rng, text, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), num_replacements):
        tokens[position] = f"x{rng.getrandbits(24):x}"
    return " ".join(tokens)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def add_edge_case_rows(rng, texts, long_words=40_000):
    """Return shuffled (id, text) rows, adding null, empty, blank and long texts, plus duplicate and null ids."""
    texts = [
        *texts,
        None,
        None,
        "",
        " \t\r\n",
        "😀\xa0ñ \x00",
        generate_text(rng, long_words),
    ]
    ids = rng.sample(range(-50, 3 * len(texts)), len(texts) - 1) + [2**62]
    rows = list(zip(ids, texts))
    rows += [rows[0], (rows[1][0], "!another text under the same id"), (None, texts[2])]
    return rng.sample(rows, len(rows))


def by_id(rows):
    """Deduplicate rows as the operators do: map each non-null id, in ascending order, to its greatest text."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def documents(spark, rows, schema="doc_id long, text string"):
    """Build a DataFrame from ``rows``, adding columns whose names may collide with an operator's internal columns."""
    df = literal_table(spark, rows, schema)
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )
