"""Small test corpora. All text, including the low-quality samples, is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from tests.support.tables import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "text_hash",
        "position",
        "count",
        "size",
        "key",
        "row",
        "rank",
        "term",
        "node",
        "root",
    ),
    *(
        "digest",
        "label",
        "blob",
        "path",
        "host",
        "kept",
        "score",
        "start",
        "n_words",
        "with.dot",
    ),
)

_SYLLABLES = (
    "an",
    "ber",
    "co",
    "dé",
    "en",
    "fi",
    "gor",
    "ha",
    "il",
    "ju",
    "ka",
    "lum",
    "mo",
    "ne",
)
_SHORT_WORDS = ("a", "of", "the", "and", "in", "to")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def random_sentence(rng, n_words):
    def random_word():
        long_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice([long_word, long_word, rng.choice(_SHORT_WORDS)])

    return " ".join(random_word() for _ in range(n_words)).capitalize() + "."


def random_prose(rng, n_lines=4):
    return "\n".join(random_sentence(rng, rng.randint(15, 30)) for _ in range(n_lines))


def make_document(doc_id, text, lang="en", source="web"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts, first_id=0, **columns):
    return [
        make_document(doc_id, text, **columns)
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_rows():
    """Build rows with nulls, blank and long texts, special characters, and duplicate IDs and rows."""
    rng = random.Random(0)
    duplicate_text = random_prose(rng)
    null_id_text = random_prose(rng)
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\n\v\f\r",
            "\n\n",
            "one",
            "One  TWO\tthree",
            "one two three",
        ),
        *("É é İ K ß no break é 🥅🥅   \x85 \x1c \0 end\r\n", "x" * 30_000),
        *(random_sentence(rng, 20_000), "same " * 3_000),
    ]
    return [
        *make_documents(texts, 1_000),
        *[make_document(2_000, duplicate_text)] * 2,
        make_document(2_000, random_prose(rng)),
        make_document(-5, random_prose(rng), lang=None),
        make_document(2**62, random_prose(rng), source=None),
        make_document(None, null_id_text),
        make_document(None, random_prose(rng), source=""),
        make_document(2_001, null_id_text),
        make_document(None, None, None, None),
    ]


def with_clashing_columns(df):
    return df.select("*", *[F.lit(name).alias(name) for name in CLASHING_COLUMNS])


def documents(spark, rows):
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    return with_clashing_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA).repartition(3, "doc_id", "n_chars")
    )
