"""Synthetic test documents, including artificial languages and edge-case rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from panelcast.runtime import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ta ri mo len sa vi du na pel or is um".split(),
    "bb": "sch ük pf ach tz ö ung berg kw ei ß or".split(),
    "cc": "ко ли на ро ше ду мя вэ ты жи ба фу".split(),
}

# Column names that the operators use internally.
CLASHING_NAMES = """
    row row_id row_hash node runs cut found score toxic shard slot size start length ids pool bucket
    key at words template matches component_id kept held_out a.b
""".split()


def words(rng, n_words, lang="aa"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_prose(rng, n_words, lang="aa"):
    """Generate random text in sentences of up to nine words."""
    tokens = words(rng, n_words, lang)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def make_document(doc_id, text, lang="aa", source="web"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def corpus(spark, rows):
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_documents():
    """Build documents that cover edge cases.

    Includes nulls in every column, empty and very long texts, and duplicate texts, rows and IDs.
    """
    rng = random.Random(1)
    duplicate_doc = make_document(6, generate_prose(rng, 60))
    duplicate_text = generate_prose(rng, 40)
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\r\n"),
        make_document(4, generate_prose(rng, 50), lang=None, source=None),
        make_document(5, generate_prose(rng, 50, "bb"), "bb") | {"n_chars": None},
        duplicate_doc,
        duplicate_doc,
        make_document(7, duplicate_text),
        make_document(8, duplicate_text),
        make_document(9, generate_prose(rng, 30)),
        make_document(9, generate_prose(rng, 30, "cc"), "cc"),
        make_document(10, generate_prose(rng, 40_000)),
        make_document(11, "ta" * 20_000),
        make_document(12, "\0 12,5 € 😀\xa0\u2028 <|endoftext|> \ufeff"),
        make_document(-(2**63), generate_prose(rng, 20)),
        make_document(2**62, generate_prose(rng, 20)),
        make_document(None, generate_prose(rng, 20)),
        dict.fromkeys(duplicate_doc),
    ]


def with_clashing_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def to_multiset(rows, *columns):
    """Convert row dicts to a multiset of tuples of the given columns (all columns by default)."""
    return Counter(tuple(row[name] for name in columns or row) for row in rows)
