"""Documents that are made up for the tests, and plain readings of the rules for words."""

import random
import re
import string

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es or nt ea ti st".split(),
    "bb": "sch ein ich ung keit ver ge be ach tz pf ä ü ö lich".split(),
    "cc": "ción que os as ado ñ ll rr mente ez í ó ga co".split(),
    "dd": "ст но то на ен ов ни ра во ко ро по ый".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n",
    "x",
    "One TWO three",
    "ÉCOLE école İstanbul ǅ straße",
    "no break here\x1c\x85 either",
    "\x00 \x00\x00 a\x00b",
    "漢字とかな 😀😀 \U0010ffff ▁mark▁",
    "#*$%&|<> 12345 ?!",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "a b c d e a b c d e f a a a a a a",
    "w" * 5_000,
]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "score kept reason Script bands fingerprint component_id id root first spans item_ids contaminated n_words "
    "position copy_no rate shard slot label place row a.b "
    "_result _identity _poisson _bands _slot _arrival _carried_0 _left_0"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, words: int = 200, lang: str = "aa") -> str:
    rng = random.Random(f"{lang} {seed}")
    syllables = SYLLABLES[lang]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    return " ".join(
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 4)))
        for _ in range(words)
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(texts: list[str | None]) -> list[tuple]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[tuple]:
    """Return the edge-case documents, a very long document, rows with nulls and, last, two identical rows."""
    rows_with_nulls = [
        (None, None, None, None, None),
        document(None, generate_text(2)),
        document(90, generate_text(3), None, None),
    ]
    return [
        *make_documents([*EDGE_CASE_TEXTS, generate_text(1, 120_000)]),
        *rows_with_nulls,
        *[document(99, generate_text(4))] * 2,
    ]
