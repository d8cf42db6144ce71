"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NULLS_LAST_KEY = 1 << 63

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "rank variant row kept keep_id group_size recipe node member region root size start end ids "
    "score verdict half is_good spans n_tokens n_words removed component_id sequence_id branch "
    "host path rule label features suffix probability answer match matches part place numbers"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "It's we've  I'LL 'tis can't've '' 's'",
    " lead\n\ntrail \n \u00a0nbsp\u00a0\u00a0x \u3000 \x1c\x85y  ",
    "Größe ÉTÉ e\u0301 İstanbul ΟΔΟΣ 汉字文本 😀😀 ½ ٣ 12,345.6",
    "a<|endoftext|> b <|endoftext|>\n<|startoftext|><|ENDOFTEXT|> end.",
    "nul\0inside \0\0 " + "ab" * 700 + " " * 50 + "=" * 300,
]


def generate_text(seed, n_words):
    """Generate random text from a vocabulary of about 2,000 words, a few of which are frequent."""
    rng = random.Random(seed)
    syllables = "ta ne ri so lu ma ke do pi wa sch é".split()
    lengths = rng.choices((1, 2, 3), k=n_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def replace_random_words(text, n_edits, rng):
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows():
    """Build rows covering null, empty and very long texts, duplicate texts, rows and ids, and null ids."""
    long_text = generate_text(1, 250_000)
    typical_text = generate_text(2, 60)
    return [
        *enumerate(EDGE_CASE_TEXTS, start=100),
        (7, long_text),
        (-3, long_text + " tail"),
        (20, typical_text),
        (20, typical_text),
        (21, typical_text.replace(" ", " \n")),
        (22, generate_text(3, 40)),
        (22, generate_text(4, 40)),
        (NULLS_LAST_KEY - 2, generate_text(4, 40)),
        (None, typical_text),
        (None, generate_text(5, 30)),
        (None, None),
    ]


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    """Build a three-partition DataFrame with null ``lang`` and ``source`` and conflicting columns."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    null_columns = dict.fromkeys(("lang", "source"), lit(None).cast("string"))
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .withColumns(null_columns | extra_columns)
    )


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def rank(doc_id):
    """Return a sort key that orders null ids last."""
    return NULLS_LAST_KEY if doc_id is None else doc_id
