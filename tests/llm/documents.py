"""Test document builders. All text here is synthetic, in invented languages."""

import random
import re
import zlib

from feedback_lake.operators.frames import from_dicts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly sh".split(),
    "de": "en ch ein ung sch keit lich ber zu ge ü ß pf tz".split(),
    "fr": "é ou ai le que eau ment ier elle è ç oi eux tre".split(),
    "ru": "ов на ст пр ен ко то ли ра во ни ка по ет".split(),
}

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "document row_key text_hash kept clean_text found n_tokens block epoch lot weight quota "
    "fingerprint root score spans training tuning label start end seed item_id _slice a.b"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def generate_text(seed, num_words=60, lang="en"):
    """Generate deterministic text with ten words per sentence and three sentences per line."""
    rng = random.Random(f"{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def document(doc_id, text, lang="en", source="web"):
    return dict(
        doc_id=doc_id, text=text, lang=lang, source=source, n_chars=len(text or "")
    )


def make_documents(texts):
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_documents_df(spark, rows, num_partitions=3):
    return from_dicts(spark, rows, SCHEMA).repartition(num_partitions)


def make_dirty_rows():
    """Build rows with nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    texts = [None, "", " \t\n\x0b\x0c\r", "one", "One TWO", "É É é x y\x1cz\x85w\x00"]
    texts += [
        "👍 箱 " * 30,
        "a" * 50_000,
        "7" * 20_000,
        generate_text("long", 30_000),
        "same same " * 40,
    ]
    rows = make_documents([*texts, *[generate_text(seed) for seed in range(25)]])
    rows += [rows[-1], rows[-1], document(20, generate_text("other text, same id"))]
    rows += [
        document(None, generate_text("no id")),
        document(None, generate_text("no id either")),
    ]
    rows += [dict.fromkeys(rows[0]), document(-5, generate_text("bare"), None, None)]
    return [*rows, document(2**63 - 1, generate_text(0), source="")]
