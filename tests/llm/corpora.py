"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.session import create_small_dataframe

# Column names that the operators use internally.
CLASHING_NAMES = """
    block shard role key keys count row original fingerprint node score label features fold words
    window spans position start number dropped predicted held_out n_hit
""".split()

NON_NATIVE_PLAN_PATTERN = re.compile("Python|Pandas|Arrow|ExistingRDD")


def documents(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame with extra columns that expose name collisions."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    return df.withColumns({name: F.lit("clash") for name in CLASHING_NAMES})


def make_random_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of random pseudo-words, each of one to three syllables."""
    syllables = "ba de fi go ku la me ni po ru sa te vé zö".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_rows(seed: int = 0) -> list[tuple]:
    """Return rows covering nulls, blanks, a very long text, and duplicate texts, rows and ids."""
    rng = random.Random(seed)
    duplicate_text = make_random_text(rng, 40)
    return [
        (-7, make_random_text(rng, 30)),
        (900, None),
        (901, ""),
        (902, " \t\n\r\x0b\x0c"),
        (903, make_random_text(rng, 30_000)),
        (904, duplicate_text),
        (905, duplicate_text),
        (905, duplicate_text),
        (906, make_random_text(rng, 20)),
        (906, make_random_text(rng, 25)),
        (907, "ÄB äb AB \U0001f600 \x00 İ"),
        (2**62, "a" * 500),
        (None, duplicate_text),
    ]


def normalize_rows(rows) -> list[tuple[int, str]]:
    """Drop rows with a null id and replace null texts with empty strings, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
