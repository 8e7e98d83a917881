"""Synthetic test documents: artificial languages, low-quality text and edge-case rows."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lexiloupe.session import create_small_df

SYLLABLES = {
    "ka": "ka ki ku ta ti no mo ri ra shi".split(),
    "lo": "lo la el ción mente ña que os ar de".split(),
    "ум": "ум ско при на ова ель что за ни ть".split(),
}

# Names that the operators use for their intermediate and output columns.
INTERNAL_COLUMN_NAMES = (
    "key row rank words position shingle node size copies count score label weight draw origin "
    "suspect _slot _bits _salt shard slot curve_index detections secrets host rule digest first "
    "law text_crc32 grown_shard rest hash phrase length chat stretch id group tree index proof"
).split() + ["odd.name"]


def generate_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    """Generate sentences of random synthetic words."""

    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))

    sentences = []
    while n_words > 0:
        length = min(n_words, rng.randint(4, 14))
        ending = rng.choice([". ", ". ", ".\n"])
        sentences.append(
            " ".join(generate_word() for _ in range(length)).capitalize() + ending
        )
        n_words -= length
    return "".join(sentences).strip()


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text using one of four corruption patterns."""
    words = generate_text(rng, n_words).split()
    return rng.choice(
        [
            " ".join(word + rng.choice(["###", "$$$"]) for word in words),
            " ".join(word.upper() + "!!" for word in words),
            " | ".join(words),
            " ".join(word for word in words[:3] for _ in range(n_words // 3)),
        ]
    )


def make_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame with multiple partitions."""
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each internal column name, to test for name collisions."""
    new_columns = [name for name in INTERNAL_COLUMN_NAMES if name not in df.columns]
    return df.select("*", *(lit("?").alias(name) for name in new_columns))


def reference_tokenize(text: str | None) -> list[str]:
    """Tokenize text the same way as decontamination and license scanning."""
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowercased)


def reference_connected_components(nodes: Iterable, edges: Iterable[Sequence]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs Python code."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))


def write_corpus(output_dir, n_clean: int = 240) -> dict[str, set[int]]:
    """Write the standard tables with known test cases and return the document ids by category."""
    rng = random.Random(7)
    languages = list(SYLLABLES)
    benchmark_items = [generate_text(rng, 30) for _ in range(5)]
    texts = {
        "clean": [
            generate_text(rng, rng.randint(80, 400), languages[n % 3])
            for n in range(n_clean)
        ],
        "junk": [junk(rng, 120) for _ in range(60)],
        "leak": [
            f"{generate_text(rng, 90)} {item} {generate_text(rng, 60)}"
            for item in benchmark_items
        ],
        "blank": [None, "", " \n"],
    }
    texts["copy"] = [text.replace("\n", " ", 1) for text in texts["clean"][:30:3]] * 2
    labeled_texts = [
        (category, text)
        for category, category_texts in texts.items()
        for text in category_texts
    ]
    ids = range(len(labeled_texts))
    tables = {
        "documents": {
            "doc_id": ids,
            "text": [text for _, text in labeled_texts],
            "lang": [languages[n % 3] if n < n_clean else None for n in ids],
            "source": [[None, "a", "b", "hot", "hot", "hot", "é"][n % 7] for n in ids],
            "n_chars": [text and len(text) or 0 for _, text in labeled_texts],
        },
        "labels": {
            "doc_id": ids,
            "quality": [int(category != "junk") for category, _ in labeled_texts],
        },
        "benchmark": {
            "item_id": [9, 10, 11, 12, 13, 14, None],
            "text": [*benchmark_items, None, ""],
        },
        "pages": {
            "page_id": [1, 2, 3],
            "url": [None, "HTTP://A.Example.NET/en/?x", "a.net/"],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), f"{output_dir}/{name}.parquet")
    return {
        category: {n for n in ids if labeled_texts[n][0] == category}
        for category in texts
    }
