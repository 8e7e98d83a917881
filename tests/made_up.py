"""Small test datasets. All reviews, paths and statuses are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lexiloupe.session import create_small_df

# Three topics with disjoint vocabularies. Only sentiment about quality determines the label.
TOPIC_WORDS = {
    "delivery": "colis livraison retard transporteur délai suivi relais".split(),
    "quality": "fermoir dorure métal pierres finition bijoux maillons".split(),
    "service": "conseiller réponse remboursement courriel dossier attente échange".split(),
}
SENTIMENT_WORDS = {
    "positif": ["superbe", "solide", "ravie"],
    "négatif": ["cassé", "terni", "déçue"],
}

STOP_WORDS = [
    (word, "french") for word in "le la les l de et est sont pas en du mais la".split()
]
STOP_WORDS += [("the", "english"), ("is", "english"), ("la", "spanish")]
LEXICON = [
    ("l'", "le"),
    ("l’", "le"),
    ("les", "le"),
    ("est", "être"),
    ("sont", "être"),
    ("bijoux", "bijou"),
    ("beaux", "beau"),
    ("pierres", "pierre"),
    ("déçue", "décevoir"),
    ("sav", "service après-vente"),
]

# Maps each word form to its candidate (part of speech, lemma, score) entries.
POS_LEXICON = {
    **{form: [("PRON", form, 0)] for form in ("je", "tu", "il", "elle")},
    **{form: [("ADV", form, 0)] for form in ("très", "pas", "bien")},
    **{form: [("PUNCT", form, 0)] for form in ".,!"},
    "ma": [("DET", "mon", 0)],
    "l’": [("DET", "le", 0), ("OBJ", "le", 0)],
    "la": [("DET", "le", 0), ("OBJ", "le", 0)],
    "a": [("AUX", "avoir", 0)],
    "est": [("AUX", "être", 0), ("NOUN", "est", -6)],
    "jolie": [("ADJ", "joli", 0)],
    "excellent": [("ADJ", "excellent", 0), ("VERB", "exceller", -4)],
    "cher": [("ADJ", "cher", 0)],
    "chère": [("ADJ", "cher", 0)],
    "été": [("NOUN", "été", 0), ("PART", "être", 0)],
    "livré": [("PART", "livrer", 0)],
    "montre": [("VERB", "montrer", 0), ("NOUN", "montre", 0)],
    "montres": [("NOUN", "montre", 0), ("VERB", "montrer", 0)],
    "porte": [("NOUN", "porte", 0), ("VERB", "porter", 0)],
    "produit": [
        ("PART", "produire", 0),
        ("NOUN", "produit", 0),
        ("VERB", "produire", 0),
    ],
    "suivi": [("PART", "suivre", 0), ("NOUN", "suivi", 0)],
    "échange": [("ODD", "échange", 1), ("VERB", "échanger", 0)],
}
POS_PAIRS = [
    ("DET", "NOUN", 5),
    ("DET", "NOUN", -9),
    ("DET", "VERB", -5),
    ("ADJ", "NOUN", 4),
    ("ADV", "ADJ", 2),
    ("ADV", "PART", 3),
    ("AUX", "PART", 5),
    ("PRON", "VERB", 5),
    ("PRON", "OBJ", 4),
    ("OBJ", "VERB", 4),
    ("VERB", "ADV", 2),
    ("X", "NOUN", 1),
    ("PUNCT", "NOUN", 1),
]
ENTITY_NAMES = [
    ("Vitafret", "carrier", "Vitafret", False),
    ("Vitafret", "carrier", "Vitafret", False),
    ("La Navette", "carrier", "La Navette", True),
    ("Éclair", "carrier", "Éclair", True),
    ("Brélieu", "place", "Brélieu", False),
    ("Brèlieu", "place", "Brèlieu", False),
    ("Le Grand Brélieu", "place", "Le Grand Brélieu", False),
    ("Brélieu Express", "carrier", "Brélieu Express", False),
    ("Colis Relais", "carrier", "Colis Relais", False),
    ("St Vorel", "place", "Saint-Vorel", False),
    ("Sorny-les-Bains", "place", "Sorny-les-Bains", False),
    ("Sorny-les-Bains", "carrier", "Sorny-les-Bains", False),
]

# Edge-case reviews as (title, body, label) tuples.
EDGE_CASE_REVIEWS = [
    (None, None, "positif"),
    ("", "\t\u00a0\u3000", "négatif"),
    ("!!!", "...", "négatif"),
    ("\u200b", None, "positif"),
    (None, "L'or et l’argent: les bijoux sont beaux, SAV sav 5 € m² ½", "Positif"),
    ('Dit "top"', "a,\r\nb\rc \\ NA\\", None),
    ("NA", None, ""),
    ("e\u0301te\u0301 ÉTÉ Œuf", "___ __' _a_ x_y 👍 ❤\ufe0f 𝒜𝒷", "ne\u0301gatif"),
    ("\u00a0 colis\u202f!", "colis " * 3000 + "\x1c", "négatif "),
    ("z" * 400, "z" * 400 + " 𝒜𝒷 ｚ", "neutre"),
    ("z" * 400, "ｚ a b a b a b", "positif"),
]

_TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    "reviews": pa.schema(
        {"review_id": "int64", "product_id": "int64", "posted_at": _TIMESTAMP_TYPE}
        | dict.fromkeys(["titre", "corps", "avis"], "string")
    ),
    "new_reviews": pa.schema(
        {
            "review_id": "int64",
            "revision": "int32",
            "product_id": "int64",
            "posted_at": _TIMESTAMP_TYPE,
        }
        | {"sent_at": _TIMESTAMP_TYPE, "titre": "string", "corps": "string"}
    ),
    "review_files": pa.schema({"file_id": "int64", "content": "string"}),
    "stop_words": pa.schema({"word": "string", "lang": "string"}),
    "lemma_lexicon": pa.schema({"form": "string", "lemma": "string"}),
    "vector_settings": pa.schema(
        {"setting_id": "int64"}
        | dict.fromkeys(["lowercase", "stopwords", "lemmatization"], "bool")
        | {"ngram": "int32", "min_df": "int32", "max_df": "double"}
        | {"lang": "string", "norm": "string"}
    ),
    "sweep_runs": pa.schema({"run_id": "int64", "status_json": "string"}),
    "config_completions": pa.schema(
        {
            "run_id": "int64",
            "config": "string",
            "output_file": "string",
            "finished_at": _TIMESTAMP_TYPE,
        }
    ),
    "stage_files": pa.schema(
        {"run_id": "int64", "file_name": "string", "size_bytes": "int64"}
    ),
    "delivery_reviews": pa.schema(
        {"review_id": "int64"} | dict.fromkeys(["titre", "corps", "motif"], "string")
    ),
    "entity_names": pa.schema(
        dict.fromkeys(["name", "kind", "entity"], "string") | {"ambiguous": "bool"}
    ),
    "word_readings": pa.schema(
        {"reading_id": "int64"}
        | dict.fromkeys(["form", "pos", "lemma"], "string")
        | {"score": "int32"}
    ),
    "pos_pairs": pa.schema(
        {"left_pos": "string", "right_pos": "string", "score": "int32"}
    ),
    "documents": pa.schema({"doc_id": "int64", "text": "string", "lang": "string"}),
}

FIRST, SECOND, THIRD = (f"config_L1_S1_LEM1_NG{n}" for n in (1, 2, 3))
BASE_TIMESTAMP = datetime(2025, 1, 1, 23, 30)


def documents(spark, *texts: str):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_small_df(spark, enumerate(texts), "review_id bigint, text string")


def generate_review(rng: random.Random) -> tuple[str, str, str]:
    """Generate a (title, body, label) tuple for a random topic."""
    topic = rng.choice(sorted(TOPIC_WORDS))
    label = "négatif" if topic == "quality" and rng.random() < 0.85 else "positif"
    body = [
        *rng.choices(TOPIC_WORDS[topic], k=5),
        "est",
        rng.choice(SENTIMENT_WORDS[label]),
    ]
    body.append(f"mot{rng.randrange(150)}")
    if rng.random() < 0.05:
        label = rng.choice(sorted(SENTIMENT_WORDS))
    return (
        TOPIC_WORDS[topic][0].capitalize(),
        " ".join(body) + ".\nAchat vérifié",
        label,
    )


def reviews() -> list[tuple]:
    """Return generated and edge-case reviews, with one text duplicated in a third of the rows."""
    rng = random.Random(7)
    texts = EDGE_CASE_REVIEWS + [generate_review(rng) for _ in range(240)]
    texts += [("Livraison", "colis retard", rng.choice(["positif", None]))] * 120
    product_ids = [1, 1, 2, 3, None, 2**40]
    rows = [
        (
            3 * i - 5,
            rng.choice(product_ids),
            None if i % 17 == 3 else BASE_TIMESTAMP - timedelta(i),
            *text,
        )
        for i, text in enumerate(texts)
    ]
    rng.shuffle(rows)
    return [*rows, (2**40, 99, BASE_TIMESTAMP, "?", None, "positif")]


def delivery_reviews() -> list[tuple]:
    """Return edge-case reviews and generated ones with ambiguous words, some labelled by topic."""
    rng = random.Random(13)

    def generate_ambiguous_review() -> tuple[str, str, str | None]:
        title, body, _ = generate_review(rng)
        random_words = " ".join(rng.choices(sorted(POS_LEXICON), k=6))
        return (
            title,
            f"{random_words.capitalize()} {body}",
            rng.choice([title, title, title, None]),
        )

    return [
        (n, *row)
        for n, row in enumerate(
            EDGE_CASE_REVIEWS + [generate_ambiguous_review() for _ in range(150)]
        )
    ]


def feed() -> list[tuple]:
    """Return a review change feed with inserts, updates, cleared texts and duplicate events."""
    rng = random.Random(11)
    changes = [(5000 + i, 1, *generate_review(rng)[:2]) for i in range(30)]
    changes += [
        (6000 + i, 1, title, body)
        for i, (title, body, _) in enumerate(EDGE_CASE_REVIEWS)
    ]
    changes += [
        (5000, 2, "Nouveau", "sujet inconnu inconnu"),
        (5001, 3, None, " "),
        (5001, 2, "Colis", "revenu trop tard"),
        (5002, 2, "", ""),
        (5002, 3, "COLIS", "Retard inconnu"),
        (5003, 2, "colis", "retard INCONNU"),
        (-5, 1, "Enfin", "un texte"),
        (40, 2, None, None),
        (43, 2, "Modifié", "fermoir cassé"),
    ]
    rows = [
        (
            review_id,
            revision,
            7,
            None if i % 9 == 4 else BASE_TIMESTAMP + timedelta(i % 4),
            BASE_TIMESTAMP,
            title,
            body,
        )
        for i, (review_id, revision, title, body) in enumerate(changes)
    ]
    rows += (
        rows[::5]
        + [rows[6]] * 25
        + [(7000, 1, None, BASE_TIMESTAMP + timedelta(30), BASE_TIMESTAMP, "?!", None)]
    )
    rng.shuffle(rows)
    return rows


def deliveries() -> list[tuple]:
    """Return `(file_id, content)` pairs for CSV files in several dialects, some malformed."""
    rng = random.Random(3)

    def generate_csv_rows(
        column_order: tuple[int, ...], count: int, line_sep: str
    ) -> str:
        rows = (generate_review(rng) for _ in range(count))
        return line_sep.join(
            ",".join(f'"{review[i]}"' for i in column_order) for review in rows
        )

    duplicate_content = "titre,corps,avis\n" + generate_csv_rows((0, 1, 2), 60, "\n")
    contents = [
        duplicate_content,
        duplicate_content,
        "\ufeffavis,corps,titre\r\n\r\n"
        + generate_csv_rows((2, 1, 0), 60, "\r\n")
        + "\r\n",
        'produit,titre,corps,avis\n7,"Dit ""top""","a,\nb",positif\n8,NA,None,négatif\n9,seul\n',
        "titre,corps,avis\n",
        None,
        "",
        "titre;corps;avis\na;b;positif\n",
        'titre,corps,avis\na,"b,positif\n',
        "titre,corps,avis\na,b,positif,c\n",
    ]
    return [(10 * i - 10, content) for i, content in enumerate(contents)]


def sweep_runs() -> list[tuple]:
    """Return runs whose status JSON is valid, malformed, or has duplicate keys or wrong types."""
    completed_entry = {"completed": True, "output_file": "out/a.pkl"}
    valid_json = json.dumps(
        {
            FIRST: completed_entry,
            SECOND: {"completed": False, "output_file": "out/b.pkl"},
            THIRD: {"completed": True},
            "config_L1_S1_LEM0_NG4": completed_entry,
            "notes.é": completed_entry,
        },
        indent=2,
    )
    wrong_types = {
        FIRST: {"completed": "true", "output_file": 5},
        SECOND: {"completed": 1},
    }
    duplicate_entries = [
        (FIRST, completed_entry),
        (FIRST, {}),
        (SECOND, 1),
        (SECOND, completed_entry),
    ]
    statuses = [
        valid_json,
        valid_json[:-2],
        valid_json + " x",
        valid_json + "]",
        valid_json + "," + valid_json,
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        None,
        "",
        "{}",
        "{"
        + ", ".join(
            f'"{name}": {json.dumps(entry)}' for name, entry in duplicate_entries
        )
        + "}",
        json.dumps(
            {
                **wrong_types,
                THIRD: json.dumps(completed_entry),
                "config_x": None,
                "config_y": [completed_entry],
            }
        ),
    ]
    return list(enumerate(statuses))


def _build_tables() -> dict[str, list[tuple]]:
    next_day = BASE_TIMESTAMP + timedelta(1)
    readings = [
        (form, *reading) for form, entries in POS_LEXICON.items() for reading in entries
    ]
    return {
        "reviews": reviews(),
        "new_reviews": feed(),
        "review_files": deliveries(),
        "stop_words": STOP_WORDS,
        "lemma_lexicon": LEXICON,
        "delivery_reviews": delivery_reviews(),
        "entity_names": ENTITY_NAMES,
        "word_readings": [(n, *reading) for n, reading in enumerate(readings)][::-1],
        "pos_pairs": POS_PAIRS,
        "vector_settings": [
            (1, True, True, True, 1, None, None, None, None),
            (-2, True, True, True, 1, None, None, None, None),
            (3, False, True, False, 2, 3, 0.25, "english", "l1"),
            (4, True, False, True, 3, 1, 1.0, "occitan", "l2"),
            (5, True, True, False, 1, 2, 0.8, "occitan", "l2"),
            (6, True, False, False, 0, 2, 0.8, None, None),
            (7, True, False, False, 1, 2, 0.8, None, "L2"),
            (8, True, True, True, 2, 2_000_000_000, 0.5, None, None),
            (9, True, False, False, 1, 2, 0.0, None, None),
        ],
        "sweep_runs": sweep_runs(),
        "config_completions": [
            (0, SECOND, "out/old.pkl", BASE_TIMESTAMP),
            (0, SECOND, "out/m.pkl", next_day),
            (0, SECOND, "out/é.pkl", next_day),
            (0, SECOND, "out/é.pkl", next_day),
            (0, SECOND, "out/ü.pkl", None),
            (1, FIRST, "out/c.pkl", None),
            (99, "other", "out/d.pkl", BASE_TIMESTAMP),
        ],
        "stage_files": [
            (0, f"{FIRST}_FINAL.pkl", 0),
            (0, f"{FIRST}_FINAL.pkl", 0),
            (0, f"{FIRST}_step03_no_stopwords.pkl", 5),
            (0, f"{SECOND}_FINAL.pkl", 9),
            (0, f"{THIRD}_FINAL.pkl", 0),
            (0, f"{THIRD}_FINAL.pkl", None),
            (1, f"{FIRST}_step04_lemmatized.pkl", None),
            (1, f"{FIRST}_step01_loaded.pkl", 3),
            (1, f"{FIRST}_step05_tfidf.pkl\n", 3),
            (1, f".{FIRST}_step06_normalized.pkl", 3),
            (1, f"{FIRST}_FINAL.pkl.tmp", 3),
            (1, "config_L7_S1_LEM1_NG9_step06_normalized.pkl", 3),
            (77, "config_any thing_FINAL.pkl", 3),
            (77, "config_FINAL.pkl", 3),
        ],
        "documents": [
            (i, body, [None, "fr", "fr", "unknown", "en"][i % 5] if i else "rare")
            for i, (*_, body, _) in enumerate(reviews())
        ],
    }


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the schema of `table_name`."""
    schema = SCHEMAS[table_name]
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_dataset(folder: Path, **overrides: list[tuple]) -> str:
    """Write all standard tables to a folder, replacing the rows of any named in `overrides`."""
    for table_name, rows in (_build_tables() | overrides).items():
        write_table(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def write_csv_files(folder: Path, files: list[tuple]) -> str:
    """Write `(file_id, content)` pairs as CSV files."""
    folder.mkdir(exist_ok=True)
    for file_id, content in files:
        (folder / f"lot_{file_id}.csv").write_bytes((content or "").encode())
    return str(folder)
