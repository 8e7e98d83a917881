"""The vectoriser as a `pyspark.ml` stage, for use in a Pipeline or CrossValidator."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructField, StructType

from lexiloupe.columns import ID, TEXT, columns_except, require_columns
from lexiloupe.operators.vectorizer import Vectorizer, cells_to_sparse_rows
from lexiloupe.settings import RECOMMENDED, Settings
from lexiloupe.sources.scratch import materialize
from lexiloupe.sources.word_lists import WordLists

_WORD_TABLES = ("stop_words", "lexicon", "readings", "pos_pairs")


def _to_mllib_vectors(rows: DataFrame, n_features: int) -> DataFrame:
    """Materialise sparse rows, replacing `term_ids` and `weights` with an MLlib vector `features`.

    The rows are written in VectorUDT's Parquet layout and read back as vectors. This avoids a
    Python UDF and gives iterative fits an input that survives executor loss.
    """
    vector_struct = struct(
        lit(0).cast("byte").alias("type"),
        lit(n_features).alias("size"),
        col("term_ids").cast("array<int>").alias("indices"),
        col("weights").alias("values"),
    )
    features_df = rows.select(
        *columns_except(rows, "term_ids", "weights"), vector_struct.alias("features")
    )
    schema = StructType(
        [*features_df.schema.fields[:-1], StructField("features", VectorUDT())]
    )
    return materialize(features_df, schema)


def _param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class _VectorizerParams(Params):
    """Params for the `Settings` fields, the word list locations and the term weighting."""

    lowercase = _param("lowercase", "whether to lowercase")
    stopwords = _param("stopwords", "whether to remove stop words")
    lemmatization = _param("lemmatization", "whether to lemmatise")
    ngram = _param("ngram", "most words in a term")
    min_ngram = _param("min_ngram", "fewest words in a term")
    min_df = _param(
        "min_df", "least number (int) or share (float) of documents with a kept term"
    )
    max_df = _param("max_df", "most documents with a kept term, as a number or share")
    lang = _param("lang", "which stop list")
    norm = _param("norm", "l2 or l1")
    lemmas = _param("lemmas", "lexicon or context")
    stop_words = _param("stop_words", "location of the stop word table, or None")
    lexicon = _param("lexicon", "location of the lexicon, or None")
    readings = _param(
        "readings", "location of the word readings, for lemmas by context"
    )
    pos_pairs = _param(
        "pos_pairs", "location of the part-of-speech pairs, for lemmas by context"
    )
    tfidf = _param("tfidf", "whether vectors hold TF-IDF weights rather than counts")

    def __init__(self):
        super().__init__()
        self._setDefault(**vars(RECOMMENDED), **dict.fromkeys(_WORD_TABLES), tfidf=True)


class ReviewVectorizer(
    Estimator, _VectorizerParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Learns a vocabulary from the `text` of rows with a unique `review_id`."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> ReviewVectorizerModel:
        require_columns(dataset, ID, TEXT)
        get_param = self.getOrDefault
        settings = Settings(**{name: get_param(name) for name in vars(RECOMMENDED)})
        word_lists = WordLists(dataset.sparkSession, *map(get_param, _WORD_TABLES))
        cleaner = word_lists.learning_from(dataset).cleaner(settings)
        vectorizer = Vectorizer.fit(
            cleaner.clean(dataset.select(ID, TEXT)), cleaner, settings
        )
        return self._copyValues(ReviewVectorizerModel(vectorizer.require_terms()))


class ReviewVectorizerModel(Model, _VectorizerParams, MLReadable, MLWritable):
    """Adds the sparse vector `features` to rows with a `review_id` and raw `text`."""

    def __init__(self, vectorizer: Vectorizer | None = None):
        super().__init__()
        self.vectorizer = vectorizer

    def _transform(self, dataset: DataFrame) -> DataFrame:
        texts = dataset.select(ID, coalesce(TEXT, lit("")).alias(TEXT))
        cleaned = self.vectorizer.cleaner.clean(texts)
        if self.getOrDefault("tfidf"):
            rows = self.vectorizer.rows(cleaned)
        else:
            counts = self.vectorizer.counts(cleaned, keep_unknown=True)
            rows = cells_to_sparse_rows(
                counts.withColumn("weight", col("tf").cast("double")), [ID]
            )
        return dataset.join(_to_mllib_vectors(rows, self.vectorizer.n_terms), ID)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the word lists and vocabulary along with the params."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with `write`."""
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.vectorizer.save(path)
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> ReviewVectorizerModel:
        model = super().load(path)
        model.vectorizer = Vectorizer.load(self.sparkSession, path)
        return model
