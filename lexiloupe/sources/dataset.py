"""Access to a folder of the standard tables, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from lexiloupe.columns import ID
from lexiloupe.operators.vectorizer import FittedCorpus, fit_corpus
from lexiloupe.settings import Settings
from lexiloupe.sources.inputs import read_documents
from lexiloupe.sources.word_lists import WordLists


class Dataset:
    """Reader for the reviews, new-review feed, word lists and sweep records in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self.reviews = self.location("reviews")
        self.new_reviews = self.location("new_reviews")
        word_tables = ("stop_words", "lemma_lexicon", "word_readings", "pos_pairs")
        self.lists = WordLists(spark, *map(self.location, word_tables))

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw table."""
        return self.spark.read.parquet(self.location(name))

    def documents(self, *columns: str) -> DataFrame:
        """Return the ID, `columns` and `text` of each review that has text."""
        return read_documents(self.spark, self.reviews, *columns)

    def all_documents(self) -> DataFrame:
        """Union the documents of both review tables, keyed by a (`source`, `review_id`) struct."""
        reviews_df, delivery_reviews_df = (
            read_documents(self.spark, self.location(name)).withColumn(
                ID, struct(lit(name).alias("source"), ID)
            )
            for name in ("reviews", "delivery_reviews")
        )
        return reviews_df.union(delivery_reviews_df)

    def new_documents(self) -> DataFrame:
        """Return the latest revision of each review in the feed, dropping those without text."""
        return read_documents(self.spark, self.new_reviews)

    def cleaned(self, settings: Settings) -> DataFrame:
        """Return the documents cleaned according to `settings`."""
        return self.lists.cleaner(settings).clean(self.documents())

    def fit(self, settings: Settings, *columns: str) -> FittedCorpus:
        """Fit a vectorizer on the documents, keeping `columns`. The vocabulary may be empty."""
        return fit_corpus(
            self.documents(*columns), self.lists, settings, allow_empty=True
        )
